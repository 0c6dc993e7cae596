"""The trie against plain prefix counts, also where shards cut through equal conversations."""

import collections
import hashlib
import random

import pytest

from lotline.llm.conversation_trie import conversation_trie, trie_report


def plain_trie(conversations):
    """(depth, conv, parent's conv, convs, children, leaves, saved, ends) of every prefix."""
    members = collections.defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = collections.Counter(prefix[:-1] for prefix in members if prefix)
    rows = []
    for prefix, convs in members.items():
        below = [other for other in members if other[: len(prefix)] == prefix]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other)
        ends = ",".join(str(conv) for conv in sorted(convs) if len(conversations[conv]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        leaves = sum(not children[other] for other in below)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((len(prefix), min(convs), parent, len(convs), children[prefix], leaves, saved, digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_trie_equals_plain_counts(spark, partitions):
    choose = random.Random(partitions)
    said = [("user", "hi"), ("user", "hi there now"), ("bot", "hi"), ("bot", "")]  # made up for the test
    made = {conv: tuple(choose.choices(said, k=choose.randint(0, 5))) for conv in range(60)}
    made |= {conv: (said[1],) * 3 for conv in range(100, 160)}
    rows = [(conv, turn, *said) for conv, turns in made.items() for turn, said in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    ids = spark.createDataFrame([(conv,) for conv in made], "conv_id int")
    settings = {
        "spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert sorted(map(tuple, trie_report(turns, ids).collect()), key=str) == plain_trie(made)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_odd_rows(spark):
    """Nulls everywhere, repeated rows and turns, a turn's number missing, and a column named like an added one."""
    rows = [
        (1, None, None, None, "own"), (1, 0, "user", "a b", "own"), (1, 0, "user", "a b", "own"),
        (2, 5, "", "", None), (2, 7, "user", "a b", None), (None, 0, "", None, None), (None, 1, "user", "c", None),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, node string")
    trie = conversation_trie(turns)
    nodes = {(row.depth, row.conv_id, row.n_convs, row.n_leaves, row.saved_tokens) for row in trie.nodes.collect()}
    assert nodes == {(0, 1, 3, 2, 2), (1, 1, 3, 2, 2), (2, 1, 2, 1, 2), (3, 1, 1, 1, 0), (2, None, 1, 1, 0)}
    assert sorted(str(row.conv_id) for row in trie.ends.collect()) == ["1", "2", "None"]
    assert trie_report(turns.limit(0)).isEmpty()

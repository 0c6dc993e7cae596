"""Fingerprints and components against plain versions that compare every pair."""

import random

import numpy as np
import pytest
import xxhash

from lotline.llm import simhash


def plain_fingerprint(text, shingle):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", "  ", "One", "a b c d", "a b c D e", "é " * 9, "x y z " * 50])
def test_fingerprint_is_the_majority_of_all_shingles(text):
    assert simhash.fingerprint(text, 4) % (1 << 64) == plain_fingerprint(text, 4)


def groups(values, links):
    leader = {value: value for value in values}

    def find(value):
        while leader[value] != value:
            value = leader[value]
        return value

    for a, b in links:
        leader[find(a)] = find(b)
    found = {}
    for value in values:
        found.setdefault(find(value), set()).add(value)
    return sorted(map(sorted, found.values()))


@pytest.mark.parametrize("trees", [1, 2, 3, 5])
def test_links_connect_what_lies_within_the_distance(spark, monkeypatch, trees):
    """Chains of small changes, far values, and leaves so full that they are compared in tiles."""
    monkeypatch.setattr(simhash, "PART", 40)
    choose = random.Random(trees)
    values = []
    for _ in range(60):
        value = choose.getrandbits(64)
        for _ in range(choose.randint(1, 8)):
            values.append(value - (1 << 63))
            for bit in choose.sample(range(64), choose.randint(1, 6)):
                value ^= 1 << bit
    values = sorted(set(values))
    prints = np.array(values, np.int64).view(np.uint64)
    near = [(values[i], values[j]) for i in range(len(values)) for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4)]
    table = spark.createDataFrame([(value,) for value in values], "fingerprint bigint")
    links = [(row.src, row.dst) for row in simhash.near_links(table, 4, trees=trees, leaf=30).collect()]
    assert groups(values, links) == groups(values, near)


def test_odd_rows(odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    of = {row.doc_id: row for row in rows if row.doc_id}
    assert of[3].component_id == of[1].component_id == 1
    assert of[4].component_id == of[5].component_id == of[6].component_id == 4
    assert of[5].fingerprint == "0" * 16
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(row.doc_id) for row in kept.collect()) == ["1", "2", "4", "8", "9", "None"]
    assert simhash.drop_near_duplicates(odd_docs.limit(0)).isEmpty()

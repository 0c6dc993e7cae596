"""Passages found by the automaton equal those of a search for every window."""

import random

import pytest

from lotline.llm import decontamination
from lotline.llm.decontamination import PassageIndex, item_words


def brute_force(words, items, window):
    hit, names = set(), set()
    for name, item in items:
        n = min(window, len(item))
        for at in range(len(item) - n + 1 if n else 0):
            for i in range(len(words) - n + 1):
                if words[i : i + n] == item[at : at + n]:
                    hit.update(range(i, i + n))
                    names.add(name)
    return hit, names


@pytest.mark.parametrize("seed", range(40))
def test_search_equals_brute_force(seed):
    """Few different words make many overlapping, nested and repeated matches."""
    choose = random.Random(seed)
    draw = lambda longest: [choose.choice([b"a", b"b", b"c"]) for _ in range(choose.randint(0, longest))]
    items = [(str(i), draw(12)) for i in range(choose.randint(1, 6))]
    index = PassageIndex(window=4)
    for name, words in items:
        index.add(name, words)
    index.finish()
    for _ in range(20):
        words = draw(30)
        spans, names = index.search(words)
        hit = {i for start, end in spans for i in range(start, end)}
        assert (hit, names) == brute_force(words, items, 4)


def test_words():
    assert b" ".join(item_words("It's Ünder_score 42\x7fx")).decode() == "it s Ünder score 42 x"
    assert item_words(None) == []


PASSAGE = " ".join(f"item{i}" for i in range(20))


@pytest.fixture
def items(spark):
    return spark.createDataFrame([(7, PASSAGE), (8, "Short, item!"), (None, "nameless thing here"), (9, None)], "item_id long, text string")


def test_contaminated_documents_lose_their_passages_and_others_stay(spark, items):
    filler = " ".join(f"f{i}" for i in range(600))
    docs = spark.createDataFrame(
        [(1, f"Before. {PASSAGE.upper()}! After."), (2, f"{filler} {PASSAGE}"), (3, PASSAGE), (4, filler)],
        "doc_id long, text string",
    )
    cleaned = {row.doc_id: row.text for row in decontamination.decontaminate(docs, items).collect()}
    assert cleaned == {1: "Before. ! After.", 2: f"{filler} {PASSAGE}", 4: filler}
    strict = {row.doc_id: row.text for row in decontamination.decontaminate(docs, items, max_words=15).collect()}
    assert strict[2] == f"{filler} "


def test_blocks_of_items_find_the_same(spark, items, odd_docs):
    docs = spark.createDataFrame([(1, f"a short item {PASSAGE} nameless thing here"), (2, None)], "doc_id long, text string")
    results = [
        sorted((r.doc_id, r.n_words, r.n_hit, sorted(r["items"], key=str)) for r in found.selectExpr("*", f"{decontamination.N_HIT} n_hit").collect())
        for found in (decontamination.find_passages(docs, items), decontamination.find_passages(docs, items, block_words=2))
    ]
    assert results[0] == results[1] == [(1, 26, 25, ["7", "8", None]), (2, 0, 0, [])]


def test_odd_rows(odd_docs, items):
    cleaned = decontamination.decontaminate(odd_docs, items)
    assert cleaned.columns == odd_docs.columns
    assert sorted(map(str, cleaned.collect())) == sorted(map(str, odd_docs.collect()))
    assert decontamination.decontaminate(odd_docs, items.limit(0)).count() == odd_docs.count()
    assert decontamination.decontaminate(odd_docs.limit(0), items).isEmpty()

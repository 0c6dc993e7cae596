"""Similarity components against all pairs compared one by one."""

import random

import numpy as np
import pytest

from lotline.llm import token_groups as groups


def plain_set(text, shingle):
    words = (text or "").encode().lower().split()
    runs = [tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    return set(runs) if words else set()


def plain_components(docs, shingle, percent):
    """{doc_id: (size, least doc_id of its component)} from every pair."""
    sets = {doc: plain_set(text, shingle) for doc, text in docs}
    first = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((first[a], first[b]))
                first = {doc: low if name == high else name for doc, name in first.items()}
    return {doc: (len(sets[doc]), first[doc]) for doc in sets}


def made_docs(choose):
    """Texts of all sizes with copies, chains of small changes, and passages that many share."""
    passage, docs = [f"p{i}" for i in range(60)], []
    for _ in range(45):
        words = [f"w{choose.randint(0, 3000)}" for _ in range(choose.choice([1, 2, 5, 9, 12, 15, 30, 90, 300]))]
        if choose.random() < 0.4:
            words = passage[: choose.randint(1, 60)] + words[: choose.randint(1, 20)]
        for _ in range(choose.randint(1, 8)):
            docs.append(" ".join(words))
            for _ in range(choose.randint(0, 1 + len(words) // 40)):
                at = choose.randrange(len(words))
                words[at : at + 1] = choose.choice([[], ["new"], [words[at], f"n{choose.randint(0, 99)}"]])
            words = words or ["none"]
    choose.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("shingle, percent, part", [(3, 90, 1 << 20), (5, 80, 1 << 20), (2, 60, 400)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, shingle, percent, part):
    monkeypatch.setattr(groups, "PART", part)
    docs = made_docs(random.Random(percent))
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in groups.overlap_components(table, shingle, percent).collect()}
    assert found == plain_components(docs, shingle, percent)


def test_groups_with_too_little_in_common_stay_closed():
    sets = [np.arange(start, start + 10, dtype=np.uint64) for start in (0, 5, 6, 7, 100)]
    open_to = groups.qualifying(sets, np.array([True, True, False, False, False]), 90)
    assert open_to.tolist() == [True, True, True, False, False]


def test_odd_rows(odd_docs):
    rows = groups.overlap_components(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in rows if row.doc_id}
    assert found == {
        1: (56, 1), 2: (56, 2), 3: (56, 1), 4: (0, 4), 5: (0, 5), 6: (0, 6), 8: (1000, 8), 9: (1, 9)
    }
    assert all(row.component_id is None for row in rows if row.doc_id is None)
    assert groups.overlap_components(odd_docs.limit(0)).isEmpty()

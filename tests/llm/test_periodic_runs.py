"""Runs against a plain search of every period, and what is left of a text."""

import hashlib
import random

import numpy as np
import pytest

from lotline.llm import periodic_runs as runs


def plain_runs(words, repeats, least):
    """Every maximal stretch of every period, without those that a shorter period explains."""
    found = []
    for period in range(1, len(words)):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            part = words[start : start + length]
            shorter = any(part[p:] == part[:-p] for p in range(1, period))
            if i > start and length >= max(least, repeats * period) and not shorter:
                found.append((start, length, period))
            i += i == start
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("repeats, least", [(4, 6), (3, 6), (5, 9), (4, 1)])
def test_runs_equal_those_of_a_plain_search(repeats, least):
    choose = random.Random(repeats * 10 + least)
    for _ in range(150):
        words, letters = [], choose.choice([1, 2, 9])
        for _ in range(choose.randint(0, 5)):
            block = [choose.randint(0, letters) for _ in range(choose.randint(1, 7))]
            words += block * choose.choice([1, 1, 2, 4, 5, 7])
        hashes = np.array(words, np.uint64) * np.uint64(0x123456789ABCDEF1)
        assert runs.periodic_runs(hashes, repeats, least) == plain_runs(words, repeats, least)


def test_long_periods_and_one_long_run():
    block = np.arange(1, 5001, dtype=np.uint64) * np.uint64(0x123456789ABCDEF1)
    assert runs.periodic_runs(np.tile(block, 4)) == [(0, 20_000, 5000)]
    assert runs.periodic_runs(np.tile(block, 4)[1:]) == []
    assert runs.periodic_runs(np.ones(300_000, np.uint64)) == [(0, 300_000, 1)]


def test_what_is_left_of_a_text(spark):
    docs = spark.createDataFrame([("a b c  b c b c\nb c\td", "own"), (None, None)], "text string, runs string")
    row, empty = runs.with_periodic_runs(docs).collect()
    assert [tuple(run) for run in row.runs] == [(1, 8, 2)]
    assert row.collapsed == "a b c d" and row.doc.runs == "own"
    assert (empty.runs, empty.collapsed) == ([], "")


def test_odd_rows(odd_docs):
    docs = odd_docs.selectExpr("doc_id", "if(doc_id = 9, 'x y x y x y x y z ' || repeat('z ', 7), text) as text")
    rows = runs.run_report(docs).collect()
    assert len(rows) == odd_docs.count()
    nothing = hashlib.sha256(b"").hexdigest()
    for row in rows:
        if row.doc_id == 9:
            assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 8, 2, 4000)
            assert row.runs_sha256 == hashlib.sha256(b"0,8,2\n8,8,1\n").hexdigest()
            assert row.collapsed_sha256 == hashlib.sha256(b"x y z").hexdigest()
        elif row.doc_id == 8:
            assert (row.n_runs, row.start, row.length, row.period) == (1, 0, 40_000, 1000)
        else:
            assert (row.n_runs, row.start, row.period, row.runs_sha256) == (0, None, None, nothing)
    assert runs.run_report(odd_docs.limit(0)).isEmpty()

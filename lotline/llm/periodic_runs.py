"""Find and collapse periodic runs: stretches of a text that say the same words again and again.

A run is a stretch of words in which words ``q`` apart are the same, ``q`` being its smallest period,
and which can't be extended on either side. Those that repeat often enough are junk for training: a
crawler's loop, a stuck generator, a menu copied a hundred times.

Runs are found by seed and extend. A run of at least ``repeats`` periods equals itself, shifted by its
period, over a guaranteed number of words. So an index of the text's k-grams of that length holds each
run at least once as a pair of occurrences, and the distance between the two is the period. One index
serves the periods up to k, since a k-gram at least as long as the period recurs in its run only at
whole periods; the next index, of longer k-grams, serves the longer periods. That makes it enough to
pair each occurrence with the one that follows.

A pair is a seed on the diagonal of its lag, where word i is compared with word i + lag. It is extended
both ways for as long as the words agree. A table holds, by lag, how far the text is covered already,
so that the other seeds of a run are skipped. The work grows with n log n for n words, also for a text
that is one single run.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.hashing import mix, word_hashes
from lotline.llm.texts import add_text_columns

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` words, put together from runs of powers of two."""
    total, width, at, power = None, 1, 0, words
    while width <= k:
        if k & width:
            part = power[at : at + len(words) - k + 1]
            total = part if total is None else mix(total * _BASE + part)
            at += width
        if 2 * width <= k:
            power = mix(power[: len(power) - width] * _BASE + power[width:])
        width *= 2
    return total


def _agree(words: np.ndarray, lag: int, start: int, step: int) -> int:
    """Number of words from ``start`` in direction ``step`` that equal the ones ``lag`` further."""
    limit = len(words) - lag - start if step > 0 else start + 1
    known, width = 0, 64
    while known < limit:
        width = min(2 * width, limit - known)
        a = start + known if step > 0 else start - known - width + 1
        differ = np.flatnonzero(words[a : a + width] != words[a + lag : a + lag + width])
        if len(differ):
            return known + int(differ[0] if step > 0 else width - 1 - differ[-1])
        known += width
    return known


def periodic_runs(words: np.ndarray, repeats: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of at least ``repeats`` periods and ``least`` words.

    ``words`` holds a number for each word. ``repeats`` is 3 or more; runs come by start, then period.
    """
    found, covered = [], {}
    below, k = 0, min(max(least, repeats * period) - period for period in range(1, least + 1))
    while len(words) > k:
        # Shifted by its period, any run of a period above ``below`` overlaps itself over k words.
        grams = _gram_hashes(words, k)
        order = np.argsort(grams, kind="stable")
        same = grams[order[1:]] == grams[order[:-1]]
        if not same.any():
            break  # then no longer k-gram recurs either
        first, lag = order[:-1][same], np.diff(order)[same]
        near = (lag > below) & (lag <= k)
        first, lag = first[near], lag[near]
        by_place = np.argsort(first)
        for at, period in zip(first[by_place].tolist(), lag[by_place].tolist()):
            if at < covered.get(period, 0):
                continue
            start = at - _agree(words, period, at - 1, -1) if at else 0
            end = at + _agree(words, period, at, 1)
            covered[period] = end
            length = end + period - start
            if length >= max(least, repeats * period):
                found.append((start, length, period))
        below, k = k, (repeats - 1) * (k + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeated_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """For each of ``n`` words whether a run has it after its first period."""
    edges = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return np.cumsum(edges[:n]) > 0


def _runs_of(texts: list[str | None], repeats: int, least: int) -> tuple[list, list]:
    raw = [(text or "").encode() for text in texts]
    hashes, counts = word_hashes(raw)
    stops = np.cumsum(counts)
    all_runs, collapsed = [], []
    for data, stop, n in zip(raw, stops.tolist(), counts.tolist()):
        runs = periodic_runs(hashes[stop - n : stop], repeats, least)
        words = data.split()
        if runs:
            words = [word for word, again in zip(words, repeated_words(n, runs)) if not again]
        all_runs.append([{"start": start, "length": length, "period": period} for start, length, period in runs])
        collapsed.append(b" ".join(words).decode())
    return all_runs, collapsed


def with_periodic_runs(docs: DataFrame, repeats: int = 4, least: int = 6) -> DataFrame:
    """``doc`` (all columns of ``docs`` but ``text``), ``runs`` and ``collapsed`` for each row.

    ``runs`` lists ``start`` (number of the first word, from 0), ``length`` and ``period`` in words.
    ``collapsed`` is the text with one period left of each run, words joined by single spaces. Words are
    runs of bytes other than ASCII white space. Null and empty texts have no runs and collapse to the
    empty text; repeated rows are kept.
    """
    columns = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    others = [name for name in docs.columns if name != "text"]
    packed = docs.select(F.struct(*others).alias("doc"), F.col("text"))
    return add_text_columns(packed, "text", columns, lambda texts: _runs_of(texts, repeats, least))


def run_report(docs: DataFrame, repeats: int = 4, least: int = 6) -> DataFrame:
    """One row per document: its number of runs, the longest one, and digests of runs and collapsed text.

    Of equally long runs the first counts, then the one with the least period. Without runs, ``start``,
    ``length``, ``period`` and ``exponent_milli`` are null.
    """
    found = with_periodic_runs(docs.select("doc_id", "text"), repeats, least)
    order = F.transform("runs", lambda run: F.struct((-run["length"]).alias("shorter"), run["start"], run["period"]))
    longest = F.array_min(order)
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    lines = F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc.doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.shorter")).alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.shorter") / F.col("longest.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"),
    )

"""Score texts with an interpolated, modified Kneser-Ney bigram model of the whole corpus.

Counting. Each task counts the word pairs of some million tokens in numpy before anything is
shuffled, so a frequent word costs one entry per task and not one per occurrence. Pairs are dealt
out by their own hash: a word that makes up a third of a corpus spreads over all shards. Each
shard is written to the shared work folder as sorted hash arrays. What is known about single words
(count, distinct predecessors, successors by frequency) is summed in a second, smaller shuffle.

Scoring. Python workers map the arrays into memory and look up the distinct words and pairs of a
batch in sorted order, so the pages that they touch are shared and read in sequence. In a work
folder that isn't a file system of the workers, a shard is copied to local disk at first use.

The model holds every pair of the corpus, frequent or not, and grows with it. So does the number of
shards: one task merges the pairs of ``SHARD_BYTES`` of text at most, on average.
"""

from __future__ import annotations

import atexit
import math
import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.hashing import mix, word_hashes
from lotline.llm.labels import held_out
from lotline.llm.texts import add_text_columns, slices
from lotline.sources.storage import unique_dir
from lotline.sources.tables import read_table

#: Stand for the start of a text (context only) and its end (a token).
START, END = np.uint64(1 << 16), np.uint64(2 << 16)
#: Pairs that a task gathers before it counts them.
BLOCK = 1_500_000
#: Bytes of text to a shard, unless there are more shuffle partitions than such shards.
SHARD_BYTES = 64 << 20
#: Leading bytes of a word's hash that are kept: enough to tell billions of words apart.
WORD_BYTES = 6

#: What is summed for each word: its tokens, distinct predecessors, and distinct successors seen once,
#: twice and more often.
WORD_SUMS = ["tokens", "types", "once", "twice", "more"]


def token_pairs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Previous and next token of every step through the texts, and the number of steps of each."""
    words, counts = word_hashes([(text or "").encode().lower() for text in texts])
    words &= np.uint64(-1 << 8 * (8 - WORD_BYTES) & (1 << 64) - 1)
    ends = np.cumsum(counts)
    following = np.insert(words, ends, END)
    previous = np.insert(words, ends - counts, START)
    return previous, following, counts + 1


def pack(words: np.ndarray) -> np.ndarray:
    """The ``WORD_BYTES`` bytes of each word, as rows; ``unpack`` reads them back."""
    return words.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - WORD_BYTES :]


def unpack(parts: pd.Series) -> np.ndarray:
    packed = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, WORD_BYTES)
    return np.pad(packed, ((0, 0), (8 - WORD_BYTES, 0))).view("<u8")[:, 0]


def pair_keys(previous: np.ndarray, following: np.ndarray) -> np.ndarray:
    return mix(mix(previous) + following)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Equal ranges of hashes, in order."""
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sorted keys, the position of one row of each, and the sums of their values' rows."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]]))
    sums = np.empty((len(first), *values.shape[1:]), values.dtype)
    # One column at a time, so that no second copy of all values is held.
    for column in np.ndindex(values.shape[1:]):
        sums[:, *column] = np.add.reduceat(values[:, *column][order], first) if len(keys) else 0
    return keys[first], order[first], sums


def word_sums(previous: np.ndarray, following: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted words of distinct pairs with the given ``counts``, and the ``WORD_SUMS`` of each."""
    words = np.unique(np.concatenate([previous, following]))
    sums = np.zeros((len(words), len(WORD_SUMS)), np.int64)
    at = np.searchsorted(words, following)
    np.add.at(sums[:, 0], at, counts)
    sums[:, 1] = np.bincount(at, minlength=len(words))
    at = np.searchsorted(words, previous)
    for column, chosen in enumerate([counts == 1, counts == 2, counts > 2], start=2):
        sums[:, column] = np.bincount(at[chosen], minlength=len(words))
    return words, sums


def cut(keys: np.ndarray, shards: int, *columns: np.ndarray) -> Iterator[dict]:
    """Rows of bytes, one for each shard that the sorted ``keys`` reach."""
    edges = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
    for shard in np.flatnonzero(np.diff(edges)):
        part = slice(edges[shard], edges[shard + 1])
        yield {"shard": int(shard)} | {f"c{i}": column[part].tobytes() for i, column in enumerate(columns)}


def _write(folder: str, name: str, array: np.ndarray) -> None:
    """Write under another name, then rename: a task that runs twice leaves one whole file."""
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path)
    draft = f"{path}/.{name}-{os.getpid()}-{os.urandom(4).hex()}"
    with files.open_output_stream(draft) as out:
        np.save(out, array)
    files.move(draft, f"{path}/{name}.npy")


@cache
def _mapped(folder: str, name: str) -> np.ndarray | None:
    """The array in a file, mapped into memory; None if the shard is empty."""
    files, path = FileSystem.from_uri(folder)
    path = f"{path}/{name}.npy"
    if not files.get_file_info(path).is_file:
        return None
    if not isinstance(files, LocalFileSystem):
        handle, local = tempfile.mkstemp(suffix=".npy")
        atexit.register(os.unlink, local)
        with os.fdopen(handle, "wb") as out, files.open_input_stream(path) as stream:
            while block := stream.read(1 << 24):
                out.write(block)
        path = local
    return np.load(path, mmap_mode="r")


def look_up(folder: str, kind: str, shards: int, keys: np.ndarray, width: int) -> np.ndarray:
    """Values stored for the sorted distinct ``keys``, zeros where there are none."""
    found = np.zeros((len(keys), width), np.int64)
    edges = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
    for shard in np.flatnonzero(np.diff(edges)):
        stored = _mapped(folder, f"{kind}-keys-{shard}")
        if stored is not None:
            wanted = keys[edges[shard] : edges[shard + 1]]
            at = np.minimum(np.searchsorted(stored, wanted), len(stored) - 1)
            known = stored[at] == wanted
            values = _mapped(folder, f"{kind}-values-{shard}")
            found[edges[shard] : edges[shard + 1]][known] = values[at[known]]
    return found


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Chen and Goodman's discounts for counts 0, 1, 2 and more, from the number of items seen
    once to four times; constants where a corpus is too small to tell."""
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    estimates = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0, *(min(max(d, 0.05), k + 0.95) for k, d in enumerate(estimates))])


@dataclass(frozen=True)
class BigramModel:
    """A counted corpus: where its arrays are, and its totals."""

    folder: str
    shards: int
    tokens: int
    vocabulary: int
    texts: int
    pair_types: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    new_word: float

    def score(self, texts: list[str | None]) -> list[np.ndarray]:
        """Tokens, known tokens, add-one unigram score and model score (log10) of each text."""
        previous, following, steps = token_pairs(texts)
        words, at = np.unique(np.concatenate([previous, following]), return_inverse=True)
        sums = look_up(self.folder, "word", self.shards, words, len(WORD_SUMS))
        keys, pair_at = np.unique(pair_keys(previous, following), return_inverse=True)
        pairs = look_up(self.folder, "pair", self.shards, keys, 1)[pair_at, 0]
        context, token = at[: len(previous)], at[len(previous) :]

        count, types = sums[:, 0], sums[:, 1]
        base = np.log10((count + 1) / (self.tokens + self.vocabulary + 1))
        cut_types = types - np.array(self.word_discounts)[np.minimum(types, 3)]
        lower = cut_types / max(self.pair_types, 1) + self.new_word

        total = np.where(words == START, self.texts, count)
        pair_cut = np.array(self.pair_discounts)
        left_over = np.where(total > 0, sums[:, 2:] @ pair_cut[1:] / np.maximum(total, 1), 1.0)
        direct = (pairs - pair_cut[np.minimum(pairs, 3)]) / np.maximum(total, 1)[context]
        chance = np.log10(direct + left_over[context] * lower[token])

        starts = np.cumsum(steps) - steps
        add = lambda values: np.add.reduceat(values, starts) if len(starts) else values
        return [steps, add((count > 0)[token].astype(np.int64)), add(base[token]), add(chance)]


def train(texts: DataFrame) -> BigramModel:
    """Count all words and pairs of the column ``text``; null and empty texts are an end alone."""
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / SHARD_BYTES))
    folder = unique_dir(spark, "bigrams")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            previous, following = map(np.concatenate, zip(*held))
            held.clear()
            keys, one, sums = sum_by_key(pair_keys(previous, following), np.ones(len(previous), np.int32))
            yield from map(_row, cut(keys, shards, pack(previous[one]), pack(following[one]), sums.astype(np.int32)))

        for batch in batches:
            for part in slices(batch, "text"):
                held.append(token_pairs(part.column("text").to_pylist())[:2])
                size += len(held[-1][0])
                if size >= BLOCK:
                    yield from counted()
                    size = 0
        if size:
            yield from counted()

    def merge_pairs(frame: pd.DataFrame) -> pd.DataFrame:
        previous, following = unpack(frame["c0"]), unpack(frame["c1"])
        counts = np.frombuffer(b"".join(frame["c2"]), np.int32).astype(np.int64)
        keys, one, sums = sum_by_key(pair_keys(previous, following), counts)
        shard = frame["shard"].iloc[0]
        _write(folder, f"pair-values-{shard}", sums[:, None].astype(np.min_scalar_type(int(sums.max()))))
        _write(folder, f"pair-keys-{shard}", keys)
        words, totals = word_sums(previous[one], following[one], sums)
        rows = pd.DataFrame(cut(words, shards, pack(words), totals))
        frequencies = np.bincount(np.minimum(sums, 5), minlength=6)[1:5].tolist()
        return rows.assign(frequencies=[frequencies] + [None] * (len(rows) - 1))

    def merge_words(frame: pd.DataFrame) -> pd.DataFrame:
        words, _, sums = sum_by_key(unpack(frame["c0"]), np.frombuffer(b"".join(frame["c1"]), np.int64).reshape(-1, len(WORD_SUMS)))
        shard = frame["shard"].iloc[0]
        _write(folder, f"word-values-{shard}", sums)
        _write(folder, f"word-keys-{shard}", words)
        pairs = np.sum([[0] * 4, *frame["frequencies"].dropna()], axis=0).tolist()
        frequencies = np.bincount(np.minimum(sums[:, 1], 5), minlength=6)[1:5].tolist()
        totals = [sums[:, 0].sum(), (sums[:, 0] > 0).sum(), sums[words == END, 0].sum(), sums[:, 1].sum()]
        return pd.DataFrame({"totals": [[*map(int, totals), *pairs, *frequencies, int((sums[:, 1] > 2).sum())]]})

    pairs = texts.select(F.col("text").cast("string")).mapInArrow(count, "shard int, c0 binary, c1 binary, c2 binary")
    merged = "shard int, c0 binary, c1 binary, frequencies array<bigint>"
    words = pairs.groupBy("shard").applyInPandas(merge_pairs, merged)
    totals = words.groupBy("shard").applyInPandas(merge_words, "totals array<bigint>").collect()
    totals = np.sum([[0] * 13, *(row[0] for row in totals)], axis=0).tolist()
    tokens, vocabulary, ended, types = totals[:4]
    pair_cut, few, more = discounts(*totals[4:8]), totals[8:12], totals[12]
    word_cut = discounts(*few)
    spared = float(word_cut[1:] @ [few[0], few[1], more]) / types if types else 1.0
    new_word = spared / (vocabulary + 1)
    return BigramModel(folder, shards, tokens, vocabulary, ended, types, tuple(pair_cut), tuple(word_cut), new_word)


def _row(values: dict) -> pa.RecordBatch:
    types = [pa.int32() if name == "shard" else pa.binary() for name in values]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values.values(), types)], names=list(values))


def score_texts(docs: DataFrame, model: BigramModel) -> DataFrame:
    """``docs`` without ``text``, and with ``n_tokens``, ``n_known``, ``base_score`` and ``score``."""
    columns = "n_tokens bigint, n_known bigint, base_score double, score double"
    return add_text_columns(docs, "text", columns, model.score)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of ``documents`` with a model of those outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out(7, 2).alias("held_out"), "text")
    model = train(docs.where(~F.col("held_out")))
    scored = score_texts(docs, model).withColumn("train_tokens", F.lit(model.tokens).cast("bigint"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")

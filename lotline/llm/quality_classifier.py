"""Score the quality of texts from random-indexing word vectors and a small neural network.

Random indexing: every word has a fixed, sparse index vector of +1 and -1, drawn from its hash. The
vector of a word is the sum of the index vectors of its neighbours over the whole corpus, so words
in similar company get similar vectors, without a matrix of all pairs. A table of ``SLOTS`` rows, a few
MB whatever the vocabulary, holds the vectors: one hash of a word leads to the row of the first half of
its vector, another one to that of the second. Words that share one row hardly ever share both, so a
rare word is never taken for a frequent one. Sums of integers and gaps between texts make the result
independent of how rows are split among tasks and of the order in which these finish.

A document is the mean and the spread of its words' vectors: the mean tells what it is made of,
the spread how much its words vary. A network with one hidden layer learns from a bounded sample
of labelled documents, and a temperature fitted on a part that it hasn't seen turns its outputs
into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.hashing import run_hashes
from lotline.llm.labels import held_out, labelled_sample
from lotline.llm.texts import add_text_columns, slices
from lotline.sources.storage import checkpointed
from lotline.sources.tables import read_table

#: Rows for each half of the word vectors.
SLOT_BITS = 15
HALVES = 2
SLOTS = HALVES << SLOT_BITS
SIZE = 32
WIDTH = SIZE // HALVES
REACH = 2
#: Words handled at a time; bounds a worker's memory.
BLOCK = 1 << 16
#: Labelled documents that the network learns from, at most.
SAMPLE = 20_000

#: 0: white space, 1: letters, digits and characters beyond ASCII, 2: punctuation and symbols.
_KIND = np.array([0 if b in b" \t\n\v\f\r" else 1 if chr(b).isalnum() or b > 127 else 2 for b in range(256)], np.uint8)


def word_slots(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For each half, the slots of all words in order; and the number of words of each text.

    A word is a run of letters and digits or a run of symbols: ``end.***`` has two.
    """
    encoded = [(text or "").encode() for text in texts]
    data = np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)
    kinds = _KIND[data]
    edges = np.flatnonzero(np.diff(kinds)) + 1
    starts = edges[kinds[edges] > 0]
    ends = edges[kinds[edges - 1] > 0]
    stops = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1)
    counts = np.diff(np.searchsorted(starts, stops, "right"), prepend=0)
    hashes = run_hashes(data, starts, ends)
    bits = [hashes << np.uint64(half * SLOT_BITS) >> np.uint64(64 - SLOT_BITS) for half in range(HALVES)]
    return np.array([part.astype(np.int64) + (half << SLOT_BITS) for half, part in enumerate(bits)]), counts


def index_vectors() -> np.ndarray:
    """For each slot, two entries of +1 or -1 at random places; the last row, for gaps, is empty."""
    random = np.random.default_rng(11)
    vectors = np.zeros((SLOTS + 1, WIDTH), np.int8)
    places = np.argsort(random.random((SLOTS, WIDTH)), axis=1)[:, :2]
    np.put_along_axis(vectors[:SLOTS], places, random.choice(np.array([-1, 1], np.int8), (SLOTS, 2)), axis=1)
    return vectors


def add_contexts(sums: np.ndarray, index: np.ndarray, slots: np.ndarray) -> None:
    """Add to each word's row the index vectors of the words up to ``REACH`` away from it."""
    for at in range(0, len(slots), BLOCK):
        end = min(at + BLOCK, len(slots))
        low, high = max(0, at - REACH), min(len(slots), end + REACH)
        near = np.pad(index[slots[low:high]], ((REACH - at + low, REACH - high + end), (0, 0)))
        around = sum(near[shift : shift + end - at] for shift in range(2 * REACH + 1) if shift != REACH)
        words = slots[at:end]
        order = np.argsort(words, kind="stable")
        first = np.flatnonzero(np.diff(words[order], prepend=-1))
        sums[words[order][first]] += np.add.reduceat(around[order], first, axis=0, dtype=np.int32)


def spaced(slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``slots`` with gaps between texts, so that no text's end is in the company of the next one's start."""
    return np.insert(slots, np.repeat(np.cumsum(counts)[:-1], REACH), SLOTS)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """One half vector of unit length per slot, from all rows of the column ``text``.

    Each task sums its own table, and the tables are added in ``SLOTS / 1024`` groups.
    """

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, sums = index_vectors(), np.zeros((SLOTS + 1, WIDTH), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                halves, counts = word_slots(part.column("text").to_pylist())
                for slots in halves:
                    add_contexts(sums, index, spaced(slots, counts))
        if sums.any():
            bands = [band.tobytes() for band in np.split(sums[:SLOTS], SLOTS // 1024)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(bands)), pa.int32()), pa.array(bands, pa.binary())], names=["band", "sums"]
            )

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for frame in frames:
            for band, sums in zip(frame["band"], frame["sums"]):
                totals[band] = totals.get(band, 0) + np.frombuffer(sums, np.int64)
        yield pd.DataFrame({"band": list(totals), "sums": [total.tobytes() for total in totals.values()]})

    schema = "band int, sums binary"
    parts = texts.select(F.col("text").cast("string")).mapInArrow(contexts, schema)
    table = np.zeros((SLOTS // 1024, 1024 * WIDTH))
    for row in parts.repartition("band").mapInPandas(add, schema).collect():
        table[row.band] = np.frombuffer(row.sums, np.int64)
    table = table.reshape(SLOTS, WIDTH)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    return table.astype(np.float32)


def pool(powers: np.ndarray, texts: list[str | None]) -> np.ndarray:
    """Per text: mean and spread of its words' vectors, and the logarithm of its length.

    A row of ``powers`` holds half a word's vector and its squares.
    """
    halves, counts = word_slots(texts)
    sums = np.zeros((HALVES, len(texts), 2 * WIDTH))
    owner = np.repeat(np.arange(len(texts)), counts)
    for at in range(0, len(owner), BLOCK):
        texts_here = owner[at : at + BLOCK]
        first = np.flatnonzero(np.diff(texts_here, prepend=-1))
        for half, slots in enumerate(halves):
            sums[half, texts_here[first]] += np.add.reduceat(powers[slots[at : at + BLOCK]], first, axis=0)
    sums /= np.maximum(counts, 1)[:, None]
    mean, square = np.hstack(sums[:, :, :WIDTH]), np.hstack(sums[:, :, WIDTH:])
    return np.hstack([mean, np.sqrt(np.maximum(square - mean**2, 0)), np.log1p(counts)[:, None]]).astype(np.float32)


class Network:
    """Two dense layers; ``chances`` are probabilities of label 1, calibrated by a temperature."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, rounds: int = 3000, seed: int = 5):
        random = np.random.default_rng(seed)
        self.mean, self.scale = inputs.mean(0), inputs.std(0) + 1e-3
        apart = random.random(len(labels)) < 0.2
        x, y = (inputs[~apart] - self.mean) / self.scale, labels[~apart].astype(float)
        width = inputs.shape[1]
        self.layers = [
            random.normal(0, width**-0.5, (width, hidden)),
            np.zeros(hidden),
            random.normal(0, hidden**-0.5, hidden),
            np.zeros(1),
        ]
        first, second = ([np.zeros_like(w) for w in self.layers] for _ in range(2))
        for step in range(1, rounds + 1 if len(y) else 1):
            rows = random.integers(0, len(y), 256)
            middle = np.tanh(x[rows] @ self.layers[0] + self.layers[1])
            error = (sigmoid(middle @ self.layers[2] + self.layers[3]) - y[rows]) / len(rows)
            back = np.outer(error, self.layers[2]) * (1 - middle**2)
            slopes = [x[rows].T @ back, back.sum(0), middle.T @ error, error.sum(keepdims=True)]
            for w, slope, m, v in zip(self.layers, slopes, first, second):  # Adam with weight decay
                m += 0.1 * (slope + 1e-4 * w - m)
                v += 0.001 * (slope**2 - v)
                w -= 0.003 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.temperature = 1.0
        if apart.any():
            outputs, truth = self.outputs(inputs[apart]), labels[apart]
            losses = {t: np.logaddexp(0, np.where(truth == 1, -outputs, outputs) / t).mean() for t in np.geomspace(0.25, 8, 60)}
            self.temperature = min(losses, key=losses.get)

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        middle = np.tanh((inputs - self.mean) / self.scale @ self.layers[0] + self.layers[1])
        return middle @ self.layers[2] + self.layers[3]

    def chances(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.outputs(inputs) / self.temperature)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -60, 60)))


def classify(docs: DataFrame, labels: DataFrame, label: str, sample: int = SAMPLE, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``held_out``; labels of held-out rows are never read.
    Word vectors come from all texts. Null and empty texts are scored as texts without words.
    Without any labelled row, all scores are those of an untrained network.
    """
    docs = docs.select("doc_id", "held_out", "text")
    spark = docs.sparkSession
    vectors = word_vectors(docs)
    powers = spark.sparkContext.broadcast(np.hstack([vectors, vectors**2]))
    pooled = add_text_columns(docs, "text", "features array<float>", lambda texts: [list(pool(powers.value, texts))])
    pooled = checkpointed(pooled)
    rows = labelled_sample(pooled, labels, label, sample).select("features", "label").toPandas()
    inputs = np.array(rows["features"].tolist(), np.float32).reshape(len(rows), 2 * SIZE + 1)
    network = spark.sparkContext.broadcast(Network(inputs if len(rows) else np.zeros((1, 2 * SIZE + 1)), rows["label"].to_numpy()))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            inputs = np.array(frame.pop("features").tolist(), np.float32).reshape(len(frame), 2 * SIZE + 1)
            yield frame.assign(score=network.value.chances(inputs))

    kept = pooled.drop("features")
    scored = pooled.mapInPandas(score, kept.schema.add("score", "double"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learnt from ``labels`` outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out(5, 0))
    return classify(docs, read_table(spark, tables_dir, "labels"), "quality")

"""Near-duplicate documents by SimHash, found with vantage-point trees.

A document's fingerprint is 64 bits: the majority, bit by bit, of the hashes of its word shingles.
Documents link when their fingerprints differ in at most ``max_bits`` bits, and linked documents
form components.

Equal fingerprints are merged first, so a text copied a million times is searched once. Distinct
fingerprints then meet in the leaves of vantage-point trees. A node of such a tree has a vantage
point and a radius; fingerprints within the radius go left, others right. By the triangle
inequality, a neighbour within t bits is in the same branch unless the distance is within t of the
radius, so a fingerprint near the border enters both branches.

On all 64 bits, most fingerprints are near every border and the trees prune little. Each tree
therefore measures distance on its own share of the bits. Two fingerprints that differ in d bits
differ in at most d // trees bits on one of the shares, so one tree at least brings them together.
With one tree more than ``max_bits``, that tolerance is zero and no fingerprint enters two
branches. The trees are fitted to a bounded sample; every fingerprint is placed and compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.texts import add_text_columns, pack, unpack
from lotline.operators.graph import connected_components
from lotline.sources.storage import checkpointed
from lotline.sources.tables import read_table

SEED = 42
SAMPLE = 20_000
LEAF = 2_000
#: Leaves of more fingerprints are compared in tiles of two parts each.
PART = 8_000
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority of the XXH64 bits of all ``shingle``-word runs, as a signed 64-bit number.

    A-Z count as lower case; words end at ASCII white space. Fewer words than ``shingle`` are one
    run; without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    runs = max(1, len(words) - shingle + 1)
    starts = [0, *(ends[: runs - 1] + 1).tolist()]
    stops = ends[-runs:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, runs, BLOCK):
        part = zip(starts[at : at + BLOCK], stops[at : at + BLOCK])
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in part], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > runs, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int, keep_text: bool = False) -> DataFrame:
    """``docs`` with the column ``fingerprint``."""
    compute = lambda texts: [[fingerprint(text, shingle) for text in texts]]
    return add_text_columns(docs, "text", "fingerprint bigint", compute, keep_text)


class VantageTree:
    """A vantage-point tree on the bits of ``mask``, fitted to a sample of fingerprints."""

    def __init__(self, sample: np.ndarray, mask: int, depth: int, seed: int):
        self.mask = np.uint64(mask)
        self.nodes: dict[int, tuple[np.uint64, int]] = {}
        random = np.random.default_rng(seed)
        parts = {1: sample & self.mask}
        for _ in range(depth):
            following = {}
            for node, members in parts.items():
                choice = self._vantage(members, random)
                if choice is None:
                    continue
                self.nodes[node] = choice
                near = np.bitwise_count(members ^ choice[0]) <= choice[1]
                following[2 * node], following[2 * node + 1] = members[near], members[~near]
            parts = following

    @staticmethod
    def _vantage(members: np.ndarray, random: np.random.Generator) -> tuple[np.uint64, int] | None:
        """Of some points, the one whose median distance halves ``members`` best; None if none parts them."""
        best, choice = 0.0, None
        for point in random.choice(members, min(8, len(members)), replace=False) if len(members) > 1 else ():
            distances = np.bitwise_count(members ^ point)
            for radius in {int(np.median(distances)), int(np.median(distances)) - 1}:
                share = float((distances <= radius).mean())
                if min(share, 1 - share) > best:
                    best, choice = min(share, 1 - share), (point, radius)
        return choice

    def place(self, prints: np.ndarray, tolerance: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the positions of the ``prints`` that enter it."""
        todo = [(1, np.arange(len(prints)))]
        while todo:
            node, at = todo.pop()
            if node not in self.nodes:
                yield node, at
                continue
            point, radius = self.nodes[node]
            distances = np.bitwise_count((prints[at] & self.mask) ^ point).astype(np.int64)
            todo.append((2 * node, at[distances <= radius + tolerance]))
            todo.append((2 * node + 1, at[distances > radius - tolerance]))


def leaf_links(prints: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that connect what is connected among ``prints``: each member to its group's first."""
    left, members, leaders = prints, [], []
    while len(left) > 1:
        leader, left = left[0], left[1:]
        reached = left[:0]
        frontier = np.array([leader])
        while len(frontier) and len(left):
            near = np.bitwise_count(left ^ frontier[0]) <= max_bits
            frontier = frontier[1:]
            if near.any():
                frontier = np.concatenate([frontier, left[near]])
                reached = np.concatenate([reached, left[near]])
                left = left[~near]
        members.append(reached)
        leaders.append(np.full(len(reached), leader))
    if not members:
        return [], []
    return np.concatenate(members).view(np.int64), np.concatenate(leaders).view(np.int64)


def near_links(prints: DataFrame, max_bits: int, trees: int | None = None, leaf: int = LEAF) -> DataFrame:
    """Links (``src``, ``dst``) that connect all ``fingerprint`` values within ``max_bits`` bits.

    ``prints`` holds distinct values. Pairs that are connected through others may have no link of
    their own.
    """
    trees = trees or max_bits + 1
    total = prints.count()
    share = min(1.0, SAMPLE / max(total, 1))
    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < math.ceil(share * (1 << 20)))
    sample = np.sort(np.array([row[0] for row in sample.limit(2 * SAMPLE).collect()], np.int64)).view(np.uint64)
    depth = max(0, math.ceil(math.log2(max(total, 1) / leaf)))
    masks = [sum(1 << bit for bit in range(tree, 64, trees)) for tree in range(trees)]
    forest = prints.sparkSession.sparkContext.broadcast(
        [VantageTree(sample, mask, depth, seed) for seed, mask in enumerate(masks)]
    )
    tolerance = max_bits // trees

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fingerprint"].to_numpy(np.int64)
            for number, tree in enumerate(forest.value):
                for node, at in tree.place(values.view(np.uint64), tolerance):
                    yield pd.DataFrame({"tree": number, "leaf": node, "fingerprint": values[at]})

    placed = checkpointed(prints.mapInPandas(place, "tree int, leaf bigint, fingerprint bigint"))
    sizes = placed.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / PART).alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    tiles = placed.join(sizes, ["tree", "leaf"]).withColumn("part", part)
    tiles = tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = tiles.withColumns({"a": F.least("part", "other"), "b": F.greatest("part", "other")})

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(frame["fingerprint"].to_numpy(np.int64)).view(np.uint64)
        src, dst = leaf_links(values, max_bits)
        return pd.DataFrame({"src": src, "dst": dst})

    keys = ["tree", "leaf", "a", "b"]
    return tiles.select(*keys, "fingerprint").groupBy(*keys).applyInPandas(compare, "src bigint, dst bigint")


def near_components(printed: DataFrame, max_bits: int) -> DataFrame:
    """For each distinct ``fingerprint`` of ``printed`` (``doc_id``, ``fingerprint``): ``component_id``,
    the least doc_id of its component, and ``keeper``, a fingerprint that this document has."""
    prints = checkpointed(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = checkpointed(near_links(prints.select("fingerprint"), max_bits))
    linked = links.select(F.explode(F.array("src", "dst")).alias("id"))
    groups = connected_components(linked, links).withColumnRenamed("id", "fingerprint")
    prints = prints.join(groups, "fingerprint", "left")
    prints = checkpointed(prints.withColumn("component", F.coalesce("component", "fingerprint")))
    first = F.min(F.struct(F.col("first_id").isNull(), "first_id", "fingerprint")).alias("first")
    firsts = checkpointed(prints.groupBy("component").agg(first))  # so that a large component can be split
    return prints.join(firsts, "component").select(
        "fingerprint", F.col("first.first_id").alias("component_id"), F.col("first.fingerprint").alias("keeper")
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Null and empty texts have fingerprint zero and so are copies of one another. Rows without a
    doc_id take part in links, but never name a component unless all its rows lack one.
    """
    printed = checkpointed(with_fingerprints(docs.select("doc_id", "text"), shingle))
    components = near_components(printed, max_bits)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return printed.join(components, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each component: that with the least doc_id."""
    printed = checkpointed(with_fingerprints(docs.select("doc_id", "text"), shingle))
    keepers = near_components(printed, max_bits).where(F.col("fingerprint") == F.col("keeper"))
    keepers = keepers.select("component_id", F.col("fingerprint").alias("_keeper"))
    kept = with_fingerprints(pack(docs, "doc_id"), shingle, keep_text=True).join(
        keepers, (F.col("fingerprint") == F.col("_keeper")) & F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    return kept.dropDuplicates(["fingerprint", "doc_id"]).transform(unpack, docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table: four-word shingles, four bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))

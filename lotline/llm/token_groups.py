"""Documents that share most of their word runs, found with a token-group matrix.

A document's set holds its distinct runs of ``shingle`` words, its tokens. Two documents link when their
sets have a Jaccard similarity of at least ``percent`` / 100; linked documents form components.

Similar sets are partitioned into groups, and for each group the union of its tokens is at hand. A set
that lacks too many of its tokens in this union can't be similar to any member, so only the groups whose
overlap is high enough are opened, and their members compared.

Asking every group would take all pairs of sets and groups. Instead, a set meets only the groups with
which it shares a block. The range of token hashes is cut into blocks, a few more than the greatest
number of tokens in which two similar sets of that size can differ. Each differing token spoils one
block at most, so similar sets agree in a whole block. A block has several tokens, so what agrees in
one has more in common than a frequent phrase. Blocks with hardly any tokens say little and are left out,
but for sets that have more of them than there are spare blocks.

Equal sets are treated as one throughout, so the copies of a text are never compared.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.hashing import mix, word_hashes
from lotline.llm.texts import add_text_columns
from lotline.operators.graph import connected_components
from lotline.operators.membership import key_filter, possibly_among
from lotline.sources.storage import checkpointed
from lotline.sources.tables import read_table

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Groups with more tokens than this are compared in tiles of two parts each.
PART = 1 << 20


def token_sets(texts: list[str | None], shingle: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``shingle``-word runs of each text.

    A-Z count as lower case. Fewer words than ``shingle`` are one run; without words the set is empty.
    """
    words, counts = word_hashes([(text or "").encode().lower() for text in texts])
    runs = np.zeros(max(0, len(words) - shingle + 1), np.uint64)
    for at in range(shingle):
        runs = runs * _BASE + words[at : at + len(runs)]
    runs = mix(runs)
    found, start = [], 0
    for n in counts.tolist():
        if 0 < n < shingle:
            part = runs[:0]
            for word in words[start : start + n]:
                part = (part if len(part) else np.array([n], np.uint64)) * _BASE + word
            part = mix(part)
        else:
            part = np.sort(runs[start : start + max(0, n - shingle + 1)])
            part = part[np.append(True, part[1:] != part[:-1])] if n else part
        found.append(part)
        start += n
    return found


def size_classes(percent: int, size: int) -> tuple[tuple[int, int, int, int], ...]:
    """How to cut a set of ``size`` tokens: (class, blocks, spare ones, least tokens of a full one).

    Sets that may be similar have a class in common. There is none where only equal sets are similar.
    """
    if percent >= 100:
        return ()
    ratio = max(1.5, 100 / percent)
    low = math.ceil(percent * math.ceil(100 / (100 - percent)) / 100)
    found, number = [], 0
    while low <= size * 100 // percent:
        high = math.ceil(low * ratio)
        if size < high:
            differing = 2 * (high - 1) * (100 - percent) // (100 + percent)
            spare = 1 + (differing + 1) // 7
            blocks = differing + 1 + spare
            if size >= percent * low / 100:
                found.append((number, blocks, spare, max(1, low // (2 * blocks))))
        low, number = high, number + 1
    return tuple(found)


def block_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the blocks of a sorted set of tokens."""
    keys = []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens)])
    for number, blocks, spare, full in size_classes(percent, len(tokens)):
        cuts = np.arange(1, blocks, dtype=np.uint64) * np.uint64((1 << 64) // blocks)
        edges = np.concatenate([[0], np.searchsorted(tokens, cuts), [len(tokens)]])
        sizes = np.diff(edges)
        names = np.arange(blocks, dtype=np.uint64) + np.uint64(number << 40)
        key = mix((sums[edges[1:]] - sums[edges[:-1]]) * _BASE + names)
        enough = sizes >= full
        keys.append(key if blocks - enough.sum() > spare else key[enough])
    return np.concatenate(keys) if keys else tokens[:0]


def _name(tokens: np.ndarray) -> int | None:
    """A number that equal sets share; none for the empty set."""
    return int(mix(tokens.sum(keepdims=True) + np.uint64(len(tokens))).view("i8")[0]) if len(tokens) else None


def _describe(texts: list[str | None], shingle: int, percent: int) -> tuple[list, list, list]:
    sets = token_sets(texts, shingle)
    return list(map(len, sets)), list(map(_name, sets)), [block_keys(tokens, percent).view("i8") for tokens in sets]


def _packed(texts: list[str | None], shingle: int) -> tuple[list, list]:
    sets = token_sets(texts, shingle)
    return list(map(_name, sets)), [tokens.tobytes() for tokens in sets]


def qualifying(sets: list[np.ndarray], member: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``sets`` belong to a group or overlap with its token union enough to be similar to a member."""
    union = np.unique(np.concatenate([tokens for tokens, own in zip(sets, member) if own]))
    asking = np.flatnonzero(~member)
    open_to = member.copy()
    if len(asking):
        tokens = np.concatenate([sets[i] for i in asking])
        at = np.minimum(np.searchsorted(union, tokens), len(union) - 1)
        sizes = np.array([len(sets[i]) for i in asking])
        overlap = np.add.reduceat((union[at] == tokens).astype(np.int64), np.cumsum(sizes) - sizes)
        open_to[asking] = 100 * overlap >= percent * sizes
    return open_to


def set_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what is connected among ``sets``: positions of each set and its component's first.

    A set that is reached takes no further part but to reach others, so large components need few rounds.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    tokens, flat = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(flat, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(tokens), bool)
    links, left = [], np.arange(len(sets))
    while len(left) > 1:
        leader, left, flat = left[0], left[1:], flat[sizes[left[0]] :]
        waiting = [leader]
        while waiting and len(left):
            asking = waiting.pop()
            marked[own[asking]] = True
            common = np.add.reduceat(marked[flat].astype(np.int64), np.cumsum(sizes[left]) - sizes[left])
            marked[own[asking]] = False
            near = 100 * common >= percent * (sizes[asking] + sizes[left] - common)
            if near.any():
                links += [(int(reached), int(leader)) for reached in left[near]]
                waiting += left[near].tolist()
                flat, left = flat[np.repeat(~near, sizes[left])], left[~near]
    return links


def _open_groups(percent: int):
    """Compare the rows of each tile: ``group``, ``a``, ``b``, ``member``, ``set`` and ``tokens``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(batch.column(name).to_pylist() for name in ("group", "a", "b", "member", "set", "tokens")))
        )
        for _, tile in itertools.groupby(rows, lambda row: row[:3]):
            *_, member, names, tokens = zip(*tile)
            sets, member = [np.frombuffer(data, np.uint64) for data in tokens], np.array(member)
            if len(sets) < 2 or not member.any():
                continue
            names = np.array(names)[open_to := qualifying(sets, member, percent)]
            links = set_links([sets[i] for i in np.flatnonzero(open_to)], percent)
            src, dst = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_pydict({"src": names[src], "dst": names[dst]})

    return compare


def set_groups(described: DataFrame) -> DataFrame:
    """Groups of similar sets and who asks them: ``set``, ``group``, and ``member`` (or else it only asks).

    ``described`` has a row per document with ``set`` and its ``blocks``. Sets that share no block with
    another one are left out. A set is a member of the group of the least set that it shares a block with,
    and asks the groups of all others it shares one with; of two groups, the greater one's members ask.
    """
    blocks = described.select("set", F.explode("blocks").alias("block"))
    ends = blocks.groupBy("block").agg(F.min("set").alias("least"), F.max("set").alias("greatest"))
    shared = checkpointed(ends.where("least < greatest").select("block", "least"))
    met = possibly_among(blocks, F.col("block"), key_filter(shared, "block")).distinct()
    met = checkpointed(met.join(shared, "block"))
    homes = checkpointed(met.groupBy("set").agg(F.min("least").alias("home")))
    placed = checkpointed(met.select("set", "block").join(homes, "set"))
    there = checkpointed(placed.groupBy("block", F.col("home").alias("group")).agg(F.count("*").alias("n")))
    asks = placed.join(there.select("block", "group"), "block").where("group < home").select("set", "group").distinct()
    members = homes.select("set", F.col("home").alias("group"), F.lit(True).alias("member"))
    return members.unionByName(asks.withColumn("member", F.lit(False)))


def similar_sets(docs: DataFrame, described: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect all sets of ``described`` whose similarity is high enough."""
    groups = checkpointed(set_groups(described))
    # One document of each set in a group gives its tokens; the others' texts aren't read again.
    holder = F.min(F.xxhash64("doc_id")).alias("holder")
    held = described.groupBy("set").agg(holder, F.first("n_shingles").alias("size"))
    held = checkpointed(held.join(groups.select("set").distinct(), "set"))
    texts = possibly_among(docs.select("doc_id", "text"), F.xxhash64("doc_id"), key_filter(held, "holder"))
    packed = add_text_columns(
        texts.select("text"), "text", "set bigint, tokens binary", lambda texts: _packed(texts, shingle)
    )
    packed = checkpointed(packed.join(held.select("set"), "set").groupBy("set").agg(F.first("tokens").alias("tokens")))

    placed = groups.join(held.select("set", "size"), "set")
    parts = placed.groupBy("group").agg(F.ceil(F.sum("size") / PART).alias("parts"))
    tiles = placed.join(checkpointed(parts), "group").withColumn("part", F.pmod(F.xxhash64("set"), F.col("parts")))
    tiles = tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = tiles.select("set", "group", "member", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
    tile = ["group", "a", "b"]
    rows = tiles.join(packed, "set").repartition(*tile).sortWithinPartitions(*tile)
    return rows.mapInArrow(_open_groups(percent), "src bigint, dst bigint")


def overlap_components(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` (size of the set) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the least doc_id of the component. Null and empty texts have empty sets and are
    components of their own, named by their doc_id. Rows without a doc_id take part in links, but name no
    component: it is null if all its rows lack one. Repeated rows are copies of one another.
    """
    columns = "n_shingles bigint, set bigint, blocks array<bigint>"
    compute = lambda texts: _describe(texts, shingle, percent)
    described = checkpointed(add_text_columns(docs.select("doc_id", "text"), "text", columns, compute))
    links = checkpointed(similar_sets(docs, described.where("set is not null"), shingle, percent))
    linked = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)
    sets = described.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("first_id"))
    sets = sets.join(linked.withColumnRenamed("id", "set"), "set", "left")
    sets = checkpointed(sets.withColumn("component", F.coalesce("component", "set")))
    firsts = checkpointed(sets.groupBy("component").agg(F.min("first_id").alias("component_id")))
    named = checkpointed(sets.join(firsts, "component").select("set", "component_id"))
    found = described.select("doc_id", "n_shingles", "set").join(named, "set", "left")
    own = F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id"))


def document_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the ``documents`` table: three-word runs, nine tenths of them in common."""
    return overlap_components(read_table(spark, tables_dir, "documents"), shingle=3, percent=90)

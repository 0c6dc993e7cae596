"""What conversations have in common from their start: a trie of turns with sizes and savings.

Chat corpora branch: many conversations open with the same turns, as samples of one prompt do. Each
distinct sequence of opening turns is a node. A node knows how many conversations begin with it, how
many different ends lie below it, and how many words a trainer saves that computes shared openings once.

Each distinct turn gets a number from a dictionary, so texts are read once and conversations become
short lists of numbers. Sorted by these lists and cut into ranges, conversations with a common opening
lie side by side. Each range, a shard, builds a ternary search tree: a node holds one turn and leads to
smaller turns, to greater ones, and to the turns that follow. Inserting the middle conversation first,
then the middles of both halves, keeps it balanced. One pass over the tree, deepest nodes first, sums up
members, ends and savings.

Openings that lie across the border of two shards are in both trees. Sums are arranged so that they can
simply be added: a node counts as a new one in its first shard, and as an end in its last. So only the
nodes on a shard's outer paths are merged, whatever the size of the corpus, and no group of equal
conversations has to fit in one task. The turn numbers of a single conversation do.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotline.sources.storage import checkpointed

ROOT = 0
NODE = (
    "node bigint, parent bigint, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint,"
    " n_children bigint, n_leaves bigint, read_words bigint, distinct_words bigint, open boolean,"
    " parent_open boolean, ends array<bigint>"
)


class Trie(NamedTuple):
    """``nodes`` of the trie, and ``ends``: the ``node`` at which each ``conv_id`` ends."""

    nodes: DataFrame
    ends: DataFrame


class TernaryTree:
    """A ternary search tree of turn numbers; node 0 is the root, which holds no turn."""

    def __init__(self) -> None:
        self.turn, self.less, self.more, self.below = [None], [0], [0], [0]
        self.parent, self.depth, self.key, self.words = [0], [0], [ROOT], [0]
        self.members, self.first = [0], [None]
        self.ends: dict[int, list[int | None]] = {}

    def _add(self, turn: int, words: int, parent: int) -> int:
        for column, value in (
            (self.turn, turn), (self.less, 0), (self.more, 0), (self.below, 0), (self.parent, parent),
            (self.depth, self.depth[parent] + 1), (self.words, words), (self.members, 0), (self.first, None),
            (self.key, xxhash.xxh64_intdigest(turn.to_bytes(8, "little"), self.key[parent])),
        ):
            column.append(value)
        return len(self.turn) - 1

    def _child(self, parent: int, turn: int, words: int) -> int:
        """The node for ``turn`` after ``parent``; made if there is none."""
        links, at = self.below, parent
        while node := links[at]:
            if turn == self.turn[node]:
                return node
            links, at = (self.less if turn < self.turn[node] else self.more), node
        links[at] = self._add(turn, words, parent)
        return links[at]

    def insert(self, conv_id: int | None, turns: list[int], words: list[int]) -> int:
        """Add a conversation; returns the node of its last turn."""
        node = 0
        for turn, size in [(None, 0), *zip(turns, words)]:
            node = self._child(node, turn, size) if turn is not None else 0
            self.members[node] += 1
            if conv_id is not None and (self.first[node] is None or conv_id < self.first[node]):
                self.first[node] = conv_id
        self.ends.setdefault(node, []).append(conv_id)
        return node

    def path(self, node: int, depth: int) -> set[int]:
        """Nodes from the root to ``node``, down to ``depth``."""
        found = set()
        while True:
            if self.depth[node] <= depth:
                found.add(node)
            if not node:
                return found
            node = self.parent[node]


def _middles(n: int) -> Iterator[int]:
    """0 to n - 1: the middle first, then the middles of both halves, and so on."""
    parts = [(0, n)]
    for start, end in parts:
        if start < end:
            middle = (start + end) // 2
            yield middle
            parts += [(start, middle), (middle + 1, end)]


def shard_nodes(rows: list[dict]) -> list[dict]:
    """Nodes of one shard: sorted ``rows`` of ``conv_id``, ``ids`` and ``words``.

    ``shared_before`` and ``shared_after`` say how many turns the first row has in common with the last
    one of the shard before, and the last row with the first one of the shard after; -1 if there is none.
    """
    tree, last = TernaryTree(), [0] * len(rows)
    for i in _middles(len(rows)):
        last[i] = tree.insert(rows[i]["conv_id"], rows[i]["ids"], rows[i]["words"])
    seen = tree.path(last[0], rows[0]["shared_before"])
    again = tree.path(last[-1], rows[0]["shared_after"])
    size = len(tree.turn)
    children, leaves = [0] * size, [0] * size
    read = [members * words for members, words in zip(tree.members, tree.words)]
    distinct = [0 if node in seen else words for node, words in enumerate(tree.words)]
    for node in range(size - 1, -1, -1):  # children come after their parents
        leaves[node] += not tree.below[node] and node not in again
        if node:
            parent = tree.parent[node]
            children[parent] += node not in seen
            for sums in (leaves, read, distinct):
                sums[parent] += sums[node]
    shared, signed = seen | again, lambda key: key - (1 << 64) if key >> 63 else key
    return [
        {
            "node": signed(tree.key[node]),
            "parent": signed(tree.key[tree.parent[node]]) if node else None,
            "depth": tree.depth[node],
            "conv_id": tree.first[node],
            "parent_conv_id": tree.first[tree.parent[node]] if node else None,
            "n_convs": tree.members[node],
            "n_children": children[node],
            "n_leaves": leaves[node],
            "read_words": read[node],
            "distinct_words": distinct[node],
            "open": node in shared,
            "parent_open": node > 0 and tree.parent[node] in shared,
            "ends": tree.ends.get(node, []),
        }
        for node in range(size)
    ]


def _trees(shards: DataFrame) -> DataFrame:
    """The nodes of all shards; each shard's rows follow one another in one partition."""
    schema = to_arrow_schema(StructType.fromDDL(NODE))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, shard in itertools.groupby(rows, lambda row: row["shard"]):
            yield from pa.Table.from_pylist(shard_nodes(list(shard)), schema).to_batches(10_000)

    return shards.mapInArrow(build, NODE)


def _shared(a: str, b: str) -> Column:
    """Number of leading elements that two arrays have in common; -1 if one is missing."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.coalesce(F.when(differ == 0, F.size(a)).otherwise(differ - 1), F.lit(-1)).cast("int")


def encoded_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``ids`` and ``words``: each conversation as numbers of its turns, and their sizes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = checkpointed(
        turns.select(
            F.col("conv_id").cast("bigint").alias("conv_id"),
            "turn",
            F.xxhash64(role, text).alias("a"),
            F.xxhash64(text, role, F.lit(1)).alias("b"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("size"),
        )
    )
    distinct = checkpointed(hashed.groupBy("a", "b").agg(F.first("size").alias("size")))
    dictionary = checkpointed(distinct.withColumn("id", F.monotonically_increasing_id()))
    coded = hashed.drop("size").join(dictionary, ["a", "b"])
    rows = coded.select("conv_id", F.struct("turn", "a", "b", "id", "size").alias("said"))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"))
        rows = rows.unionByName(silent.distinct(), allowMissingColumns=True)
    said = F.sort_array(F.collect_list("said"))
    whole = rows.groupBy("conv_id").agg(said.alias("said"))
    return whole.select("conv_id", F.col("said.id").alias("ids"), F.col("said.size").alias("words"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first; those with the same number stand in a fixed order, and
    repeated rows count as said twice. Null roles and texts are empty. Rows without a conv_id form one
    conversation, which is counted but has no id to name a node with. ``conversations`` may list further
    ``conv_id`` values: those without turns end at the root. Without any conversation there is no node.

    ``nodes``: ``node`` and ``parent`` (keys), ``depth``, ``conv_id`` and ``parent_conv_id`` (the least
    member's), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children, the node itself
    included), and ``saved_tokens``: the words below and at the node that are read again.
    """
    coded = encoded_conversations(turns, conversations)
    ordered = coded.repartitionByRange("ids", "conv_id").sortWithinPartitions("ids", "conv_id")
    shards = checkpointed(ordered.withColumn("shard", F.spark_partition_id()))
    # One row for each partition, so a single task can compare the neighbours.
    edges = shards.groupBy("shard").agg(F.min("ids").alias("first"), F.max("ids").alias("last"))
    along = Window.orderBy("shard")
    edges = edges.withColumns({"before": F.lag("last").over(along), "after": F.lead("first").over(along)})
    edges = edges.select(
        "shard", _shared("first", "before").alias("shared_before"), _shared("last", "after").alias("shared_after")
    )
    found = checkpointed(_trees(shards.join(F.broadcast(edges), "shard")))

    sums = ["n_convs", "n_children", "n_leaves", "read_words", "distinct_words"]
    merged = found.where("open").groupBy("node", "parent", "depth", "parent_open")
    merged = merged.agg(F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in sums])
    merged = checkpointed(merged)
    own = found.where("not open").select("node", "parent", "depth", "parent_open", "conv_id", *sums, "parent_conv_id")
    nodes = own.unionByName(merged, allowMissingColumns=True)
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_conv_id"))
    nodes = nodes.join(above, "parent", "left")
    parent = F.when(F.col("parent_open"), F.col("merged_conv_id")).otherwise(F.col("parent_conv_id"))
    nodes = nodes.select(
        "node", "parent", "depth", "conv_id", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("read_words") - F.col("distinct_words")).alias("saved_tokens"),
    )
    return Trie(nodes, found.select("node", F.explode("ends").alias("conv_id")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for at, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if digest is None or at != node:
                if digest is not None:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = at, hashlib.sha256(b"%d" % conv_id)
            else:
                digest.update(b",%d" % conv_id)
        yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.int64()), "ends_sha256": pa.array(digests, pa.string())})
    if digest is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``conversation_trie``, each with a digest of the ids of the conversations that end there.

    The digest is the SHA-256 of the ids in ascending order, joined by commas. Ids are streamed in that
    order, so equal conversations of any number need no memory.
    """
    trie = conversation_trie(turns, conversations)
    ends = trie.ends.where(F.col("conv_id").isNotNull()).repartition("node").sortWithinPartitions("node", "conv_id")
    digests = ends.mapInArrow(_digests, "node bigint, ends_sha256 string")
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    nodes = trie.nodes.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    return nodes.drop("node", "parent")

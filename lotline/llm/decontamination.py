"""Find and remove passages of benchmark items in training documents.

All windows of ``WINDOW`` consecutive words of all items are searched at once with a generalised
suffix automaton. While a document's words stream through it, the automaton knows the longest
run of words ending here that occurs in any item. A run of at least a window's length means that
a window ends here; its state names the items that hold it. Items shorter than a window count as
one window each.

The automaton of ``BLOCK_WORDS`` item words takes some 100 MB at most and is broadcast. Larger
benchmarks are split into blocks, and the documents pass through one block after the other.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.texts import add_text_columns, pack, unpack
from lotline.sources.storage import stored
from lotline.sources.tables import read_table

WINDOW = 13
BLOCK_WORDS = 100_000

_LOWER = bytes(range(256)).lower()
#: Bytes of words as lower case, all others as spaces. Letters beyond ASCII are words' bytes.
_WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in _LOWER)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def item_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII; none for null."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class PassageIndex:
    """Suffix automaton over the words of several items.

    ``add`` extends it by one item; ``finish`` notes which states stand for windows.
    """

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[tuple[str | None, list[bytes]]] = []

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for the longest string of ``state`` followed by ``word``, made if it is lacking."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, name: str | None, words: list[bytes]) -> None:
        self.items.append((name, words))
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new = self._state(self.length[last] + 1, {}, 0)
            state = last
            while state != -1 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state != -1:
                self.link[new] = self._split(state, word)
            last = new

    def finish(self) -> PassageIndex:
        """``windows``: state -> items whose window it holds. ``short``: state -> whole short items."""
        self.windows: dict[int, set] = defaultdict(set)
        own = defaultdict(list)
        for name, words in self.items:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= self.window:
                    while self.length[self.link[state]] >= self.window:
                        state = self.link[state]
                    self.windows[state].add(name)
            if 0 < len(words) < self.window:
                own[state].append((len(words), name))
        self.short: dict[int, list] = {}
        if own:
            for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
                found = self.short.get(self.link[state], []) + own.get(state, [])
                if found:
                    self.short[state] = found
        self.items = []
        return self

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged ranges of the words inside any window, and the names of the items they come from."""
        following, link, length, window, short = self.next, self.link, self.length, self.window, self.short
        spans: list[tuple[int, int]] = []
        names: set = set()
        state = run = 0
        for i, word in enumerate(words):
            to = following[state].get(word)
            while to is None and state:
                state = link[state]
                run = length[state]
                to = following[state].get(word)
            if to is None:
                continue
            state = to
            run += 1
            if run >= window:
                holder = state
                while length[link[holder]] >= window:
                    holder = link[holder]
                names |= self.windows[holder]
                add_span(spans, i + 1 - window, i + 1)
            if state in short:
                for size, name in short[state]:
                    if size <= run:
                        names.add(name)
                        add_span(spans, i + 1 - size, i + 1)
        return spans, names


def add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Add a range that ends no earlier than the last one, merging what overlaps or touches it."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


def item_blocks(items: DataFrame, window: int, block_words: int) -> Iterator[PassageIndex]:
    """Automata over ``items`` (``item_id``, ``text``), of about ``block_words`` words each."""
    index, held = PassageIndex(window), 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = item_words(row.text)
        if held and held + len(words) > block_words:
            yield index.finish()
            index, held = PassageIndex(window), 0
        index.add(row.item_id, words)
        held += len(words)
    yield index.finish()


def find_passages(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS, keep_text: bool = False
) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (word ranges inside a window) and ``items`` (their ids).

    The ``text`` column is dropped unless ``keep_text``. A null or empty text has no words and no
    spans; an item without words is never found; equal item ids are one item. Names of ``docs``
    must differ from the added ones.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    blocks = [broadcast(index) for index in item_blocks(items, window, block_words)]
    ranges = "array<struct<start:bigint,end:bigint>>"
    for i, block in enumerate(blocks):

        def compute(texts, block=block):
            words = list(map(item_words, texts))
            found = list(map(block.value.search, words))
            return [list(map(len, words)), [spans for spans, _ in found], [list(names) for _, names in found]]

        if i:  # one automaton at a time: the documents so far go to the shared folder first
            docs = stored(docs, "passages").withColumnsRenamed({"spans": "_spans", "items": "_items"}).drop("n_words")
        added = f"n_words bigint, spans {ranges}, items array<string>"
        docs = add_text_columns(docs, "text", added, compute, keep_text or i < len(blocks) - 1)
        if i:
            docs = docs.withColumn("spans", F.concat("_spans", "spans")).drop("_spans")
            docs = docs.withColumn("items", F.array_union("_items", "items")).drop("_items")
    return docs


#: Words in any of the ranges, which may overlap when they come from several blocks.
N_HIT = """aggregate(array_sort(spans), struct(0L as hit, 0L as reached),
    (a, s) -> struct(a.hit + greatest(0L, s.end - greatest(a.reached, s.start)), greatest(a.reached, s.end)), a -> a.hit)"""


def contaminated(min_percent: int) -> Column:
    """Whether the found passages cover at least ``min_percent`` of a document's words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))


def remove_words(text: str, spans: list[dict]) -> str:
    """``text`` without the words in ``spans`` and what stands between them."""
    data = text.encode()
    words = [match.span() for match in _WORD.finditer(data)]
    kept, at = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        start, end = words[span["start"]][0], words[span["end"] - 1][1]
        kept.append(data[at:start])
        at = max(at, end)
    return b"".join([*kept, data[at:]]).decode()


def decontaminate(docs: DataFrame, items: DataFrame, min_percent: int = 5, max_words: int | None = None) -> DataFrame:
    """``docs`` without the benchmark passages of contaminated documents.

    A document is contaminated if the passages found cover ``min_percent`` of its words, or if one
    of them is longer than ``max_words`` (no limit by default). It loses all its passages; if no word
    is left, the row goes. All other rows stay as they are, nulls included.
    """
    found = find_passages(pack(docs), items, keep_text=True).withColumn("n_hit", F.expr(N_HIT))
    limit = contaminated(min_percent)
    if max_words is not None:
        limit = limit | F.exists("spans", lambda span: span["end"] - span["start"] > max_words)
    found = found.select("doc", "text", "n_words", "n_hit", F.when(limit, F.col("spans")).alias("spans"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())
            texts = [remove_words(text, spans) if spans else text for text, spans in rows]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.string())], names=["doc", "text"])

    left = found.where(F.col("spans").isNull() | (F.col("n_hit") < F.col("n_words")))
    cleaned = left.select("doc", "text", "spans").mapInArrow(clean, left.select("doc", "text").schema)
    return unpack(cleaned, docs.columns)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document of ``documents`` stands in passages of ``benchmark`` items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark")).withColumn("n_hit", F.expr(N_HIT))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        contaminated(5).alias("contaminated"),
    )

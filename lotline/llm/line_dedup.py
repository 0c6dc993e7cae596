"""Remove passages of several lines that repeat anywhere in a corpus, keeping their first copy.

Lines are cut into chunks at places that depend on the lines alone, so the same passage yields the
same chunks wherever it stands. Only lines that occur at least twice take part. A chunk ends

* where the next line occurs a different number of times, which sets a passage apart from the text
  around it,
* where the next line also occurs after another line or first in a document, which parts passages
  that stand side by side in one place only, and
* where a rolling hash over the last two lines hits one value in ``CUT``, so that one changed line
  in a long passage alters the chunk around it and no other.

Chunks with equal hashes are compared byte by byte before anything is removed. Every copy but the
first (by doc_id, then position) is marked; runs of marked chunks are removed if they are long
enough to be a passage, so short phrases and single headings stay.

Counts are written before they are joined, so that Spark can split the rows of a frequent line or
chunk among tasks. Only narrow rows of hashes are grouped, joined on hashes and sorted. Texts move twice: to compare
chunks, where equal ones are merged before the shuffle, and to cut the marked lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.llm.texts import pack, unpack
from lotline.sources.storage import checkpointed
from lotline.sources.tables import read_table

CUT = 8
WORD = r"[^\x20\x09-\x0D]+"
DOC = ["doc_id", "text_hash"]


def join_documents(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``DOC``, a null doc_id matching a null."""
    right = right.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    return left.join(right, same, how).drop("_doc_id", "_text_hash")


def repeated_chunks(lines: DataFrame) -> DataFrame:
    """Chunks of repeated lines: document, ``start``, ``lines`` and a ``chunk`` hash.

    ``lines`` has a row per line: document, ``at``, ``line`` (a hash) and ``above``, the hash of the line
    before it or 0.
    """
    bound = (F.min("above") == F.max("above")).alias("bound")  # follows the same line everywhere
    counts = checkpointed(lines.groupBy("line").agg(F.count("*").alias("copies"), bound).where("copies > 1"))
    in_doc = Window.partitionBy(*DOC).orderBy("at")
    before = {name: F.lag(name).over(in_doc) for name in ("at", "copies", "line")}
    follows = (before["at"] == F.col("at") - 1) & (before["copies"] == F.col("copies"))
    inside = follows & F.col("bound") & (F.pmod(F.xxhash64(before["line"], "line"), F.lit(CUT)) != 0)
    repeated = lines.join(counts, "line").withColumn("first", ~F.coalesce(inside, F.lit(False)))
    numbered = repeated.withColumn("number", F.sum(F.col("first").cast("int")).over(in_doc))
    return numbered.groupBy(*DOC, "number").agg(
        F.min("at").alias("start"),
        F.count("*").cast("int").alias("lines"),
        F.xxhash64(F.array_sort(F.collect_list(F.struct("at", "line")))["line"]).alias("chunk"),
    )


def repeated_passages(texts: DataFrame, min_words: int, min_line_words: int) -> DataFrame:
    """``ranges`` (start, end) of the lines to remove from each document, and their ``words``.

    ``texts`` has a row per document: ``DOC`` and ``split``, its lines.
    """
    hashed = texts.select(*DOC, F.transform("split", lambda line: F.xxhash64(line)).alias("hashes")).distinct()
    above = lambda at: F.coalesce(F.get("hashes", at - 1), F.lit(0)).alias("above")
    pairs = F.transform("hashes", lambda line, at: F.struct(line.alias("line"), above(at)))
    lines = hashed.select(*DOC, F.posexplode(pairs).alias("at", "pair"))
    lines = lines.select(*DOC, "at", F.col("pair.line").alias("line"), F.col("pair.above").alias("above"))
    chunks = checkpointed(repeated_chunks(lines))
    first = F.min(F.struct(*DOC, "start")).alias("first")
    copied = chunks.groupBy("chunk").agg(F.count("*").alias("copies"), first).where("copies > 1").drop("copies")
    copies = checkpointed(chunks.join(checkpointed(copied), "chunk"))

    places = copies.groupBy(*DOC).agg(F.collect_list(F.struct("chunk", "start", "lines")).alias("places"))
    placed = join_documents(texts, places).select("split", F.explode("places").alias("place"))
    chunk_text = F.array_join(F.slice("split", F.col("place.start") + 1, F.col("place.lines")), "\n")
    different = placed.select("place.chunk", chunk_text.alias("text")).groupBy("chunk", "text").agg(F.lit(1))
    words = F.regexp_count("text", F.lit(WORD))
    proven = different.groupBy("chunk").agg(F.count("*").alias("texts"), F.max(words).alias("words")).where("texts = 1")

    extra = copies.join(checkpointed(proven), "chunk").where(~F.struct(*DOC, "start").eqNullSafe(F.col("first")))
    in_doc = Window.partitionBy(*DOC).orderBy("start")
    gap = F.coalesce(F.lag(F.col("start") + F.col("lines")).over(in_doc) != F.col("start"), F.lit(True))
    runs = extra.withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(in_doc))
    runs = runs.groupBy(*DOC, "run").agg(
        F.min("start").alias("start"),
        F.max(F.col("start") + F.col("lines")).alias("end"),
        F.sum("words").alias("words"),
    )
    several = (F.col("end") - F.col("start") > 1) & (F.col("words") >= min_words)
    passages = runs.where(several | (F.col("words") >= min_line_words))
    ranges = F.array_sort(F.collect_list(F.struct("start", "end"))).alias("ranges")
    return passages.groupBy(*DOC).agg(ranges, F.sum("words").alias("words"))


#: ``split`` without the lines in ``ranges``: the stretch before each range, then the rest.
LEFT = """flatten(transform(sequence(0, size(ranges)), i ->
    slice(split, if(i = 0, 0, ranges[greatest(i - 1, 0)].end) + 1,
          if(i = size(ranges), size(split), ranges[least(i, size(ranges) - 1)].start)
            - if(i = 0, 0, ranges[greatest(i - 1, 0)].end))))"""


def remove_passages(docs: DataFrame, min_words: int = 30, min_line_words: int = 50) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (its other columns), ``text`` without repeated passages,
    ``removed_lines`` and ``removed_words``.

    A passage has at least two lines and ``min_words`` words, or one line of ``min_line_words``.
    Lines end at a line feed. Null texts stay null, texts without repeated passages stay as they
    are, and a text that consists of them becomes empty. Rows equal in doc_id and text are one
    document and are treated alike.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    rows = pack(docs, "doc_id").select("doc", "doc_id", text_hash, "text")
    texts = docs.where("text is not null").select("doc_id", text_hash, F.split("text", "\n").alias("split"))
    passages = repeated_passages(texts, min_words, min_line_words)
    joined = join_documents(rows, passages, "left").select("doc", "text", "ranges", "words")
    joined = joined.withColumn("split", F.when(F.col("ranges").isNotNull(), F.split("text", "\n")))
    lines = F.aggregate("ranges", F.lit(0), lambda n, r: n + r["end"] - r["start"])
    return joined.select(
        "doc",
        F.when(F.col("ranges").isNull(), F.col("text")).otherwise(F.array_join(F.expr(LEFT), "\n")).alias("text"),
        F.coalesce(lines, F.lit(0)).cast("bigint").alias("removed_lines"),
        F.coalesce("words", F.lit(0)).cast("bigint").alias("removed_words"),
    )


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; all other columns stay as they are."""
    return unpack(remove_passages(docs), docs.columns)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` without the passages that repeat in the table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_passages(docs).select("doc.doc_id", "text", "removed_lines", "removed_words")

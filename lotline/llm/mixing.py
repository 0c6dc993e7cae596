"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Budgets of at least the source's size are filled with whole
epochs first; what remains is filled from documents in random order, better documents tending to
come first. The order follows Efraimidis and Spirakis: a document of weight w gets the key
-ln(u) / w, u being uniform in (0, 1), and the documents with the least keys are taken until
their words reach the budget. u comes from a hash of the document's id and text, so reruns agree.

A source may hold a third of all documents, so its running total is not computed in one sorted
group. Keys fall into bands of equal ratio, ``BANDS`` to a doubling; the words of each band are summed
before the shuffle, and only the documents of the one band where the budget ends are put in order.
A weight moves its documents to other bands but doesn't crowd them: of equally weighted documents,
no band expects more than one in 1,900.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.sources.storage import stored
from lotline.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
BANDS = 512


def text_weight() -> Column:
    """Default quality weight, 0.05 to 1: lower the more of a text's characters are symbols."""
    length = F.greatest(F.length("text"), F.lit(1))
    symbols = F.length("text") - F.length(F.translate("text", SYMBOLS, ""))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 4 * symbols / length), F.lit(0.05))


def band(key: Column) -> Column:
    """The band of a key; the hash that gives the key zero goes to the first one."""
    return F.floor(F.log2(F.greatest(key, F.lit(2.0**-60))) * BANDS)


def source_targets(sizes: DataFrame, weights: list[float], share: float, epochs: float) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``target`` in words.

    Sources in the order of their names, null last, weigh ``weights``, repeating. They share
    ``share`` times all words in proportion, but no target exceeds ``epochs`` times its source's
    size; what is cut off is shared among the others in the same way. With sources sorted by
    limit / weight, the first ones are at their limit and the rest get one common rate per weight:
    the highest of the rates that don't exceed the limit of the source they are computed for.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    limited = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", epochs * F.col("source_size"))
    limited = limited.withColumn("reach", F.col("limit") / F.col("weight"))
    rising = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    onwards = rising.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rated = limited.withColumn("rate", left / F.sum("weight").over(onwards))
    rate = F.max(F.when(F.col("rate") <= F.col("reach"), F.col("rate"))).over(every)
    target = F.least("limit", F.coalesce(rate * F.col("weight"), F.col("limit")))
    return rated.select("source", "source_size", target.alias("target"))


def mix_documents(
    docs: DataFrame,
    keep: list[str] | None = None,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    epochs: float = 2,
    quality: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (its ``keep`` columns, all by default), ``size`` in
    words, ``source_size``, ``target`` and ``copies``, the number of times the mix reads it.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``quality`` is a positive weight computed
    from its columns. Null and empty texts have size 0. A null source is a source of its own. Rows
    that repeat both id and text draw the same key and are taken one after the other. An empty table
    gives no rows, and extra columns only occur inside ``doc``.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    sized = docs.select(
        F.struct(*(keep or docs.columns)).alias("doc"),
        F.col("source").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        (-F.ln(uniform) / (text_weight() if quality is None else quality)).alias("key"),
    ).withColumn("band", band(F.col("key")))
    sized = stored(sized, "mix-sizes")  # so that words are counted once

    bands = stored(sized.groupBy("source", "band").agg(F.sum("size").alias("words")), "mix-bands")
    sizes = bands.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, list(weights), share, epochs)
    targets = targets.withColumn("full", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    targets = targets.withColumn("budget", F.col("target") - F.col("full") * F.col("source_size"))

    running = F.sum("words").over(Window.partitionBy("source").orderBy("band"))
    reached = bands.select(
        F.col("source").alias("_source"), "band", running.alias("words_to"), (running - F.col("words")).alias("words_before")
    )
    ends = F.col("source").eqNullSafe(F.col("_source")) & (F.col("words_to") > F.col("budget"))
    plan = targets.join(reached, ends, "left").groupBy("source", "source_size", "target", "full", "budget")
    plan = stored(plan.agg(F.min(F.struct("band", "words_before")).alias("end")), "mix-plan")
    planned = sized.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))

    at_end = F.coalesce(F.col("band") == F.col("end.band"), F.lit(False))
    inside = F.coalesce(F.col("band") < F.col("end.band"), F.lit(False))
    in_order = Window.partitionBy("source").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("end.words_before") + F.sum("size").over(in_order) - F.col("size") / 2
    rest = planned.where(~at_end).withColumn("more", inside)
    last = planned.where(at_end).withColumn("more", middle <= F.col("budget"))
    copies = (F.col("full") + F.col("more").cast("int")).cast("bigint")
    return rest.unionByName(last).select("doc", "size", "source_size", "target", copies.alias("copies"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document of the ``documents`` table the mix takes."""
    mixed = mix_documents(read_table(spark, tables_dir, "documents"), keep=["doc_id", "source"])
    return mixed.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "doc.source"
    )

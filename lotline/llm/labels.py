"""What the classifiers and models share: fixed folds and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.sources.storage import stored


def held_out(divisor: int, remainder: int) -> Column:
    """A fixed fold by the CRC-32 of the doc_id as text; rows without a doc_id are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == remainder, F.lit(False))


def labelled_sample(rows: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` of the ``rows`` outside the held-out fold that have a ``label``, as ``label``.

    The choice depends on the doc_ids alone, so reruns learn from the same rows. It is made on ids;
    texts only meet the chosen ones.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    ids = rows.where(~F.col("held_out")).select("doc_id").join(known, "doc_id").distinct()
    chosen = stored(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit), "sample")
    return rows.join(chosen, "doc_id").orderBy("doc_id")

"""Compare each row with the one before it, when one key may hold a large part of all rows.

A window partitioned by key alone sorts all rows of a key in one task. Here a key's rows are cut
into slices along their order (weeks of a listing, say), and windows run within each slice. What a
slice has to know of earlier ones is one row, or one sum, per key and slice; a second window over
these few rows carries it on, and an equi-join on key and slice brings it back.

``slice_of`` is an expression that never falls along ``order`` within a key. Keys and slices must not
be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"


def with_previous(df: DataFrame, keys: list[str], order: list[str], columns: list[str], slice_of: Column) -> DataFrame:
    """``df`` with ``has_prev`` and ``prev_<column>`` for each of ``columns``: the values of the row before
    it in its key, by ``order``; null for a key's first row."""
    sliced = df.withColumn(SLICE, slice_of)
    values = F.struct(*columns)
    lasts = sliced.groupBy(*keys, SLICE).agg(F.max(F.struct(*order, values.alias("_values")))["_values"].alias("_last"))
    carried = F.lag("_last").over(Window.partitionBy(*keys).orderBy(SLICE)).alias("_carried")
    near = F.lag(values).over(Window.partitionBy(*keys, SLICE).orderBy(*order))
    joined = sliced.withColumn("_near", near).join(lasts.select(*keys, SLICE, carried), [*keys, SLICE])
    previous = F.coalesce("_near", "_carried")
    return joined.select(
        *df.columns, previous.isNotNull().alias("has_prev"), *[previous[c].alias(f"prev_{c}") for c in columns]
    )


def running_sum(df: DataFrame, keys: list[str], order: list[str], column: str, name: str, slice_of: Column) -> DataFrame:
    """``df`` with ``name``: the sum of ``column`` over its key's rows up to this one, by ``order``."""
    sliced = df.withColumn(SLICE, slice_of)
    sums = sliced.groupBy(*keys, SLICE).agg(F.sum(column).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, SLICE, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = sliced.withColumn("_within", F.sum(column).over(within)).join(sums, [*keys, SLICE])
    return joined.select(*df.columns, (F.col("_before") + F.col("_within")).cast("bigint").alias(name))


def number_runs(df: DataFrame, keys: list[str], order: list[str], columns: list[str], name: str, slice_of: Column) -> DataFrame:
    """The first row of each run of equal ``columns`` (null equals null) within a key, numbered from 1
    as ``name``."""
    marked = with_previous(df, keys, order, columns, slice_of)
    same = F.struct(*columns).eqNullSafe(F.struct(*[F.col(f"prev_{c}").alias(c) for c in columns]))
    starts = marked.where(~F.col("has_prev") | ~same).select(*df.columns, F.lit(1).alias("_start"))
    return running_sum(starts, keys, order, "_start", name, slice_of).drop("_start")

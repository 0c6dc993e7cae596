"""Missing-value profiling and median imputation.

NULL and NaN both count as missing, but NaN only exists in floating columns, so ``isnan`` is
applied to float and double columns only.

``column_medians`` uses ``percentile``, which keeps one count per distinct value in memory. That suits
whole dollars and miles. ``grouped_medians`` gives the same exact medians in bounded memory, for columns
in which nearly every value is different and for groups of any size. ``approx_medians`` takes one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from lotline.sources.storage import checkpointed


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (FloatType, DoubleType))


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    return c.isNull() | F.isnan(c) if _is_floating(df, name) else c.isNull()


def null_count(df: DataFrame) -> DataFrame:
    """One row: for every column, how many rows are NULL (or NaN for float/double) there."""
    return df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in df.columns])


def _present(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    return F.when(~F.isnan(c), c) if _is_floating(df, name) else c


def column_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with the exact median of each named numeric column, as double.

    NULL and NaN are skipped; an even count averages the two middle values; a column with no
    present value gives NULL. Names not in ``df`` are ignored.
    """
    cols = [c for c in columns if c in df.columns]
    return df.agg(*[F.percentile(_present(df, c), F.lit(0.5)).alias(c) for c in cols])


def _narrowed(values: DataFrame, groups: list[str], reach: float) -> DataFrame:
    """Per group: ``size`` and the range ``low`` to ``high`` of its values around the median.

    The range spans the approximate quantiles ``reach`` below and above one half.
    """
    ends = F.array(F.lit(max(0.0, 0.5 - reach)), F.lit(min(1.0, 0.5 + reach)))
    sketch = F.percentile_approx("value", ends, F.lit(round(4 / reach)))
    found = values.groupBy(*groups).agg(F.count("*").alias("size"), sketch.alias("ends"))
    return found.select(*groups, "size", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))


def grouped_medians(df: DataFrame, groups: list[str], column: str, name: str, reach: float = 0.001) -> DataFrame:
    """``groups`` and ``name``, the exact median of ``column`` in each group, as double.

    One pass narrows each group to a small range that holds its median, by a sketch of bounded size. A
    second one counts the values below the range, and each value inside it. The running sum of these
    counts leads to the middle. So a group holding a third of all rows sends a small part of its values
    on, as counts, and Spark sorts them on disk if it must. Should a sketch ever miss, which the counts
    tell, the range is widened for that group.

    NULL and NaN are skipped; a group without values has no row. Null groups are groups like any other.
    """
    keys = [F.col(group).alias(f"_g{i}") for i, group in enumerate(groups)]
    names = [f"_g{i}" for i in range(len(groups))]
    values = df.select(*keys, _present(df, column).cast("double").alias("value")).where(F.col("value").isNotNull())
    done = None
    while True:
        ranges = checkpointed(_narrowed(values, names, reach))
        same = F.lit(True)
        for key in names:
            same = same & F.col(f"v.{key}").eqNullSafe(F.col(f"r.{key}"))
        placed = values.alias("v").join(ranges.alias("r"), same).where("value <= high")
        inside = F.when(F.col("value") >= F.col("low"), F.col("value")).alias("value")
        counts = placed.groupBy(*[F.col(f"r.{key}").alias(key) for key in names], "size", inside).agg(F.count("*").alias("n"))
        upto = F.sum("n").over(Window.partitionBy(*names).orderBy(F.asc_nulls_first("value")))
        ranked = counts.withColumn("upto", upto)
        # Middle ranks, from 1: two different ones if the size is even.
        holds = lambda rank: (F.col("upto") - F.col("n") < rank) & (F.col("upto") >= rank)
        lower, upper = F.floor((F.col("size") + 1) / 2), F.floor(F.col("size") / 2) + 1
        middle = [F.max(F.when(holds(rank), F.col("value"))).alias(end) for rank, end in ((lower, "a"), (upper, "b"))]
        medians = checkpointed(ranked.groupBy(*names).agg(*middle))
        found = medians.where("a is not null and b is not null")
        found = found.select(*names, ((F.col("a") + F.col("b")) / 2).alias(name))
        done = found if done is None else done.unionByName(found)
        missed = medians.where("a is null or b is null")
        if missed.isEmpty():
            return done.select(*[F.col(key).alias(group) for key, group in zip(names, groups)], name)
        same = F.lit(True)
        for key in names:
            same = same & F.col(f"v.{key}").eqNullSafe(F.col(f"m.{key}"))
        values, reach = values.alias("v").join(missed.alias("m"), same, "left_semi"), min(0.5, 10 * reach)


def approx_medians(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """One row with an approximate median of each column, an actual value of the column.

    The rank error is at most about 1/accuracy of the count, in memory bounded by ``accuracy``.
    """
    cols = [c for c in columns if c in df.columns]
    return df.agg(
        *[F.percentile_approx(_present(df, c), F.lit(0.5), F.lit(accuracy)).alias(c) for c in cols]
    )


def fill_with(df: DataFrame, fills: DataFrame, columns: list[str]) -> DataFrame:
    """Replace missing values of ``columns`` with the one-row ``fills`` of the same names.

    A fill is cast to the column's type, so an integer column truncates it toward zero. A NULL
    fill leaves the value missing. Each fill is a scalar subquery over the one-row side; Spark
    merges subqueries over the same plan, so the fills are computed in one job.
    """
    cols = [c for c in columns if c in df.columns and c in fills.columns]
    if not cols:
        return df
    out = []
    for name in df.columns:
        if name in cols:
            dtype = df.schema[name].dataType
            fill = fills.select(name).scalar().cast(dtype)
            value = F.nanvl(F.col(name), F.lit(None).cast(dtype)) if _is_floating(df, name) else F.col(name)
            out.append(F.coalesce(value, fill).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def fillna_median(df: DataFrame, include: list[str] | set[str]) -> DataFrame:
    """Fill NULL/NaN in the chosen numeric columns with their exact medians."""
    cols = [
        c for c in df.columns if c in set(include) and isinstance(df.schema[c].dataType, NumericType)
    ]
    if not cols:
        return df
    return fill_with(df, column_medians(df, cols), cols)

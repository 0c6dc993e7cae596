"""Bounded-memory summaries computed in one pass over the data.

``heavy_hitters`` is the Misra-Gries frequent-items summary: each partition keeps at most
``counters`` candidate keys while it streams its Arrow batches, the per-partition summaries are
summed by an ordinary aggregate, and keys whose estimate reaches ``share`` of the rows are
returned. Estimates never exceed the true count and fall short by at most n / (counters + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.sources.storage import work_dir


def _summary(column: str, counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            for key, n in pdf[column].value_counts(dropna=True).items():
                counts[key] = counts.get(key, 0) + int(n)
            if len(counts) > counters:
                cut = sorted(counts.values(), reverse=True)[counters]
                counts = {k: v - cut for k, v in counts.items() if v > cut}
        keys = list(counts)
        yield pd.DataFrame(
            {
                "key": pd.Series(keys + [None], dtype="object"),
                "count": pd.Series([counts[k] for k in keys] + [0], dtype="int64"),
                "rows": pd.Series([0] * len(keys) + [rows], dtype="int64"),
            }
        )

    return summarise


def heavy_hitters(df: DataFrame, column: str, share: float, counters: int = 2_000) -> DataFrame:
    """Keys of ``column`` (string) estimated to hold at least ``share`` of the non-NULL rows.

    Returns (``column``, estimate). Rows with a NULL key are skipped. The partition summaries
    (at most ``counters`` + 1 rows each) are checkpointed, so the one pass over the data feeds
    both the row total and the per-key sums.
    """
    work_dir(df.sparkSession)
    keyed = df.select(F.col(column).cast("string").alias(column)).where(F.col(column).isNotNull())
    partial = keyed.mapInPandas(_summary(column, counters), "key string, count long, rows long").checkpoint()
    total = partial.select(F.sum("rows")).scalar()
    sums = partial.where(F.col("key").isNotNull()).groupBy("key").agg(F.sum("count").alias("estimate"))
    return sums.where(F.col("estimate") >= total * F.lit(share)).select(F.col("key").alias(column), "estimate")

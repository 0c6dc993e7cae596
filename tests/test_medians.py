"""Exact medians of groups of any size, against Python's."""

import math
import random
import statistics

from pyspark.sql import functions as F

from lotline.operators import imputation
from lotline.operators.imputation import grouped_medians


def test_medians_of_small_and_odd_groups(spark):
    choose = random.Random(3)
    values = {name: [choose.choice([1.5, 2.0, -7.0, choose.random()]) for _ in range(n)] for n, name in enumerate("abcdefg", 1)}
    values[None] = [4.0, 5.0]
    rows = [(name, value) for name, some in values.items() for value in [*some, None, math.nan]] + [("none", None)]
    table = spark.createDataFrame(rows, "name string, value double")
    found = {row.name: row.middle for row in grouped_medians(table, ["name"], "value", "middle").collect()}
    assert found == {name: statistics.median(some) for name, some in values.items()}
    assert grouped_medians(table.limit(0), ["name"], "value", "middle").isEmpty()


def test_millions_of_different_values_most_in_one_group(spark):
    table = spark.range(2_000_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 7).alias("a"), F.lit("x").alias("b"), F.pmod(F.col("id") * 1_000_003, F.lit(2_000_000)).alias("value")
    )
    exact = table.groupBy("a", "b").agg(F.percentile("value", F.lit(0.5)).alias("middle"))
    found = grouped_medians(table, ["a", "b"], "value", "middle")
    assert sorted(map(str, found.collect())) == sorted(map(str, exact.collect()))


def test_a_missed_range_is_widened(spark, monkeypatch):
    """The sketch is made to miss: its first range lies above the median."""
    narrowed, calls = imputation._narrowed, []

    def miss(values, groups, reach):
        calls.append(reach)
        ranges = narrowed(values, groups, reach)
        return ranges.withColumn("low", F.col("high") + 1).withColumn("high", F.col("high") + 2) if len(calls) == 1 else ranges

    monkeypatch.setattr(imputation, "_narrowed", miss)
    table = spark.range(101).select(F.lit(1).alias("g"), "id")
    assert [tuple(row) for row in grouped_medians(table, ["g"], "id", "middle").collect()] == [(1, 50.0)]
    assert len(calls) == 2

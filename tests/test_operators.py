"""Merge, imputation, cleaning and storage on small rows built here, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotline.operators.imputation import column_medians, fillna_median, null_count
from lotline.operators.selection import pick_first, pick_latest
from lotline.sources.storage import latest_version, write_new_version

D1 = dt.datetime(2024, 1, 1, 9)
D2 = dt.datetime(2024, 1, 2, 9)
RAW = "car_link string, car_name string, dealer string, price long, mileage long, ds timestamp_ntz"


def test_medians_skip_nan_and_truncate(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0), (None, float("nan")), (None, None)], "i long, x double")
    filled = fillna_median(df, {"i", "x"}).collect()
    assert [r["i"] for r in filled] == [1, 2, 1, 1]
    assert [r["x"] for r in filled] == [1.0, 3.0, 2.0, 2.0]
    neg = spark.createDataFrame([(-1,), (-2,), (None,)], "i long")
    assert [r["i"] for r in fillna_median(neg, {"i"}).collect()] == [-1, -2, -1]


def test_fill_leaves_data_when_nothing_to_fill_with(spark):
    df = spark.createDataFrame([(None,), (None,)], "i long")
    assert [r["i"] for r in fillna_median(df, {"i"}).collect()] == [None, None]
    empty = spark.createDataFrame([], "i long")
    assert fillna_median(empty, {"i"}).count() == 0
    assert fillna_median(df, set()).collect() == df.collect()
    assert column_medians(df, ["i", "unknown"]).columns == ["i"]


def test_null_count_types(spark):
    df = spark.createDataFrame(
        [(1.0, None, True), (float("nan"), D1, None), (None, D1, False)], "x double, t timestamp_ntz, b boolean"
    )
    row = null_count(df).first()
    assert (row["x"], row["t"], row["b"]) == (2, 1, 1)


def test_pick_first_orders_and_ties(spark):
    df = spark.createDataFrame(
        [("k", 1, "b", "x1"), ("k", 2, "a", "x2"), ("k", 2, "c", "x3"), ("j", 5, "z", "y")],
        "k string, n int, t string, v string",
    )
    latest = {r["k"]: r["v"] for r in pick_latest(df, ["k"], ["n"], ["v"]).collect()}
    assert latest["j"] == "y"
    first = {r["k"]: r["v"] for r in pick_first(df, ["k"], [("n", "desc"), ("t", "asc")], ["v"]).collect()}
    assert first == {"k": "x2", "j": "y"}


def test_versions_never_overwrite(spark, tmp_path):
    root = str(tmp_path / "t")
    assert latest_version(spark, root) is None
    p1 = write_new_version(spark.createDataFrame([(1,)], "a int"), root)
    p2 = write_new_version(spark.createDataFrame([(2,)], "a int"), root)
    assert p1 != p2 and latest_version(spark, root) == p2
    assert spark.read.parquet(p1).first()["a"] == 1

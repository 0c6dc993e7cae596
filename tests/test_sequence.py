"""Passes over slices equal plain windows over whole keys, with one key holding most rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotline.operators.sequence import number_runs, running_sum, with_previous

T0 = dt.datetime(2025, 6, 2)
ORDER = ["t", "id"]


def day():
    return F.to_date("t")


@pytest.fixture
def whole(spark):
    return Window.partitionBy("k").orderBy(*ORDER)


@pytest.fixture(params=[0, 250, 399], ids="hot{}".format)
def rows(spark, request):
    choose = random.Random(request.param)
    data = [
        (
            "hot" if i < request.param else f"k{choose.randint(0, 30)}",
            T0 + dt.timedelta(minutes=choose.randint(0, 10_000)),
            i,
            choose.choice([None, 100, 100, 200]),
            choose.choice([None, "a", "a", "Citroën"]),
        )
        for i in range(400)
    ]
    return spark.createDataFrame(data, "k string, t timestamp_ntz, id long, price long, name string")


def same(left, right):
    return sorted(map(str, left.collect())) == sorted(map(str, right.select(left.columns).collect()))


def test_previous_row(rows, whole):
    plain = rows.withColumn("has_prev", F.lag("id").over(whole).isNotNull())
    plain = plain.withColumns({f"prev_{c}": F.lag(c).over(whole) for c in ("price", "t")})
    assert same(with_previous(rows, ["k"], ORDER, ["price", "t"], day()), plain)


def test_running_sum(rows, whole):
    flagged = rows.withColumn("flag", (F.col("id") % 3 == 0).cast("int"))
    plain = flagged.withColumn("total", F.sum("flag").over(whole.rowsBetween(Window.unboundedPreceding, 0)))
    assert same(running_sum(flagged, ["k"], ORDER, "flag", "total", day()), plain)


def test_runs_of_equal_values(rows, whole):
    changed = F.lag("id").over(whole).isNull() | ~(
        F.col("price").eqNullSafe(F.lag("price").over(whole)) & F.col("name").eqNullSafe(F.lag("name").over(whole))
    )
    plain = rows.withColumn("start", changed.cast("int")).where("start = 1").withColumn("run", F.row_number().over(whole))
    assert same(number_runs(rows, ["k"], ORDER, ["price", "name"], "run", day()), plain)


def test_empty_table(rows):
    assert number_runs(rows.limit(0), ["k"], ORDER, ["price"], "run", day()).isEmpty()

"""Learned estimates judged on held-out data, against the simple estimate they replace."""

import os

import pytest
from pyspark.sql import functions as F

from lotline.plans import models


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_price_model_beats_brand_median(spark, tables):
    scored = models.price_model(spark, tables)
    rows = models.price_training_rows(spark, tables).withColumn("in_test", models.hashed_fraction("car_link", 5))
    assert scored.count() == rows.count()
    test = scored.where("in_test")
    ape = F.abs(F.col("predicted_price") - F.col("price")) / F.col("price")
    model_err = test.agg(F.percentile(ape, F.lit(0.5))).first()[0]
    medians = rows.where(~F.col("in_test")).groupBy("brand").agg(F.percentile("price", F.lit(0.5)).alias("m"))
    base = rows.where("in_test").join(medians, "brand", "left")
    base_err = base.agg(F.percentile(F.abs(F.col("m") - F.col("price")) / F.col("price"), F.lit(0.5))).first()[0]
    assert model_err <= 0.25
    assert model_err < base_err


def test_model_fill_keeps_present_prices(spark, tables):
    from lotline.plans.common import raw_listings

    raw = raw_listings(spark, tables)
    filled = models.model_fill_price(spark, tables)
    joined = filled.alias("f").join(raw.alias("r"), "car_link")
    assert filled.count() == raw.count()
    assert joined.where("r.price IS NOT NULL AND (f.price <> r.price OR f.filled)").count() == 0
    assert joined.where("r.price IS NULL AND NOT f.filled").count() == 0
    assert filled.where("price IS NULL OR price <= 0").count() == 0


def test_model_fill_beats_median_on_hidden_prices(spark, tables):
    quality = models.fill_quality(spark, tables)
    assert quality["model"] <= 0.30
    assert quality["model"] < quality["median"]


def test_any_number_of_brands(spark):
    """Made-up listings of 600 brands, each with its own price level."""
    rows = spark.range(6000).selectExpr(
        "concat('l', id) car_link",
        "concat(2000 + id % 20, ' Brand', id % 600, ' X') car_name",
        "'d' dealer",
        "if(id % 49 = 7, null, 1000 + 100 * (id % 600)) price",
        "id % 1000 mileage",
        "cast(null as timestamp_ntz) ds",
    )
    filled = models.fill_prices(rows)[0].where("filled")
    error = F.abs(F.col("price") / (1000 + 100 * F.regexp_extract("car_name", r"Brand(\d+)", 1).cast("int")) - 1)
    assert filled.count() == 123
    assert filled.agg(F.percentile(error, F.lit(0.5))).first()[0] < 0.2


def test_sell_time_varies_with_the_features(spark, tables):
    """Every listing gets its own estimate, about as good as one constant where the features tell little."""
    out = models.sell_time_model(spark, tables).cache()
    assert out.where("predicted_days is null or predicted_days < 0").isEmpty()
    assert out.select(F.round("predicted_days", 2)).distinct().count() > 100
    held = out.where("ended AND in_test")
    median = out.where("ended AND NOT in_test").agg(F.percentile("days_on_market", F.lit(0.5))).first()[0]
    error = held.agg(F.percentile(F.abs(F.col("predicted_days") - F.col("days_on_market")), F.lit(0.5))).first()[0]
    constant = held.agg(F.percentile(F.abs(F.lit(median) - F.col("days_on_market")), F.lit(0.5))).first()[0]
    print(f"median error in days: model {error:.1f}, constant {constant:.1f}")
    assert error < 3 * constant

"""Seller reports from the listing records: name variants, stock, brand mix, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.functions import norm_name
from lotline.operators.sightings import distinct_sightings
from lotline.operators.sketches import heavy_hitters
from lotline.plans.common import PRIVATE_SELLER, sightings, states_with_features


def normalize_dealer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller names unified by case and spacing: spellings and sightings per unified name."""
    s = distinct_sightings(sightings(spark, tables_dir).select("sighting_id", "dealer"))
    named = s.where(F.col("dealer").isNotNull()).withColumn("name", norm_name("dealer"))
    return named.groupBy("name").agg(
        F.count_distinct("dealer").alias("variants"), F.count("*").alias("sightings")
    )


def dealer_inventory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller: current listings, their median price and average mileage."""
    states = states_with_features(spark, tables_dir, ["dealer", "price", "mileage"]).where(
        F.col("name") != PRIVATE_SELLER
    )
    return states.groupBy("name").agg(
        F.count("*").alias("listings"),
        F.percentile("price", F.lit(0.5)).alias("median_price"),
        F.avg("mileage").alias("avg_mileage"),
    )


def dealer_brand_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller and brand: current listings and the brand's share of the seller's listings."""
    states = states_with_features(spark, tables_dir, ["car_name", "dealer"])
    branded = states.withColumn(
        "brand", F.when((F.col("brand").isNull()) | (F.col("brand") == ""), "unknown").otherwise(F.col("brand"))
    )
    counts = branded.groupBy("name", "brand").agg(F.count("*").alias("listings"))
    total = F.sum("listings").over(Window.partitionBy("name"))
    return counts.withColumn("share", F.col("listings") / total)


def approx_top_dealers(
    spark: SparkSession, tables_dir: str, share: float = 0.0075, counters: int = 2_000
) -> DataFrame:
    """Sellers holding a large share of all sightings, from a bounded-memory one-pass sketch.

    Each partition keeps at most ``counters`` names (Misra-Gries); the partition summaries are
    summed. An estimate is below the true count by at most n / (counters + 1), so with the
    defaults every name with at least 1% of the sightings is reported and none below 0.5%.
    """
    s = distinct_sightings(sightings(spark, tables_dir).select("sighting_id", "dealer"))
    names = s.where(F.col("dealer").isNotNull()).select(norm_name("dealer").alias("name"))
    return heavy_hitters(names, "name", share=share, counters=counters).select(
        "name", F.col("estimate").alias("est_sightings")
    )

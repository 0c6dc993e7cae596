"""Shared pieces of the listing reports: readers and the per-listing state with its features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions import car_brand, car_year, norm_name
from lotline.operators.sightings import current_states
from lotline.sources import read_table

PRIVATE_SELLER = "private seller"


def sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_sightings")


def raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_car_data")


def dealer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dealer_records")


def crawl_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_pages")


def has_brand() -> Column:
    return F.col("brand").isNotNull() & (F.col("brand") != "")


def states_with_features(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current state of every listing plus brand, year and normalised seller name.

    ``columns`` narrows the state to what a report reads, so the per-listing pick carries no
    unused values through its shuffle; brand and year come with ``car_name``, the seller name
    with ``dealer``.
    """
    states = current_states(sightings(spark, tables_dir), columns)
    features = {}
    if "car_name" in states.columns:
        features.update({"brand": car_brand("car_name"), "year": car_year("car_name")})
    if "dealer" in states.columns:
        features["name"] = norm_name("dealer")
    return states.withColumns(features)


def priced_states(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """States with a usable brand and model year: the population of the price reports."""
    if columns is not None and "car_name" not in columns:
        columns = ["car_name", *columns]
    return states_with_features(spark, tables_dir, columns).where(has_brand() & F.col("year").isNotNull())

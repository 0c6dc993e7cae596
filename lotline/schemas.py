"""Declared schemas of the stored tables, so that no job depends on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CRAWL_PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("url", StringType()),
        StructField("page_type", StringType()),
        StructField("http_status", IntegerType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("html", StringType()),
    ]
)

LISTING_SIGHTINGS = StructType(
    [
        StructField("sighting_id", LongType()),
        StructField("car_link", StringType()),
        StructField("car_name", StringType()),
        StructField("dealer", StringType()),
        StructField("price_text", StringType()),
        StructField("mileage_text", StringType()),
        StructField("stock_type", StringType()),
        StructField("seller_type", StringType()),
        StructField("zip", StringType()),
        StructField("distance_mi", DoubleType()),
        StructField("shippable", BooleanType()),
        StructField("listed_at", TimestampNTZType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)

RAW_CAR_DATA = StructType(
    [
        StructField("car_link", StringType()),
        StructField("car_name", StringType()),
        StructField("dealer", StringType()),
        StructField("price", LongType()),
        StructField("mileage", LongType()),
        StructField("ds", TimestampNTZType()),
    ]
)

DEALER_RECORDS = StructType(
    [
        StructField("link", StringType()),
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("location", StringType()),
        StructField("score_text", StringType()),
        StructField("amenities", ArrayType(StringType())),
        StructField("dealer_type", StringType()),
        StructField("distance_mi", DoubleType()),
        StructField("snapshot_date", DateType()),
        StructField("fetched_at", TimestampNTZType()),
    ]
)

# The stored form of a dealer snapshot: score as a number, amenities as JSON text.
STORED_DEALERS = StructType(
    [
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("location", StringType()),
        StructField("score", DoubleType()),
        StructField("amenities", StringType()),
        StructField("link", StringType()),
        StructField("snapshot_date", DateType()),
    ]
)

TABLES = {
    "crawl_pages": CRAWL_PAGES,
    "listing_sightings": LISTING_SIGHTINGS,
    "raw_car_data": RAW_CAR_DATA,
    "dealer_records": DEALER_RECORDS,
}

RAW_COLUMNS = [f.name for f in RAW_CAR_DATA.fields]

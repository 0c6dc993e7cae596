"""Landing audits and validation of the listing records.

Every record is either accepted or rejected with the names of the checks it failed; rejected
records go to a quarantine table instead of failing the job, and accepted plus rejected always
equals the distinct input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions import seconds_between
from lotline.operators.sightings import REASONS, distinct_sightings, priced_sightings, validation_errors, with_prices
from lotline.plans.common import sightings
from lotline.sources import overwrite_table, work_dir

LANDED_COLUMNS = [
    "sighting_id",
    "car_link",
    "car_name",
    "dealer",
    "price",
    "mileage",
    "fetched_at",
    "landed_at",
    "errors",
]


def labelled_records(s: DataFrame) -> DataFrame:
    """Distinct records with typed price and mileage and their validation errors."""
    return with_prices(distinct_sightings(s)).withColumn("errors", validation_errors())


def land_listing_records(
    spark: SparkSession, tables_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Typed, de-duplicated landed records, each labelled with its missing values.

    A number too large for the column is missing too.

    Rejected records (non-empty errors) are also written to the quarantine table.
    """
    records = with_prices(distinct_sightings(sightings(spark, tables_dir)))
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REASONS]))
    labelled = records.withColumn("errors", missing).select(*LANDED_COLUMNS)
    rejected = labelled.where(F.size("errors") > 0)
    overwrite_table(rejected, quarantine_path or work_dir(spark, "quarantine/listing_records"))
    return labelled


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct records fail each check, and how many are accepted."""
    labelled = labelled_records(sightings(spark, tables_dir)).select("errors")
    reasons = F.when(F.size("errors") == 0, F.array(F.lit("accepted"))).otherwise(F.col("errors"))
    return (
        labelled.select(F.explode(reasons).alias("reason"))
        .groupBy("reason")
        .agg(F.count("*").alias("sightings"))
    )


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: stored rows, distinct ids, redelivered copies, and ids whose copies differ."""
    s = sightings(spark, tables_dir)
    whole = F.struct(*[F.col(c) for c in s.columns])
    per_id = s.groupBy(F.to_date("landed_at").alias("day"), "sighting_id").agg(
        F.count("*").alias("rows"),
        (~F.min(whole).eqNullSafe(F.max(whole))).alias("differs"),
    )
    return per_id.groupBy("day").agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("distinct_ids"),
        (F.sum("rows") - F.count("*")).alias("redelivered"),
        F.count_if("differs").alias("conflicting"),
    )


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: records, how many arrived over an hour and over a day late, worst delay."""
    s = distinct_sightings(sightings(spark, tables_dir).select("sighting_id", "fetched_at", "landed_at"))
    delayed = s.withColumn("delay", seconds_between("fetched_at", "landed_at"))
    return delayed.groupBy(F.to_date("landed_at").alias("day")).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("delay") > 3600).alias("late_1h"),
        F.count_if(F.col("delay") > 86400).alias("late_1d"),
        F.max("delay").alias("max_delay_s"),
    )


def suspect_price_readings(spark: SparkSession, tables_dir: str, factor: float = 10) -> DataFrame:
    """Valid records whose price is far from their listing's usual one, such as cents read as dollars."""
    valid = priced_sightings(sightings(spark, tables_dir)).select("sighting_id", "car_link", "price_text", "price")
    records = distinct_sightings(valid)
    usual = records.groupBy("car_link").agg(F.percentile("price", F.lit(0.5)).alias("usual_price"))
    far = (F.col("price") > factor * F.col("usual_price")) | (F.col("price") < F.col("usual_price") / factor)
    return records.join(usual, "car_link").where(far).select("sighting_id", "car_link", "price_text", "price", "usual_price")

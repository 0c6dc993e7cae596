"""Dealer profiles from the appended weekly snapshots, and dealer-side reports.

The dealer table is append-only: every weekly run, and every retried run, appends its batch.
A dealer is its profile link; its current record is the row from the latest snapshot, then the
latest fetch, then the smallest title, so retried appends never add dealers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.functions import amenities_json, norm_name, score_to_double
from lotline.operators.selection import pick_first
from lotline.plans.common import dealer_records, raw_listings
from lotline.schemas import STORED_DEALERS
from lotline.sources import append_table, work_dir

# Latest snapshot, latest fetch, smallest title; rows still tied (a retried fetch that differs)
# prefer a readable score, then any score text, then the smallest values, so the choice never depends
# on the order of arrival.
TIES = ["no_score", "no_score_text", "score_text", "amenities", "dealer_type", "distance_mi"]
TIE_BREAK = [(name, "asc") for name in TIES]
CURRENT_ORDER = [("snapshot_date", "desc"), ("fetched_at", "desc"), ("title", "asc"), *TIE_BREAK]
DEALER_COLUMNS = ["title", "score", "amenities", "dealer_type", "distance_mi", "snapshot_date"]


def with_score(records: DataFrame) -> DataFrame:
    score = score_to_double("score_text")
    return records.withColumns(
        {"score": score, "no_score": score.isNull(), "no_score_text": F.col("score_text").isNull()}
    )


def current_dealers(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per dealer link: its current record, with ``score`` parsed."""
    cols = columns or DEALER_COLUMNS
    return pick_first(with_score(records), ["link"], CURRENT_ORDER, cols)


def dealer_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current profile of every dealer."""
    return current_dealers(dealer_records(spark, tables_dir)).select("link", *DEALER_COLUMNS)


def rated_snapshots(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per dealer link and weekly snapshot in which it has a rating, with ``columns``."""
    order = [("fetched_at", "desc"), ("title", "asc"), *TIE_BREAK]
    return pick_first(with_score(records), ["link", "snapshot_date"], order, columns).where(F.col("score").isNotNull())


def dealer_rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dealer's rating per weekly snapshot and its change from the previous rated one."""
    per_week = rated_snapshots(dealer_records(spark, tables_dir), ["score"])
    prev = F.lag("score").over(Window.partitionBy("link").orderBy("snapshot_date"))
    return per_week.withColumn("prev_score", prev).withColumn("change", F.col("score") - F.col("prev_score"))


def dealer_week_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links added to or removed from the directory between consecutive snapshots."""
    pairs = dealer_records(spark, tables_dir).select("snapshot_date", "link").distinct()
    dates = pairs.select("snapshot_date").distinct()
    steps = dates.withColumn("prev_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date"))).where(
        F.col("prev_date").isNotNull()
    )
    now = pairs.join(F.broadcast(steps), "snapshot_date")
    before = pairs.alias("b")
    added = now.alias("n").join(
        before,
        (F.col("n.prev_date") == F.col("b.snapshot_date")) & (F.col("n.link") == F.col("b.link")),
        "left_anti",
    ).select(F.col("n.snapshot_date"), F.col("n.link"), F.lit("added").alias("change"))
    earlier = pairs.withColumnRenamed("snapshot_date", "prev_date").join(F.broadcast(steps), "prev_date")
    removed = earlier.alias("e").join(
        pairs.alias("c"),
        (F.col("e.snapshot_date") == F.col("c.snapshot_date")) & (F.col("e.link") == F.col("c.link")),
        "left_anti",
    ).select(F.col("e.snapshot_date"), F.col("e.link"), F.lit("removed").alias("change"))
    return added.unionByName(removed)


def amenity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current dealers offer each amenity (a repeated label counts once per dealer)."""
    current = current_dealers(dealer_records(spark, tables_dir), ["amenities"])
    labels = current.select("link", F.explode(F.array_distinct("amenities")).alias("amenity"))
    return labels.groupBy("amenity").agg(F.count("*").alias("dealers"))


def dealer_search(
    spark: SparkSession,
    tables_dir: str,
    dealer_type: str = "used",
    radius: float = 25,
    min_rating: float = 1,
) -> DataFrame:
    """Current dealers of a type within ``radius`` whose rating is at least ``min_rating``."""
    current = current_dealers(dealer_records(spark, tables_dir))
    found = current.where(
        (F.col("dealer_type") == dealer_type)
        & (F.col("distance_mi") <= F.lit(radius))
        & (F.col("score") >= F.lit(min_rating))
    )
    return found.select("link", "title", "score", "distance_mi")


def stored_form(records: DataFrame) -> DataFrame:
    """Dealer records in stored form: score as a number, amenities as JSON text."""
    return with_score(records).select(
        "title",
        "description",
        "location",
        "score",
        amenities_json("amenities").alias("amenities"),
        "link",
        "snapshot_date",
        F.col("score_text"),
    )


def convert_and_append(records: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Append the records with a usable score to the dealer table; quarantine the others.

    Returns the appended rows. The append has no key, so appending a batch twice doubles it.
    """
    converted = stored_form(records)
    accepted = converted.where(F.col("score").isNotNull()).select(*STORED_DEALERS.fieldNames())
    rejected = converted.where(F.col("score").isNull()).withColumn("reason", F.lit("score"))
    append_table(rejected, quarantine_path)
    append_table(accepted, table_path)
    return accepted


def dealer_snapshot_append(
    spark: SparkSession,
    tables_dir: str,
    table_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Convert the extracted dealer records to stored form and append them to the dealer table."""
    records = dealer_records(spark, tables_dir)
    return convert_and_append(
        records,
        table_path or work_dir(spark, "dealers"),
        quarantine_path or work_dir(spark, "quarantine/dealers"),
    )


def dealer_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current dealer: rating, distinct amenities, and its raw inventory's size and median price."""
    current = current_dealers(dealer_records(spark, tables_dir), ["title", "score", "amenities"])
    current = current.withColumn("name", norm_name("title"))
    stock = (
        raw_listings(spark, tables_dir)
        .where(F.col("dealer").isNotNull())
        .groupBy(norm_name("dealer").alias("name"))
        .agg(F.count("*").alias("listings"), F.percentile("price", F.lit(0.5)).alias("median_price"))
    )
    joined = current.join(stock, "name", "left")
    return joined.select(
        "link",
        "title",
        "score",
        F.size(F.array_distinct("amenities")).cast("bigint").alias("amenities"),
        F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
        "median_price",
    )


def listings_with_dealer_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw listing with the profile link and rating of the dealer of the same name.

    Among current dealers sharing a name, the best rated wins (unrated last), then the
    smallest link. The per-name table has one row per dealer name.
    """
    current = current_dealers(dealer_records(spark, tables_dir), ["title", "score"])
    named = current.withColumn("name", norm_name("title"))
    best = named.groupBy("name").agg(
        F.min(F.struct(F.col("score").isNull(), -F.col("score"), F.col("link"), F.col("score").alias("s"))).alias("b")
    )
    best = best.select("name", F.col("b.link").alias("dealer_link"), F.col("b.s").alias("dealer_score"))
    raw = raw_listings(spark, tables_dir).select("car_link", "dealer", "price")
    joined = raw.join(best, norm_name(raw["dealer"]) == best["name"], "left")
    return joined.select("car_link", "dealer", "price", "dealer_link", "dealer_score")

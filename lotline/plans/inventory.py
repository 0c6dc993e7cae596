"""Inventory and turnover reports: what is on the market, what is new, what has left.

A listing has *ended* when its last sighting is more than a week before the last sighting in
the table. Per-listing facts (first and last sighting, least listing time, current state) come
from one aggregate per listing, with the current state chosen inside that aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.functions import car_brand, car_year, norm_name, seconds_between, week_start
from lotline.operators.imputation import grouped_medians
from lotline.operators.selection import pick_first, pick_latest
from lotline.operators.sightings import is_valid, priced_sightings, valid_sightings, with_prices
from lotline.plans.common import PRIVATE_SELLER, has_brand, sightings
from lotline.plans.market import rate_deals
from lotline.sources.storage import checkpointed

ENDED_AFTER_DAYS = 7
DAY_SECONDS = 86_400.0


def days_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing: listing time, first and last sighting, sightings and days on market."""
    s = sightings(spark, tables_dir)
    per_link = s.groupBy("car_link").agg(
        F.min("listed_at").alias("listed_at"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_distinct("sighting_id").alias("sightings"),
    )
    return per_link.withColumn(
        "days_on_market", seconds_between("listed_at", "last_seen") / F.lit(DAY_SECONDS)
    )


def inventory_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listings and distinct seller texts sighted per day and stock type."""
    s = sightings(spark, tables_dir).withColumn("day", F.to_date("fetched_at"))
    return s.groupBy("day", "stock_type").agg(
        F.count_distinct("car_link").alias("listings"),
        F.count_distinct("dealer").alias("dealers"),
    )


def link_lifecycle(s: DataFrame) -> DataFrame:
    """One row per listing: its state's title and seller, last sighting, least listing time.

    The state (latest valid record) is picked in the same aggregate as the other facts, so the
    sightings are shuffled once.
    """
    typed = with_prices(s)
    state = F.max(
        F.when(is_valid(), F.struct("fetched_at", "sighting_id", "car_name", "dealer"))
    ).alias("state")
    per_link = typed.groupBy("car_link").agg(
        state, F.max("fetched_at").alias("last_seen"), F.min("listed_at").alias("listed_at")
    )
    end = s.agg(F.max("fetched_at")).scalar()
    cutoff = end - F.expr(f"INTERVAL {ENDED_AFTER_DAYS} DAYS")
    return (
        per_link.withColumn("ended", F.col("last_seen") < cutoff)
        .withColumn("market_days", seconds_between("listed_at", "last_seen") / F.lit(DAY_SECONDS))
        .select(
            "car_link",
            F.col("state.car_name").alias("car_name"),
            F.col("state.dealer").alias("dealer"),
            F.col("state").isNotNull().alias("has_state"),
            "last_seen",
            "listed_at",
            "ended",
            "market_days",
        )
    )


def _turnover(lifecycle: DataFrame, key: str) -> DataFrame:
    """Counts and median days per ``key``. Days hardly repeat, so the median is found without a sort in memory."""
    life = checkpointed(lifecycle.select(key, "ended", F.when(F.col("ended"), F.col("market_days")).alias("days")))
    counts = life.groupBy(key).agg(F.count("*").alias("listings"), F.count_if("ended").alias("ended"))
    return counts.join(grouped_medians(life, [key], "days", "median_days"), key, "left")


def brand_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand: listings, how many have ended, and their median days on market."""
    life = link_lifecycle(sightings(spark, tables_dir)).withColumn("brand", car_brand("car_name"))
    return _turnover(life.where(F.col("has_state") & has_brand()), "brand")


def dealer_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller name: listings, how many have ended, and their median days on market."""
    life = link_lifecycle(sightings(spark, tables_dir)).withColumn("name", norm_name("dealer"))
    return _turnover(life.where(F.col("has_state") & (F.col("name") != PRIVATE_SELLER)), "name")


def new_listings_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings first seen (first valid sighting) per day and brand."""
    valid = valid_sightings(sightings(spark, tables_dir))
    first = pick_first(
        valid, ["car_link"], [("fetched_at", "asc"), ("sighting_id", "desc")], ["fetched_at", "car_name"]
    )
    dated = first.withColumns({"day": F.to_date("fetched_at"), "brand": car_brand("car_name")})
    return dated.where(has_brand()).groupBy("day", "brand").agg(F.count("*").alias("new_listings"))


def top_dealers_weekly(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The sellers with the most distinct listings sighted each week, ranked 1..top."""
    s = sightings(spark, tables_dir).where(F.col("dealer").isNotNull())
    named = s.select(week_start("fetched_at").alias("week"), norm_name("dealer").alias("name"), "car_link")
    counts = (
        named.where(F.col("name") != PRIVATE_SELLER)
        .groupBy("week", "name")
        .agg(F.count_distinct("car_link").alias("listings"))
    )
    w = Window.partitionBy("week").orderBy(F.desc("listings"), F.asc("name"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("week", "rank", "name", "listings")


def weekly_market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: active, new and ended listings, and the median of each listing's last price.

    Built from one (listing, week) aggregate, which is at most one row per listing and week;
    every later step works on that smaller table, and Spark reuses its shuffle across them.
    """
    s = with_prices(sightings(spark, tables_dir)).withColumn("week", week_start("fetched_at"))
    last_valid = F.max(F.when(is_valid(), F.struct("fetched_at", "sighting_id", "price"))).alias("lv")
    link_weeks = s.groupBy("car_link", "week").agg(last_valid)
    final_week = s.agg(F.max("week")).scalar()
    per_week = link_weeks.groupBy("week").agg(
        F.count("*").alias("active"),
        F.percentile(F.col("lv.price"), F.lit(0.5)).alias("median_price"),
    )
    span = link_weeks.groupBy("car_link").agg(F.min("week").alias("first"), F.max("week").alias("last"))
    new = span.groupBy(F.col("first").alias("week")).agg(F.count("*").alias("new"))
    ended = (
        span.where(F.col("last") < final_week)
        .groupBy(F.col("last").alias("week"))
        .agg(F.count("*").alias("ended"))
    )
    out = per_week.join(new, "week", "left").join(ended, "week", "left")
    return out.select(
        "week",
        "active",
        F.coalesce("new", F.lit(0)).alias("new"),
        F.coalesce("ended", F.lit(0)).alias("ended"),
        "median_price",
    )


def sell_speed_by_deal_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of listings still on the market after each day, by how well they were first priced.

    Unsold listings count as at risk up to their age (Kaplan and Meier's estimate).
    """
    records = sightings(spark, tables_dir)
    firsts = pick_first(priced_sightings(records), ["car_link"], [("fetched_at", "asc"), ("sighting_id", "asc")], ["car_name", "price"])
    firsts = firsts.withColumns({"brand": car_brand("car_name"), "year": car_year("car_name")})
    rated = rate_deals(firsts.where(has_brand() & F.col("year").isNotNull()).select("car_link", "brand", "year", "price"))
    life = link_lifecycle(records).select("car_link", "ended", F.floor("market_days").cast("int").alias("day"))
    ages = rated.where(F.col("rating").isNotNull()).join(life, "car_link").groupBy("rating", "day")
    ages = ages.agg(F.count("*").alias("links"), F.count_if("ended").alias("ended"))
    older = Window.partitionBy("rating").orderBy(F.col("day").desc())  # one row per rating and age
    at_risk = ages.withColumn("at_risk", F.sum("links").over(older)).where("ended > 0")
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.partitionBy("rating").orderBy("day"))
    return at_risk.select("rating", "day", "at_risk", "ended", left.alias("still_listed"))

"""Market price reports over the current state of every listing.

Every grouped statistic is an aggregate with a partial (map-side) phase, so a brand or seller
that holds a large share of the listings is combined before the shuffle. Where a group-level
statistic is compared back to each listing, the per-group table is joined on its key and AQE
decides at run time whether it is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.functions import car_brand, car_year, norm_name, week_start
from lotline.operators.selection import pick_latest
from lotline.operators.sightings import priced_sightings, valid_sightings
from lotline.plans.common import PRIVATE_SELLER, dealer_records, has_brand, priced_states, sightings, states_with_features
from lotline.plans.dealers import rated_snapshots

BAND_MILES = 25_000


def price_trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly median asking price per brand, one price per listing and week (its last)."""
    valid = valid_sightings(sightings(spark, tables_dir)).withColumn("week", week_start("fetched_at"))
    per_week = pick_latest(valid, ["car_link", "week"], ["fetched_at", "sighting_id"], ["car_name", "price"])
    priced = per_week.withColumn("brand", car_brand("car_name")).where(has_brand())
    return priced.groupBy("brand", "week").agg(
        F.count("*").alias("listings"),
        F.percentile("price", F.lit(0.5)).alias("median_price"),
    )


def market_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p10, median and p90 of current asking prices per brand and model year (interpolated)."""
    states = priced_states(spark, tables_dir, ["price"])
    q = F.percentile("price", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)))
    agg = states.groupBy("brand", "year").agg(F.count("*").alias("listings"), q.alias("q"))
    return agg.select(
        "brand",
        "year",
        "listings",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("p90"),
    )


def price_vs_market(
    spark: SparkSession,
    tables_dir: str,
    great: float = 0.90,
    good: float = 0.97,
    fair: float = 1.03,
) -> DataFrame:
    """Each listing's price against the median of its brand and model year, with a rating."""
    states = priced_states(spark, tables_dir, ["price"]).select("car_link", "brand", "year", "price")
    return rate_deals(states, great, good, fair)


def rate_deals(states: DataFrame, great: float = 0.90, good: float = 0.97, fair: float = 1.03) -> DataFrame:
    """``states`` (``car_link``, ``brand``, ``year``, ``price``) against the median of their brand and year."""
    medians = states.groupBy("brand", "year").agg(F.percentile("price", F.lit(0.5)).alias("market_median"))
    joined = states.join(medians, ["brand", "year"])
    ratio = F.when(F.col("market_median") != 0, F.col("price") / F.col("market_median"))
    rated = joined.withColumn("ratio", ratio).withColumn(
        "rating",
        F.when(F.col("ratio") <= great, "great")
        .when(F.col("ratio") <= good, "good")
        .when(F.col("ratio") <= fair, "fair")
        .when(F.col("ratio").isNotNull(), "high"),
    )
    return rated.select("car_link", "brand", "year", "price", "market_median", "ratio", "rating")


def price_outliers(spark: SparkSession, tables_dir: str, min_group: int = 4, k: float = 1.5) -> DataFrame:
    """Listings priced beyond k interquartile ranges from their brand-and-year group."""
    states = priced_states(spark, tables_dir, ["price"]).select("car_link", "brand", "year", "price")
    quartiles = (
        states.groupBy("brand", "year")
        .agg(
            F.count("*").alias("n"),
            F.percentile("price", F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
        )
        .where(F.col("n") >= min_group)
        .select("brand", "year", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    )
    joined = states.join(quartiles, ["brand", "year"])
    iqr = F.col("q3") - F.col("q1")
    direction = F.when(F.col("price") < F.col("q1") - k * iqr, "low").when(
        F.col("price") > F.col("q3") + k * iqr, "high"
    )
    return (
        joined.withColumn("direction", direction)
        .where(F.col("direction").isNotNull())
        .select("car_link", "brand", "year", "price", "q1", "q3", "direction")
    )


def depreciation_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median asking price by brand and vehicle age (year seen minus model year)."""
    states = priced_states(spark, tables_dir, ["price", "fetched_at"])
    aged = states.withColumn("age", (F.year("fetched_at").cast("bigint") - F.col("year")).try_cast("int"))
    return aged.groupBy("brand", "age").agg(
        F.count("*").alias("listings"), F.percentile("price", F.lit(0.5)).alias("median_price")
    )


def mileage_band_prices(spark: SparkSession, tables_dir: str, band_miles: int = BAND_MILES) -> DataFrame:
    """Median asking price per brand and mileage band (mileage rounded down to the band)."""
    states = states_with_features(spark, tables_dir, ["car_name", "price", "mileage"]).where(has_brand())
    banded = states.withColumn(
        "band", (F.col("mileage") - F.pmod(F.col("mileage"), F.lit(band_miles))).cast("bigint")
    )
    return banded.groupBy("brand", "band").agg(
        F.count("*").alias("listings"), F.percentile("price", F.lit(0.5)).alias("median_price")
    )


def approx_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p10, p50 and p90 of current prices per brand, in bounded memory.

    ``percentile_approx`` keeps a mergeable quantile summary of about ``accuracy`` entries per
    group, whatever the group's size; each returned value is an actual price of the group.
    """
    states = states_with_features(spark, tables_dir, ["car_name", "price"]).where(has_brand())
    q = F.percentile_approx("price", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)), F.lit(accuracy))
    agg = states.groupBy("brand").agg(F.count("*").alias("listings"), q.alias("q"))
    return agg.select(
        "brand",
        "listings",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


def weekly_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's last valid record of each week, with brand, model year and seller name."""
    valid = priced_sightings(sightings(spark, tables_dir)).withColumn("week", week_start("fetched_at"))
    order = ["fetched_at", "sighting_id"]
    states = pick_latest(valid, ["car_link", "week"], order, ["car_name", "dealer", "price"])
    features = {"brand": car_brand("car_name"), "year": car_year("car_name"), "name": norm_name("dealer")}
    return states.withColumns(features).where(has_brand() & F.col("year").isNotNull())


def dealer_price_position_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each seller's prices lie above or below the week's market for the same brand and year."""
    states = weekly_states(spark, tables_dir).select("week", "name", "brand", "year", "price")
    market = states.groupBy("week", "brand", "year").agg(F.percentile("price", F.lit(0.5)).alias("market"))
    against = states.where(F.col("name") != PRIVATE_SELLER).join(market.where("market <> 0"), ["week", "brand", "year"])
    return against.groupBy("week", "name").agg(
        F.count("*").alias("listings"), F.percentile(F.col("price") / F.col("market"), F.lit(0.5)).alias("position")
    )


def like_for_like_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly price index from models on offer in two successive weeks, so that a changed choice of
    cars doesn't move it. It starts at 100."""
    states = weekly_states(spark, tables_dir).where("price <> 0")
    models = states.groupBy("week", "brand", "year").agg(
        F.percentile("price", F.lit(0.5)).alias("median"), F.count("*").alias("states")
    )
    by_week = Window.orderBy("week")  # one row per week
    weeks = models.select("week").distinct().withColumn("previous_week", F.lag("week").over(by_week))
    earlier = models.select(F.col("week").alias("previous_week"), "brand", "year", F.col("median").alias("old"), F.col("states").alias("weight"))
    matched = models.join(weeks, "week").join(earlier, ["previous_week", "brand", "year"])
    change = F.sum(F.ln(F.col("median") / F.col("old")) * F.col("weight")) / F.sum("weight")
    changes = matched.groupBy("week").agg(F.count("*").alias("matched"), change.alias("change"))
    return weeks.join(changes, "week", "left").select(
        "week",
        F.coalesce("matched", F.lit(0)).alias("matched"),
        "change",
        (100 * F.exp(F.sum(F.coalesce("change", F.lit(0.0))).over(by_week))).alias("index"),
    )


def comparable_listings(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` listings of the same year, brand and model that are closest to each one in mileage.

    Of the listings of equal mileage, only the first ``k + 1`` are shuffled and gathered, however many new
    cars stand at zero. The nearest ones are then among the ``k`` next lower and higher mileages, so no
    model's listings are compared in pairs, and one task orders a model's distinct mileages at most.
    """
    valid = priced_sightings(sightings(spark, tables_dir))
    states = pick_latest(valid, ["car_link"], ["fetched_at", "sighting_id"], ["car_name", "price", "mileage"])
    pieces = F.slice(F.split("car_name", " "), 1, 3)
    named = states.withColumn("model", pieces).where((F.size("model") == 3) & ~F.array_contains("model", ""))
    place = F.row_number().over(Window.partitionBy("model", "mileage").orderBy("car_link"))
    firsts = named.withColumn("place", place).where(F.col("place") <= k + 1)
    links = F.collect_list(F.struct(F.col("car_link").alias("link"), "price"))
    at_mileage = firsts.groupBy("model", "mileage").agg(links.alias("links"))
    near = Window.partitionBy("model").orderBy("mileage").rowsBetween(-k, k)
    around = at_mileage.select("model", "mileage", F.collect_list(F.struct("mileage", "links")).over(near).alias("around"))
    pairs = named.select("car_link", "model", "mileage").join(around, ["model", "mileage"])
    ranked = F.expr(f"""slice(array_sort(filter(flatten(transform(around, g -> transform(g.links, l ->
        struct(abs(g.mileage - mileage) as gap, l.link as link, g.mileage - mileage as diff, l.price as price)))),
        c -> c.link <> car_link)), 1, {k})""")
    found = pairs.select("car_link", F.posexplode(ranked).alias("rank", "c"))
    return found.select(
        "car_link",
        (F.col("rank") + 1).alias("rank"),
        F.col("c.link").alias("comparable_link"),
        F.col("c.diff").alias("mileage_diff"),
        F.col("c.price").alias("comparable_price"),
    )


def rating_price_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price level against the week's market by the rating the seller had then, in bands of half a point.

    A rating holds from its snapshot up to the next one. Sellers are matched to dealer profiles by name, so
    a name that several profiles share counts for each of them.
    """
    states = weekly_states(spark, tables_dir).select("week", "name", "brand", "year", "price")
    market = states.groupBy("week", "brand", "year").agg(F.percentile("price", F.lit(0.5)).alias("market"))
    offers = states.where((F.col("name") != PRIVATE_SELLER) & (F.col("price") > 0))
    offers = offers.join(market.where("market <> 0"), ["week", "brand", "year"])

    rated = rated_snapshots(dealer_records(spark, tables_dir), ["score", "title"])
    until = F.lead("snapshot_date").over(Window.partitionBy("link").orderBy("snapshot_date"))
    rated = rated.select("link", norm_name("title").alias("name"), "score", "snapshot_date", until.alias("until"))
    weeks = F.broadcast(states.select("week").distinct())  # one row per week
    holds = (F.col("snapshot_date") <= F.col("week")) & (F.col("until").isNull() | (F.col("week") < F.col("until")))
    ratings = rated.join(weeks, holds).select("week", "name", "link", (F.floor(F.col("score") * 2) / 2).alias("band"))
    return offers.join(ratings, ["week", "name"]).groupBy("band").agg(
        F.count_distinct("link").alias("dealers"),
        F.count("*").alias("offers"),
        F.exp(F.avg(F.ln(F.col("price") / F.col("market")))).alias("price_level"),
    )

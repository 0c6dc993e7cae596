"""Entity resolution: relisted vehicles and seller names that differ by typos.

Relisted vehicles: two current listings are the same car when their titles and sellers are
equal up to case and spacing and their mileages differ by at most 500. On one (title, seller)
group these links are chains along the mileage axis, so a component is a run of mileages with
no gap over 500. The runs are found without comparing pairs: each listing's predecessor by
mileage, then a running count of run starts, both within bands of mileage so that one seller
repeating one title thousands of times is spread over many tasks.

Seller names: two names of at least 8 code points are linked when their edit distance is at
most 2. Two such names always share a string obtained from each by deleting at most two code
points. Most links follow from these deletion variants alone; where a variant still occurs in
several components, its names are checked in pairs with Spark's ``levenshtein``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions import norm_name, seconds_between
from lotline.operators.graph import connected_components
from lotline.operators.sequence import running_sum, with_previous
from lotline.plans.common import PRIVATE_SELLER, dealer_records, sightings
from lotline.operators.sightings import current_states, valid_sightings
from lotline.sources.storage import checkpointed

RELIST_MILES = 500
RELIST_DAYS = 30
DAY_SECONDS = 86_400.0
BAND_MILES = 5_000
MIN_NAME_LENGTH = 8
MAX_EDITS = 2


def relisted_vehicle_clusters(spark: SparkSession, tables_dir: str, max_gap: int = RELIST_MILES) -> DataFrame:
    """Listings that are the same vehicle relisted under another URL, grouped into clusters."""
    states = current_states(sightings(spark, tables_dir), ["car_name", "dealer", "mileage"])
    keyed = states.where(F.col("mileage").isNotNull()).select(
        "car_link", norm_name("car_name").alias("t"), norm_name("dealer").alias("d"), "mileage"
    )
    order = ["mileage", "car_link"]
    band = F.floor(F.col("mileage") / BAND_MILES)
    prev = with_previous(keyed, ["t", "d"], order, ["mileage"], band)
    gap = F.col("mileage") - F.col("prev_mileage")
    starts = prev.withColumn("_start", F.when(~F.col("has_prev") | (gap > max_gap), 1).otherwise(0))
    runs = running_sum(starts.select(*keyed.columns, "_start"), ["t", "d"], order, "_start", "run", band)
    sized = runs.groupBy("t", "d", "run").agg(
        F.min("car_link").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    clustered = runs.join(sized.where(F.col("cluster_size") >= 2), ["t", "d", "run"])
    return clustered.select("car_link", "cluster_id", "cluster_size")


def listing_spans(sightings_: DataFrame) -> DataFrame:
    """Each listing's first and last valid record, and its least listing time."""
    valid = valid_sightings(sightings_)
    at = [F.col("fetched_at"), F.col("sighting_id")]
    first = F.min(F.struct(*at, "price", "mileage")).alias("first")
    last = F.max(F.struct(*at, "price", "mileage", norm_name("car_name").alias("t"), norm_name("dealer").alias("d")))
    return valid.groupBy("car_link").agg(first, last.alias("last"), F.min("listed_at").alias("listed_at"))


def heirs(spans: DataFrame, max_gap: int, max_days: int) -> DataFrame:
    """``car_link`` and ``heir``, the listing that continues it; both at most once.

    A listing is looked for only among those of equal title and seller that begin in the same or the next
    period of ``max_days`` and band of ``max_gap`` miles, so one seller's many like cars are never paired.
    """
    period = max_days * DAY_SECONDS
    days = lambda at: F.floor(seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), at) / period)
    miles = lambda mileage: F.floor(mileage / (max_gap + 1))
    or_next = lambda value: F.explode(F.array(value, value + 1))
    ended = spans.select("car_link", "last.t", "last.d", F.col("last.fetched_at").alias("ended"), F.col("last.mileage").alias("left"))
    ended = ended.withColumn("period", or_next(days("ended"))).withColumn("band", or_next(miles(F.col("left"))))
    begun = spans.select(
        F.col("car_link").alias("heir"), "last.t", "last.d", F.col("first.fetched_at").alias("begun"), F.col("first.mileage").alias("came")
    )
    begun = begun.withColumns({"period": days("begun"), "band": miles(F.col("came"))})
    wait = seconds_between("ended", "begun")
    fits = (wait > 0) & (wait <= period) & (F.col("came") - F.col("left")).between(0, max_gap)
    pairs = ended.join(begun, ["t", "d", "period", "band"]).where(fits)
    next_ones = pairs.groupBy("car_link", "ended").agg(F.min(F.struct("begun", "heir"))["heir"].alias("heir"))
    seen_last = F.min(F.struct(seconds_between("ended", F.lit("1970-01-01").cast("timestamp_ntz")), "car_link"))
    return next_ones.groupBy("heir").agg(seen_last["car_link"].alias("car_link")).select("car_link", "heir")


def vehicle_sale_history(
    spark: SparkSession, tables_dir: str, max_gap: int = RELIST_MILES, max_days: int = RELIST_DAYS
) -> DataFrame:
    """One row per vehicle: how long it has been for sale, its first and its last price.

    A listing continues an ended one if title and seller are the same, it begins at most ``max_days``
    later, and the car has gone at most ``max_gap`` miles since. A vehicle is a chain of such listings,
    named by the first one.
    """
    spans = checkpointed(listing_spans(sightings(spark, tables_dir)))
    links = checkpointed(heirs(spans, max_gap, max_days).select(F.col("car_link").alias("src"), F.col("heir").alias("dst")))
    chains = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)
    named = spans.join(chains.withColumnRenamed("id", "car_link"), "car_link", "left")
    vehicles = named.groupBy(F.coalesce("component", "car_link")).agg(
        F.min(F.struct("first", "car_link", "listed_at")).alias("began"), F.max("last").alias("last"), F.count("*").alias("listings")
    )
    return vehicles.select(
        "began.car_link",
        "listings",
        "began.listed_at",
        F.col("last.fetched_at").alias("last_seen"),
        (seconds_between("began.listed_at", "last.fetched_at") / DAY_SECONDS).alias("days_for_sale"),
        F.col("began.first.price").alias("first_price"),
        F.col("last.price").alias("last_price"),
    )


def deletion_variants(names: DataFrame, max_deletions: int = MAX_EDITS) -> DataFrame:
    """(name, variant) for every string obtained from ``name`` by deleting up to
    ``max_deletions`` code points, the name itself included."""
    variants = F.array(F.col("name"))
    for _ in range(max_deletions):
        variants = F.array_distinct(F.concat(variants, F.flatten(F.transform(variants, _drop_one))))
    return names.select("name", F.explode(variants).alias("variant"))


def _drop_one(v):
    """Every string made from ``v`` by deleting one code point."""
    positions = F.sequence(F.lit(1), F.char_length(v))
    return F.transform(positions, lambda i: F.concat(F.substring(v, F.lit(1), i - 1), F.substr(v, i + 1)))


def seller_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    listed = sightings(spark, tables_dir).where(F.col("dealer").isNotNull()).select(norm_name("dealer").alias("name"))
    profiles = dealer_records(spark, tables_dir).where(F.col("title").isNotNull()).select(norm_name("title").alias("name"))
    return listed.unionByName(profiles).distinct().where(F.col("name") != PRIVATE_SELLER)


def name_links(variants: DataFrame) -> DataFrame:
    """Links (``src``, ``dst``) that follow from ``variants`` (``name``, ``variant``, ``lost`` characters) alone.

    Names that one deletion each makes equal are two edits apart at most, so all of them link to the
    first one. So does a name to what two deletions leave of it, if that is a name too.
    """
    close = variants.where("lost <= 1")
    hubs = close.groupBy("variant").agg(F.min("name").alias("hub"))
    whole = variants.where("lost = 0").select("variant")
    to_hub = close.join(hubs, "variant").select(F.col("name").alias("src"), F.col("hub").alias("dst"))
    to_rest = variants.where("lost = 2").join(whole, "variant").select(F.col("name").alias("src"), F.col("variant").alias("dst"))
    return to_hub.unionByName(to_rest).where("src <> dst")


def cluster_names(names: DataFrame) -> DataFrame:
    """``id`` and ``component`` of every distinct ``name``: the first name within reach by ``MAX_EDITS`` edits a step.

    Names shorter than ``MIN_NAME_LENGTH`` stand alone. Numbered names share most of their variants and
    link without being compared; only variants that still occur in several components are searched for
    pairs.
    """
    lost = F.char_length("name") - F.char_length("variant")
    long_names = names.where(F.char_length("name") >= MIN_NAME_LENGTH)
    variants = checkpointed(deletion_variants(long_names).withColumn("lost", lost))
    groups = checkpointed(connected_components(names.select(F.col("name").alias("id")), name_links(variants)))

    placed = variants.select("name", "variant").join(groups.withColumnRenamed("id", "name"), "name")
    shared = placed.groupBy("variant").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    placed = checkpointed(placed.join(shared.where("least <> most").select("variant"), "variant"))
    apart = (F.col("a.component") < F.col("b.component")) & (F.levenshtein("a.name", "b.name", MAX_EDITS) >= 0)
    pairs = placed.alias("a").join(placed.alias("b"), "variant").where(apart)
    links = checkpointed(pairs.select(F.col("a.component").alias("src"), F.col("b.component").alias("dst")).distinct())
    joined = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)
    joined = joined.select(F.col("id").alias("component"), F.col("component").alias("joined"))
    return groups.join(joined, "component", "left").select("id", F.coalesce("joined", "component").alias("component"))


def dealer_name_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller names from listings and dealer profiles resolved into entities by edit distance."""
    labels = checkpointed(cluster_names(checkpointed(seller_names(spark, tables_dir))))
    sizes = labels.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("name"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def approx_distinct_listings_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct listings sighted per day (HyperLogLog++, relative error ``rsd``)."""
    s = sightings(spark, tables_dir)
    return s.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.approx_count_distinct("car_link", rsd).cast("double").alias("listings_est")
    )

"""The streaming jobs over landed listing records and dealer snapshots.

Each function takes the landing folder and an output folder (which holds the job's tables and
its checkpoint), runs the stream until it has caught up, and returns the job's result table as
a batch DataFrame. Running it again after more files land continues where it stopped; running
it again with nothing new changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from lotline.functions import car_brand, car_year
from lotline.functions.columns import ntz_micros
from lotline.operators.selection import pick_first, pick_latest
from lotline.operators.sequence import with_previous
from lotline.operators.sightings import is_valid, priced_sightings, validation_errors, with_prices
from lotline.plans.dealers import stored_form
from lotline.schemas import DEALER_RECORDS, LISTING_SIGHTINGS, RAW_CAR_DATA, STORED_DEALERS
from lotline.sources import latest_version, write_new_version
from lotline.sources.keyed import KeyedTable
from lotline.sources.storage import folder_names, path_exists, session_settings
from lotline.streaming.common import (
    RECORD_FILES,
    as_ntz,
    batch_path,
    event_time,
    read_batches,
    read_landing,
    run_until_caught_up,
    use_rocksdb_state,
    write_batch,
)


def _paths(out_dir: str, *names: str) -> list[str]:
    return [f"{out_dir.rstrip('/')}/{n}" for n in names]


def sighting_dedupe(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Pass every landed record downstream once, dropping redelivered copies however late.

    The set of seen sighting ids is streaming state (RocksDB), checkpointed with the offsets,
    and the file sink commits each batch's files exactly once.
    """
    use_rocksdb_state(spark)
    table, checkpoint = _paths(out_dir, "sightings", "_checkpoint")
    stream = read_landing(spark, landing_dir, LISTING_SIGHTINGS, max_files)
    writer = stream.dropDuplicates(["sighting_id"]).writeStream.format("parquet").option("path", table)
    with session_settings(spark, RECORD_FILES):
        run_until_caught_up(writer, checkpoint)
    return spark.read.schema(LISTING_SIGHTINGS).parquet(table)


def daily_counts(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Distinct sightings and distinct listings per fetch day, kept current as records land.

    Both counts come from one de-duplicated stream of (day, kind, id). What a micro-batch brings
    that is new is added to the counts of the one before, so a late record updates its own day. The
    complete per-day result is written per micro-batch as a version named after the batch id; a replayed
    batch starts from the version before its own.
    """
    use_rocksdb_state(spark)
    table, checkpoint = _paths(out_dir, "daily_counts", "_checkpoint")
    stream = read_landing(spark, landing_dir, LISTING_SIGHTINGS, max_files)
    day = F.to_date("fetched_at").alias("day")
    ids = stream.select(day, F.lit("sighting").alias("kind"), F.col("sighting_id").cast("string").alias("id"))
    links = stream.select(day, F.lit("listing").alias("kind"), F.col("car_link").alias("id"))
    seen_first = ids.unionByName(links).dropDuplicates(["day", "kind", "id"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = [(F.col("kind") == kind).cast("bigint").alias(f"{kind}s") for kind in ("sighting", "listing")]
        both = batch.select("day", *new).unionByName(_published(spark, table, batch_id))
        result = both.groupBy("day").agg(F.sum("sightings").alias("sightings"), F.sum("listings").alias("listings"))
        # A row a day: one file holds them.
        result.coalesce(1).write.mode("overwrite").parquet(f"{table}/v{batch_id:09d}")

    run_until_caught_up(seen_first.writeStream.foreachBatch(publish), checkpoint)
    return _published(spark, table)


def _published(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The newest complete version of the daily counts, of those ``before`` a batch id if given."""
    schema = "day date, sightings bigint, listings bigint"
    names = [n for n in folder_names(spark, table) if before is None or n < f"v{before:09d}"]
    names = [n for n in names if path_exists(spark, f"{table}/{n}/_SUCCESS")]
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/{max(names)}")


PRICE_DROPS = "sighting_id bigint, car_link string, landed_at timestamp_ntz, old_price bigint, new_price bigint"
#: The price of each listing's last valid record, and the micro-batch that brought it.
LAST_PRICES = StructType(
    [StructField("car_link", StringType()), StructField("price", LongType()), StructField("batch", LongType())]
)
WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def _arrival() -> Column:
    """Landing time in microseconds; records without one come last."""
    return F.coalesce(ntz_micros("landed_at"), F.lit((1 << 63) - 1))


def _with_last_price(batch: DataFrame, last_prices: DataFrame) -> DataFrame:
    """The records of ``batch`` with ``prev_price``: that of the listing's valid record before, in this batch
    or an earlier one."""
    # A listing may have no link, and a struct that holds a null is a key like any other.
    listing = F.struct("car_link").alias("listing")
    new = batch.select(listing, "sighting_id", "landed_at", "price", _arrival().alias("arrival"), F.lit(1).alias("new"))
    met = new.select("listing").distinct()
    old = last_prices.select(listing, "price", F.lit(0).alias("new")).join(met, "listing", "left_semi")
    rows = new.unionByName(old, allowMissingColumns=True)
    week = F.when(F.col("new") == 1, F.floor(F.col("arrival") / WEEK_MICROS)).otherwise(-(1 << 62))
    found = with_previous(rows, ["listing"], ["new", "arrival", "sighting_id"], ["price"], week)
    return found.where("new = 1").withColumn("car_link", F.col("listing.car_link"))


def price_drop_alerts(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Alert whenever a listing's valid price falls below the last valid price that arrived.

    Redelivered copies are dropped by ``sighting_id``, so a record in a file that lands late still
    counts. The price of each listing's last valid record is kept in a table by car_link, one version per
    micro-batch, so a replayed batch starts from the same prices. Records of one micro-batch are taken in
    order of landing.
    """
    use_rocksdb_state(spark)
    alerts, prices_root, checkpoint = _paths(out_dir, "price_drop_alerts", "last_prices", "_checkpoint")
    last_prices = KeyedTable(spark, prices_root, LAST_PRICES, "car_link")
    last_prices.create(spark.createDataFrame([], LAST_PRICES))
    landed = with_prices(read_landing(spark, landing_dir, LISTING_SIGHTINGS, max_files))
    narrow = landed.select("sighting_id", "car_link", "landed_at", "price", is_valid().alias("valid"))

    def keep_latest(known: DataFrame, new: DataFrame) -> DataFrame:
        return pick_latest(known.unionByName(new), ["car_link"], ["batch"])

    def alert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.drop("valid").persist()
        priced = _with_last_price(batch, last_prices.read(batch_id))
        drops = priced.where("price < prev_price").withColumnsRenamed({"prev_price": "old_price", "price": "new_price"})
        write_batch(drops.select("sighting_id", "car_link", "landed_at", "old_price", "new_price"), alerts, batch_id)
        last = F.max(F.struct(_arrival(), "sighting_id", "price"))["price"].alias("price")
        lasts = batch.groupBy("car_link").agg(last).withColumn("batch", F.lit(batch_id).cast("bigint"))
        last_prices.merge(lasts, keep_latest, batch_id + 1)
        batch.unpersist()

    valid = narrow.dropDuplicates(["sighting_id"]).where("valid")
    run_until_caught_up(valid.writeStream.foreachBatch(alert), checkpoint)
    return read_batches(spark, alerts, _schema(spark, PRICE_DROPS))


NEW_LISTINGS = "car_link string, sighting_id bigint, landed_at timestamp_ntz, car_name string, price_text string"


def new_listing_alerts(
    spark: SparkSession,
    landing_dir: str,
    raw_table: DataFrame,
    out_dir: str,
    max_files: int | None = None,
) -> DataFrame:
    """Alert once per listing that is not in the raw table and was never seen before.

    The raw table is a static side joined to each micro-batch. Streaming state holds each listing's first
    record and the times of the first and the last micro-batch that had it. Where both are the same, the
    listing is new. A replayed micro-batch keeps its time, so a restart alerts no listing twice.
    """
    use_rocksdb_state(spark)
    alerts, checkpoint = _paths(out_dir, "new_listing_alerts", "_checkpoint")
    stream = read_landing(spark, landing_dir, LISTING_SIGHTINGS, max_files)
    fresh = stream.join(raw_table.select("car_link"), "car_link", "left_anti")
    first = F.min(F.struct(_arrival().alias("arrival"), "sighting_id", "landed_at", "car_name", "price_text"))
    seen = fresh.withColumn("batch_time", F.current_timestamp()).groupBy("car_link")
    listings = seen.agg(first.alias("first"), F.min("batch_time").alias("since"), F.max("batch_time").alias("last"))

    def alert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("since = last").select("car_link", "first.*").drop("arrival"), alerts, batch_id)

    run_until_caught_up(listings.writeStream.outputMode("update").foreachBatch(alert), checkpoint)
    return read_batches(spark, alerts, _schema(spark, NEW_LISTINGS))


QUARANTINE_SCHEMA = (
    "sighting_id bigint, car_link string, price_text string, mileage_text string, "
    "landed_at timestamp_ntz, errors array<string>"
)


#: With a file open for accepted and one for rejected records, a task needn't sort its records first.
SPLIT_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def reject_quarantine(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Validate records as they land: invalid ones go once to the quarantine with their reasons,
    valid ones flow on to the accepted records.

    One pass writes a micro-batch, split into accepted and rejected records, so it is never held in memory.
    Only the rejected ones are read back, for the quarantine.
    """
    use_rocksdb_state(spark)
    quarantine, records, checkpoint = _paths(out_dir, "quarantine", "records", "_checkpoint")
    stream = read_landing(spark, landing_dir, LISTING_SIGHTINGS, max_files).dropDuplicates(["sighting_id"])

    def route(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, records, batch_id, "accepted")
        rejected = read_batches(spark, f"{batch_path(records, batch_id)}/accepted=false", LISTING_SIGHTINGS)
        bad = rejected.withColumn("errors", validation_errors()).select(
            "sighting_id", "car_link", "price_text", "mileage_text", "landed_at", "errors"
        )
        write_batch(bad, quarantine, batch_id)

    with session_settings(spark, SPLIT_FILES):
        run_until_caught_up(stream.withColumn("accepted", is_valid()).writeStream.foreachBatch(route), checkpoint)
    return read_batches(spark, quarantine, _schema(spark, QUARANTINE_SCHEMA))


def accepted_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The valid records that ``reject_quarantine`` let through, as they landed.

    Output folders that are older than the split in ``records`` hold their first micro-batches in ``accepted``.
    One that was written there and then replayed counts once.
    """
    unsplit, records = _paths(out_dir, "accepted", "records")
    columns, batches = LISTING_SIGHTINGS.fieldNames(), folder_names(spark, records)
    found = spark.createDataFrame([], LISTING_SIGHTINGS)
    if batches:
        split = StructType([*LISTING_SIGHTINGS, StructField("accepted", BooleanType())])
        found = spark.read.schema(split).parquet(records).where("accepted").select(*columns)
    if path_exists(spark, unsplit):
        first = spark.read.schema(StructType([*LISTING_SIGHTINGS, StructField("batch", LongType())])).parquet(unsplit)
        if batches:
            first = first.where(F.col("batch") < int(min(batches).removeprefix("batch=")))
        found = first.select(*columns).unionByName(found)
    return found


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def dealer_append(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Append dealer records to the stored dealer table as their files land, exactly once.

    Rows with an unusable score go to the quarantine; repeated rows are kept (no key).
    """
    table, quarantine, checkpoint = _paths(out_dir, "dealers", "quarantine", "_checkpoint")
    stream = read_landing(spark, landing_dir, DEALER_RECORDS, max_files)

    def append(batch: DataFrame, batch_id: int) -> None:
        converted = stored_form(batch).persist()
        write_batch(converted.where(F.col("score").isNull()), quarantine, batch_id)
        write_batch(converted.where(F.col("score").isNotNull()).select(*STORED_DEALERS.fieldNames()), table, batch_id)
        converted.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(append), checkpoint)
    return read_batches(spark, table, STORED_DEALERS)


def windowed_counts(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    lateness: str = "2 hours",
    window: str = "1 hour",
    max_files: int | None = None,
) -> DataFrame:
    """Sightings per event-time hour, each hour emitted once when the watermark passes it.

    Records later than ``lateness`` behind the greatest event time seen are dropped, and
    copies within the lateness bound count once, so state stays bounded by the lateness.
    """
    use_rocksdb_state(spark)
    table, checkpoint = _paths(out_dir, "hourly_counts", "_checkpoint")
    stream = read_landing(spark, landing_dir, LISTING_SIGHTINGS, max_files)
    timed = stream.select("sighting_id", event_time("fetched_at").alias("event_time")).withWatermark(
        "event_time", lateness
    )
    counts = (
        timed.dropDuplicatesWithinWatermark(["sighting_id"])
        .groupBy(F.window("event_time", window).alias("w"))
        .agg(F.count("*").alias("sightings"))
    )
    out = counts.select(
        as_ntz(F.col("w.start")).alias("hour_start"), as_ntz(F.col("w.end")).alias("hour_end"), "sightings"
    )
    run_until_caught_up(out.writeStream.format("parquet").outputMode("append").option("path", table), checkpoint)
    return spark.read.parquet(table)


DEALS = StructType(
    [
        StructField("car_link", StringType()),
        StructField("sighting_id", LongType()),
        StructField("price", LongType()),
        StructField("market_median", DoubleType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)


def market_medians(raw_table: DataFrame) -> DataFrame:
    """Exact median price of the stored listings of each ``brand`` and ``year``."""
    priced = raw_table.select(car_brand("car_name").alias("brand"), car_year("car_name").alias("year"), "price")
    priced = priced.where("brand != '' and year is not null and price is not null")
    return priced.groupBy("brand", "year").agg(F.percentile("price", F.lit(0.5)).alias("market_median"))


def first_deals(deals: DataFrame) -> DataFrame:
    """Each listing's first deal by landing time, then ``sighting_id``."""
    order = [("landed_at", "asc"), ("sighting_id", "asc")]
    return pick_first(deals.select(*DEALS.fieldNames()), ["car_link"], order)


def deal_alerts(
    spark: SparkSession,
    landing_dir: str,
    raw_table: DataFrame,
    out_dir: str,
    great: float = 0.90,
    max_files: int | None = None,
) -> DataFrame:
    """One alert per listing whose price is at most ``great`` times its stored market median.

    An alert names the listing's first deal by landing time, then ``sighting_id``. Alerts are kept in a
    table by car_link that each micro-batch merges its deals into. A file that comes late can therefore
    still move a listing's alert to an earlier record, but never raise a second one, and the result does
    not depend on how the stream is cut into batches. Of a micro-batch, only each listing's first deal is kept
    in memory and merged. The medians are written once and read by every batch.
    """
    table_root, medians_root, checkpoint = _paths(out_dir, "deal_alerts", "market_medians", "_checkpoint")
    table = KeyedTable(spark, table_root, DEALS, "car_link")
    if table.latest() is None:
        write_new_version(market_medians(raw_table), medians_root)
        table.create(spark.createDataFrame([], DEALS))
    medians = spark.read.parquet(latest_version(spark, medians_root))
    landed = priced_sightings(read_landing(spark, landing_dir, LISTING_SIGHTINGS, max_files))
    landed = landed.select("car_link", "sighting_id", "price", "landed_at", car_brand().alias("brand"), car_year().alias("year"))
    deals = landed.join(medians, ["brand", "year"]).where(F.col("price") <= great * F.col("market_median"))

    def keep_first(known: DataFrame, new: DataFrame) -> DataFrame:
        return first_deals(known.unionByName(new))

    def merge(batch: DataFrame, batch_id: int) -> None:
        firsts = first_deals(batch).persist()
        table.merge(firsts, keep_first, batch_id + 1)
        firsts.unpersist()

    run_until_caught_up(deals.writeStream.foreachBatch(merge), checkpoint)
    return table.read()

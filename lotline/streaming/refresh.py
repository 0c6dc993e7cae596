"""Incremental refresh: merge landed listing records into the raw table as they arrive, and
rebuild the day's clean table after every merge.

The raw table is stored in buckets by car_link. A micro-batch rewrites the buckets that it has
listings for and makes the table version named by its batch id, so a replayed batch finds its version
there, and a restart continues from the last one. The clean table is rebuilt only when the merge
changed a listing of its day.
The table carries, per listing, the fetch time and id of the record its values came from, so a
record that lands late replaces the values only if it is newer than what is stored, and the
first-seen time of a listing the stream inserted can still move earlier. Listings of the
initial table keep their first-seen time. A redelivered copy therefore changes nothing, and the stream
needs no memory of all records: only invalid ones are compared with those set aside before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from lotline.operators.sightings import is_valid, validation_errors, with_prices
from lotline.plans.cleaning import clean_frame, day_filter, on_day
from lotline.schemas import LISTING_SIGHTINGS, RAW_CAR_DATA, RAW_COLUMNS
from lotline.sources.keyed import BUCKETS, KeyedTable
from lotline.sources.storage import overwrite_table, path_exists
from lotline.streaming.common import read_batches, read_landing, run_until_caught_up, write_batch

VALUES = ["car_name", "dealer", "price", "mileage"]
#: The raw table with, per listing, the record its values came from, and whether it was there at first.
STATE = StructType(
    [
        *RAW_CAR_DATA.fields,
        StructField("src_fetched_at", TimestampNTZType()),
        StructField("src_sighting_id", LongType()),
        StructField("initial", BooleanType()),
    ]
)


def newest_records(records: DataFrame) -> DataFrame:
    """Per listing, the values of its newest valid record and the least fetch time. Copies change nothing."""
    newest = F.max(F.struct("fetched_at", "sighting_id", *VALUES)).alias("n")
    return with_prices(records.where(is_valid())).groupBy("car_link").agg(newest, F.min("fetched_at").alias("first_fetch"))


def merge_batch(table: DataFrame, records: DataFrame) -> DataFrame:
    """One merge step: the stored state table updated with a batch of valid records."""
    return merge_newest(table, newest_records(records))


def merge_newest(table: DataFrame, src: DataFrame) -> DataFrame:
    """The stored state table updated with what ``newest_records`` found in a batch."""
    t = table.alias("t")
    s = src.alias("s")
    j = t.join(s, F.col("t.car_link") == F.col("s.car_link"), "full_outer")
    in_t = F.col("t.car_link").isNotNull()
    in_s = F.col("s.car_link").isNotNull()
    stored_key = F.struct(F.col("t.src_fetched_at"), F.col("t.src_sighting_id"))
    new_key = F.struct(F.col("s.n.fetched_at"), F.col("s.n.sighting_id"))
    take_new = in_s & (~in_t | F.col("t.src_fetched_at").isNull() | (new_key > stored_key))
    out = [F.coalesce(F.col("t.car_link"), F.col("s.car_link")).alias("car_link")]
    out += [F.when(take_new, F.col(f"s.n.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in VALUES]
    ds = (
        F.when(in_t & F.col("t.initial"), F.col("t.ds"))
        .when(in_t & in_s, F.least(F.col("t.ds"), F.col("s.first_fetch")))
        .when(in_t, F.col("t.ds"))
        .otherwise(F.col("s.first_fetch"))
    )
    out.append(ds.alias("ds"))
    out.append(F.when(take_new, F.col("s.n.fetched_at")).otherwise(F.col("t.src_fetched_at")).alias("src_fetched_at"))
    out.append(F.when(take_new, F.col("s.n.sighting_id")).otherwise(F.col("t.src_sighting_id")).alias("src_sighting_id"))
    out.append(F.coalesce(F.col("t.initial"), F.lit(False)).alias("initial"))
    return j.select(*out)


def initial_state(raw: DataFrame) -> DataFrame:
    return raw.select(
        *RAW_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("src_fetched_at"),
        F.lit(None).cast("bigint").alias("src_sighting_id"),
        F.lit(True).alias("initial"),
    )


def incremental_refresh(
    spark: SparkSession,
    landing_dir: str,
    initial_raw: DataFrame,
    out_dir: str,
    run_date,
    max_files: int | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merge the landing records into the raw table batch by batch; refresh the clean table.

    Returns the raw table (its six columns) after the stream has caught up.
    """
    out = out_dir.rstrip("/")
    clean, quarantine, checkpoint = f"{out}/clean", f"{out}/quarantine", f"{out}/_checkpoint"
    table = KeyedTable(spark, f"{out}/raw", STATE, "car_link", buckets)

    def refresh_clean(raw: DataFrame) -> None:
        cleaned = clean_frame(day_filter(raw.select(*RAW_COLUMNS), run_date))
        if not cleaned.isEmpty():
            overwrite_table(cleaned, clean)

    if table.latest() is None:
        table.create(initial_state(initial_raw))
        refresh_clean(initial_raw)
    stream = read_landing(spark, landing_dir, LISTING_SIGHTINGS, max_files)

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        labelled = batch.withColumn("errors", validation_errors()).where(F.size("errors") > 0)
        before = quarantined(spark, out, batch_id).select(F.col("sighting_id").alias("known"))
        copy = F.col("sighting_id").eqNullSafe(F.col("known"))
        write_batch(labelled.dropDuplicates(["sighting_id"]).join(before, copy, "left_anti"), quarantine, batch_id)

    def merge(batch: DataFrame, batch_id: int) -> None:
        set_aside(batch, batch_id)
        newest = newest_records(batch).persist()
        version = table.merge(newest, merge_newest, batch_id + 1)
        newest.unpersist()
        if not table.changes(version - 1, version, RAW_COLUMNS, on_day("ds", run_date)).isEmpty():
            refresh_clean(table.read(version))

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)
    return table.read().select(*RAW_COLUMNS)


def quarantined(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Records the refresh set aside, with their validation errors; of the batches ``before`` an id if given."""
    schema = StructType([*LISTING_SIGHTINGS, StructField("errors", ArrayType(StringType()))])
    root = f"{out_dir.rstrip('/')}/quarantine"
    if before is None:
        return read_batches(spark, root, schema)
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    batches = spark.read.schema(StructType([*schema, StructField("batch", LongType())])).parquet(root)
    return batches.where(F.col("batch") < before).drop("batch")

"""Shared pieces of the streaming jobs: landing reader, runner, batch-id writes, event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lotline.functions.columns import ntz_micros
from lotline.sources.storage import path_exists

#: Parquet settings for wide records that are written once and read once. Most of their values differ, so
#: building dictionaries takes longer than it saves; zstd makes up for the size.
RECORD_FILES = {"parquet.enable.dictionary": "false", "spark.sql.parquet.compression.codec": "zstd"}
STATE_STORE = "spark.sql.streaming.stateStore"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the checkpoint), so
    de-duplication and per-key state can outgrow executor memory. Applies to new queries.

    The store doesn't count its rows: that would take a look-up before every write and removal. A
    micro-batch saves its changes only; snapshots follow in the background."""
    spark.conf.set(f"{STATE_STORE}.providerClass", ROCKSDB)
    spark.conf.set(f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows", "false")
    spark.conf.set(f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled", "true")


def read_landing(
    spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files landing under ``landing_dir`` (searched recursively)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has landed so far, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:09d}"


def write_batch(df: DataFrame, root: str, batch_id: int, *partition_by: str) -> None:
    """Write one micro-batch's rows to its own folder; a replay overwrites the same folder."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows written by ``write_batch`` under ``root`` (empty when nothing was written)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)


def event_time(c) -> Column:
    """A timestamp_ntz as a TIMESTAMP with the same epoch value, for watermarks and windows
    (which require TIMESTAMP); no time zone is applied."""
    return F.timestamp_micros(ntz_micros(c))


def as_ntz(c) -> Column:
    """Back from ``event_time`` to timestamp_ntz with the same wall-clock value."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch)

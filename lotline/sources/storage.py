"""Where jobs write, and how they write safely.

* ``work_dir`` resolves the shared folder the cluster names in ``spark.checkpoint.dir``; jobs
  put their tables, stream checkpoints and quarantines under it. Only a local-mode session
  without that setting gets a fresh private folder.
* ``write_new_version`` never overwrites the data a plan is reading: each write goes to a new
  numbered version folder, and a version counts only once Spark's ``_SUCCESS`` marker exists,
  so a failed or retried job leaves the previous version in force.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6})$")


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Let ``settings`` hold for what the session runs meanwhile."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def work_dir(spark: SparkSession, name: str | None = None) -> str:
    """Shared work folder from ``spark.checkpoint.dir``; ``name`` makes a sub-folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lotline-"))
        base = spark.sparkContext.getCheckpointDir()
    base = base.rstrip("/")
    return f"{base}/{name}" if name else base


def unique_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used folder under the work folder, one per run."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there afterwards."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder and read it back.

    Unlike after a checkpoint, the planner then knows the table's size, and broadcasts it in a join
    only if it is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = unique_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in the folder ``path``; none if it doesn't exist."""
    fs, jpath = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []


def _versions(spark: SparkSession, root: str) -> list[int]:
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version under ``root``, or None."""
    versions = _versions(spark, root)
    return f"{root.rstrip('/')}/v{versions[-1]:06d}" if versions else None


def write_new_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its path."""
    spark = df.sparkSession
    versions = _versions(spark, root)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{root.rstrip('/')}/v{nxt:06d}"
    while path_exists(spark, path):
        nxt += 1
        path = f"{root.rstrip('/')}/v{nxt:06d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Add rows to the table at ``path`` with no key check."""
    df.write.mode("append").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )

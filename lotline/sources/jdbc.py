"""Relational tables over JDBC: parallel partitioned reads, bulk writes, and a set-based upsert.

Reads split the table into ``num_partitions`` ranges of a numeric, date or timestamp column, so
every executor pulls its own slice over its own connection; the range bounds come from one
``min``/``max`` query the database answers itself. A table whose key is text is split with
explicit WHERE predicates instead (for example a hash bucket of the key per partition).

Writes go straight from the executors in batches. The upsert never sends a row per statement:
the new records are bulk-written to a staging table, then one ``MERGE`` statement applies them to
the target inside the database. Only that statement text passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def connection_options(url: str, user: str | None = None, password: str | None = None, driver: str | None = None) -> dict[str, str]:
    """The options every JDBC read or write needs."""
    opts = {"url": url}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    return opts


def column_bounds(spark: SparkSession, options: dict[str, str], table: str, column: str) -> tuple:
    """(min, max) of ``column``, computed by the database in one query."""
    row = (
        spark.read.format("jdbc")
        .options(**options)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .load()
        .first()
    )
    return row["lo"], row["hi"]


def read_jdbc(
    spark: SparkSession,
    options: dict[str, str],
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 64,
    predicates: list[str] | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """Read ``table`` in parallel.

    With ``partition_column`` the table is read as ``num_partitions`` ranges between the
    column's minimum and maximum; rows outside or NULL still land in the first or last range.
    With ``predicates`` each WHERE clause becomes one partition; together they must cover every
    row exactly once. With neither, the table is read by one task.
    """
    if predicates:
        props = {k: v for k, v in options.items() if k != "url"}
        props["fetchsize"] = str(fetchsize)
        return spark.read.jdbc(options["url"], table, predicates=predicates, properties=props)
    reader = spark.read.format("jdbc").options(**options).option("dbtable", table).option("fetchsize", fetchsize)
    if partition_column is not None:
        lo, hi = column_bounds(spark, options, table, partition_column)
        if lo is not None and hi is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lo))
                .option("upperBound", str(hi))
                .option("numPartitions", num_partitions)
            )
    return reader.load()


def hash_bucket_predicates(bucket_expression: str, buckets: int) -> list[str]:
    """One WHERE clause per bucket of a non-negative integer expression the database computes,
    e.g. ``ABS(CHECKSUM(car_link))`` on SQL Server; together they cover every non-NULL value
    of the expression, and one more clause takes the NULLs."""
    clauses = [f"({bucket_expression}) % {buckets} = {i}" for i in range(buckets)]
    return [*clauses, f"({bucket_expression}) IS NULL"]


def write_jdbc(
    df: DataFrame,
    options: dict[str, str],
    table: str,
    mode: str = "append",
    batchsize: int = 10_000,
    num_partitions: int | None = None,
    truncate: bool = True,
) -> None:
    """Bulk-write ``df``; ``mode`` is ``append`` or ``overwrite``.

    ``num_partitions`` caps the number of concurrent connections (Spark coalesces to it), so a
    wide cluster does not overrun the database. Overwrite truncates instead of dropping the
    table, so its column types, keys and grants stay.
    """
    writer = (
        df.write.format("jdbc")
        .options(**options)
        .option("dbtable", table)
        .option("batchsize", batchsize)
        .option("truncate", str(truncate).lower())
        .mode(mode)
    )
    if num_partitions is not None:
        writer = writer.option("numPartitions", num_partitions)
    writer.save()


def merge_statement(target: str, staging: str, key: str, update_columns: list[str], insert_columns: list[str]) -> str:
    """A set-based MERGE: matched keys take the staged update columns; new keys are inserted."""
    sets = ", ".join(f"t.{c} = s.{c}" for c in update_columns)
    cols = ", ".join(insert_columns)
    vals = ", ".join(f"s.{c}" for c in insert_columns)
    return (
        f"MERGE INTO {target} AS t USING {staging} AS s ON t.{key} = s.{key} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals});"
    )


def execute_statement(spark: SparkSession, options: dict[str, str], statement: str) -> int:
    """Run one statement on the database from the driver; returns the update count."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k in ("user", "password"):
        if k in options:
            props.setProperty(k, options[k])
    if "driver" in options:
        jvm.java.lang.Class.forName(options["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(options["url"], props)
    try:
        stmt = conn.createStatement()
        try:
            return stmt.executeUpdate(statement)
        finally:
            stmt.close()
    finally:
        conn.close()


def upsert_jdbc(
    df: DataFrame,
    options: dict[str, str],
    target: str,
    key: str,
    update_columns: list[str],
    staging: str | None = None,
) -> None:
    """Apply ``df`` to ``target`` by ``key``: update ``update_columns`` on matched keys, insert
    the rest. Retrying is safe: the staging table is overwritten and MERGE is idempotent for a
    batch with one row per key (deduplicate first)."""
    staging = staging or f"{target}_staging"
    write_jdbc(df, options, staging, mode="overwrite")
    execute_statement(spark=df.sparkSession, options=options, statement=merge_statement(target, staging, key, update_columns, df.columns))


def raw_listings_round_trip(
    spark: SparkSession, raw: DataFrame, options: dict[str, str], table: str, predicates: list[str]
) -> DataFrame:
    """Export the raw listing table to ``table`` and read it back in parallel slices."""
    write_jdbc(raw, options, table, mode="overwrite")
    return read_jdbc(spark, options, table, predicates=predicates)

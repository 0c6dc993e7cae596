"""Read the stored tables with their declared schemas.

A tables directory holds one Parquet dataset per table, named ``<table>.parquet``. Reading with
the declared schema means a file with a drifted schema fails loudly instead of silently changing
column types, and Spark never has to sample files to infer one.
"""

from pyspark.sql import DataFrame, SparkSession

from lotline.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``tables_dir``; known tables get their declared schema."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))

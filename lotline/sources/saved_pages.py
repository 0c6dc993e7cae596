"""Web pages saved as files, one page a file, with the URL and the fetch id in the path.

Below the collection's folder a page lies at ``url=<URL>/<page id>.html``. The URL is percent-encoded, so
that each of its characters is safe in a file name, and cut into several folders where it is long, since
file systems allow some 250 characters a name.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of the encoded URL in one folder name.
PIECE = 200
OPEN_COST = "spark.sql.files.openCostInBytes"


@contextmanager
def many_files_a_task(spark: SparkSession, open_cost: str = "64k") -> Iterator[None]:
    """Let tasks that are planned meanwhile read some two thousand small files each.

    Spark counts each file as 4 MB more than it has, so it would start a task for every 32 pages.
    """
    before = spark.conf.get(OPEN_COST)
    spark.conf.set(OPEN_COST, open_cost)
    try:
        yield
    finally:
        spark.conf.set(OPEN_COST, before)


def saved_page_path(page_id: str, url: str) -> Column:
    """Where a page is saved, relative to the collection's folder."""
    encoded = F.replace(F.url_encode(url), F.lit("+"), F.lit("%20"))
    # Later pieces begin with a letter: names that begin with a dot or underscore would be hidden.
    pieces = F.regexp_replace(encoded, f"(.{{{PIECE}}})(?=.)", "$1/p")
    return F.concat(F.lit("url="), pieces, F.lit("/"), F.col(page_id).cast("string"), F.lit(".html"))


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id``, ``url`` and ``html`` of every page saved below ``folder``.

    A file is one row, whatever line breaks it has. The paths alone are read unless ``html`` is asked
    for. Files with other names are left out, and so are empty ones, which Spark doesn't list.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    found = r"/url=(.*)/([0-9]+)\.html$"
    encoded = F.replace(F.regexp_extract("path", found, 1), F.lit("/p"), F.lit(""))
    return files.where(F.col("path").rlike(found)).select(
        F.regexp_extract("path", found, 2).cast("bigint").alias("page_id"),
        F.url_decode(encoded).alias("url"),
        F.col("content").cast("string").alias("html"),
    )

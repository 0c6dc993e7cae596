"""Site searches re-aimed at the stored records: filters, newest-first paging, dealer search.

A listing's searchable state is its latest record of any kind. Filters on the stored columns
(ZIP, dealer type) are applied before the per-listing aggregate so they reach the Parquet scan.
Early pages are top-k queries: Spark keeps only the best ``page * page_size`` rows per task and merges
those, instead of sorting the whole table. Pages far back are found by the sizes of sorted ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.operators.selection import pick_latest
from lotline.plans.common import sightings
from lotline.sources.storage import checkpointed

#: Up to this rank a page is cut from one task's top rows.
TOP_ROWS = 100_000

SEARCH_COLUMNS = [
    "car_name",
    "price_text",
    "distance_mi",
    "shippable",
    "listed_at",
    "stock_type",
    "seller_type",
]


def search_states(s: DataFrame) -> DataFrame:
    return pick_latest(s, ["car_link"], ["fetched_at", "sighting_id"], SEARCH_COLUMNS)


def search_match(stock_type: str, seller_types: list[str], max_distance: float, include_shippable: bool) -> Column:
    near = F.coalesce(F.col("distance_mi") <= F.lit(max_distance), F.lit(False))
    if include_shippable:
        near = near | F.coalesce(F.col("shippable"), F.lit(False))
    return (F.col("stock_type") == stock_type) & F.col("seller_type").isin(list(seller_types)) & near


def listing_search(
    spark: SparkSession,
    tables_dir: str,
    zip_code: str = "98052",
    stock_type: str = "used",
    seller_types: tuple[str, ...] = ("dealership",),
    max_distance: float = 10,
    include_shippable: bool = True,
) -> DataFrame:
    """Listings of one stock type and seller types near a ZIP (or shippable), by current state."""
    s = sightings(spark, tables_dir).where(F.col("zip") == zip_code)
    found = search_states(s).where(search_match(stock_type, list(seller_types), max_distance, include_shippable))
    return found.select("car_link", "car_name", "price_text", "distance_mi", "shippable", "listed_at")


def ranked_page(df: DataFrame, order: list[Column], page: int, page_size: int) -> DataFrame:
    """Rows ranked (page-1)*page_size+1 .. page*page_size by ``order``, with ``rank``.

    For an early page that is a top-k: at most page*page_size rows leave each task. A page further back
    than ``TOP_ROWS`` is looked up in the sorted table instead, so the rows before it are only counted.
    """
    if page * page_size > TOP_ROWS:
        return deep_page(df, order, page, page_size)
    top = df.orderBy(*order).limit(page * page_size)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") > (page - 1) * page_size)


def deep_page(df: DataFrame, order: list[Column], page: int, page_size: int) -> DataFrame:
    """The same as ``ranked_page``, from ranges of the sorted table.

    Rows are dealt into ranges of ``order``. The sizes of the ranges before it tell the rank at which each
    one begins, so only the ranges that the page lies in are numbered, each in a task of its own.
    ``order`` has to tell all rows apart.
    """
    before_page, last = (page - 1) * page_size, page * page_size
    ranges = checkpointed(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    starts = sizes.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    starts = starts.where((F.col("_before") < last) & (F.col("_before") + F.col("_rows") > before_page))
    found = ranges.join(F.broadcast(starts), "_range")
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = found.withColumn("rank", rank.cast("int")).drop("_range", "_rows", "_before")
    return ranked.where((F.col("rank") > before_page) & (F.col("rank") <= last))


def newest_first() -> list[Column]:
    """Newest listing time first, then link ascending (code point order)."""
    return [F.col("listed_at").desc(), F.col("car_link").asc()]


def newest_listings(spark: SparkSession, tables_dir: str, page: int = 1, page_size: int = 50) -> DataFrame:
    """All listings newest first (by listing time), one page."""
    states = pick_latest(sightings(spark, tables_dir), ["car_link"], ["fetched_at", "sighting_id"], ["listed_at"])
    return ranked_page(states, newest_first(), page, page_size).select("rank", "car_link", "listed_at")


def listing_search_page(spark: SparkSession, tables_dir: str, zip_code: str = "98052") -> DataFrame:
    """The collection job's search: used dealership cars near the ZIP or shippable, newest 50."""
    s = sightings(spark, tables_dir).where(F.col("zip") == zip_code)
    found = search_states(s).where(search_match("used", ["dealership"], 10, True))
    return ranked_page(found, newest_first(), 1, 50).select("rank", "car_link", "car_name", "price_text", "listed_at")

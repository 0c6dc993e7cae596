"""Compare a Spark result with the rows DuckDB returns for a reference statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["crawl_pages", "listing_sightings", "raw_car_data", "dealer_records"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return ("~null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int,)):
        return ("n", float(v))
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("n", float(f"{f:.9g}"))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_canon(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_canon(x) for x in v))
    return ("s", str(v))


def canonical_rows(rows) -> list[tuple]:
    return sorted(tuple(_canon(x) for x in r) for r in rows)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.columns
    assert sorted(got) == sorted(columns), f"columns differ: {got} vs {columns}"
    return con.sql(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets; else a short description of the difference."""
    columns = spark_df.columns
    expected = canonical_rows(duck_rows(con, sql, columns))
    actual = canonical_rows(spark_df.collect())
    if expected == actual:
        return None
    from collections import Counter

    e, a = Counter(expected), Counter(actual)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"expected {len(expected)} rows, got {len(actual)}; missing {missing}; extra {extra}"

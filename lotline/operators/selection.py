"""Pick one row per key by an ordering, as an aggregate rather than a window.

``row_number() over (partition by key order by ...) = 1`` shuffles every row of a key to one
task and sorts it there, so a key holding a third of the table becomes one huge task. The same
choice written as ``min(struct(order..., values...))`` per key is an ordinary aggregate: Spark
combines it map-side before the shuffle, so each task sends at most one row per key, however hot
the key is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from lotline.functions.columns import ntz_micros


def _ascending_key(df: DataFrame, name: str, descending: bool) -> Column:
    """A column whose ascending order is the wanted order of ``name``."""
    if not descending:
        return F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, NumericType):
        return -F.col(name)
    if isinstance(dtype, DateType):
        return -F.unix_date(F.col(name))
    if isinstance(dtype, TimestampNTZType):
        return -ntz_micros(F.col(name))
    if isinstance(dtype, TimestampType):
        return -F.unix_micros(F.col(name))
    raise TypeError(f"cannot order {name} ({dtype}) descending inside an aggregate")


def pick_first(
    df: DataFrame,
    keys: list[str],
    order: list[tuple[str, str]],
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` ([(column, 'asc'|'desc'), ...]).

    ``order`` must make rows unique within a key (exact copies may tie; they are equal anyway).
    Returns ``keys`` + ``columns`` (default: all other columns). NULL ordering values sort first
    in ascending order.
    """
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    sort_fields = [
        _ascending_key(df, name, direction == "desc").alias(f"_o{i}")
        for i, (name, direction) in enumerate(order)
    ]
    value_fields = [F.col(c).alias(c) for c in columns]
    best = F.min(F.struct(*sort_fields, F.struct(*value_fields).alias("v"))).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.v.{c}").alias(c) for c in columns])


def pick_latest(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values (compared in turn)."""
    return pick_first(df, keys, [(c, "desc") for c in order], columns)

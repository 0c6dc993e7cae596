"""Landed listing records: copies, validation, typed numbers and the current state per listing.

A landed record (a *sighting*) is valid when it has a title and a seller and both its price and
mileage texts hold a digit; price and mileage are the digits of those texts. Records are
redelivered as exact copies under the same ``sighting_id``; aggregates that are unaffected by
copies (latest, least, distinct counts) skip the de-duplication shuffle entirely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import digits_to_long, has_ascii_digit
from lotline.operators.selection import pick_latest

# Validation reasons, in the order they are reported.
REASONS = ["car_name", "dealer", "price", "mileage"]


def distinct_sightings(sightings: DataFrame) -> DataFrame:
    """Drop redelivered copies: one row per sighting_id (copies are identical rows)."""
    return sightings.dropDuplicates(["sighting_id"])


def with_prices(sightings: DataFrame) -> DataFrame:
    """Add ``price`` and ``mileage`` as the digits of their texts (NULL without digits)."""
    return sightings.withColumns(
        {"price": digits_to_long("price_text"), "mileage": digits_to_long("mileage_text")}
    )


def is_valid() -> Column:
    """A usable record: title and seller present, price and mileage texts with a digit."""
    return (
        F.col("car_name").isNotNull()
        & F.col("dealer").isNotNull()
        & has_ascii_digit("price_text")
        & has_ascii_digit("mileage_text")
    )


def validation_errors() -> Column:
    """Names of the failed checks, in REASONS order; empty for an accepted record."""
    return F.array_compact(
        F.array(
            F.when(F.col("car_name").isNull(), F.lit("car_name")),
            F.when(F.col("dealer").isNull(), F.lit("dealer")),
            F.when(~has_ascii_digit("price_text"), F.lit("price")),
            F.when(~has_ascii_digit("mileage_text"), F.lit("mileage")),
        )
    )


def valid_sightings(sightings: DataFrame) -> DataFrame:
    """Valid records only, with typed price and mileage."""
    return with_prices(sightings.where(is_valid()))


def priced_sightings(sightings: DataFrame) -> DataFrame:
    """Valid records whose price and mileage also fit their types."""
    # A text that gives a number has a digit.
    named = sightings.where(F.col("car_name").isNotNull() & F.col("dealer").isNotNull())
    return with_prices(named).where(F.col("price").isNotNull() & F.col("mileage").isNotNull())


STATE_COLUMNS = [
    "sighting_id",
    "car_name",
    "dealer",
    "price",
    "mileage",
    "fetched_at",
    "stock_type",
    "seller_type",
    "listed_at",
]


def current_states(sightings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each listing's state: its valid record with the greatest fetched_at, then sighting_id.

    Copies need no de-duplication here: they tie on the ordering and carry equal values.
    """
    valid = valid_sightings(sightings)
    cols = columns or STATE_COLUMNS
    cols = [c for c in cols if c != "car_link"]
    return pick_latest(valid, ["car_link"], ["fetched_at", "sighting_id"], cols)

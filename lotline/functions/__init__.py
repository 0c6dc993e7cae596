"""Column expressions used across the jobs.

Everything here is a native Spark expression, so it stays inside whole-stage code generation;
nothing calls back into Python per row.
"""

from lotline.functions.columns import (
    absolute_url,
    amenities_json,
    car_brand,
    car_year,
    digits_to_long,
    has_ascii_digit,
    micros_between,
    norm_name,
    score_to_double,
    seconds_between,
    start_of_day,
    title_piece,
    week_start,
)

__all__ = [
    "absolute_url",
    "amenities_json",
    "car_brand",
    "car_year",
    "digits_to_long",
    "has_ascii_digit",
    "micros_between",
    "norm_name",
    "score_to_double",
    "seconds_between",
    "title_piece",
    "week_start",
]

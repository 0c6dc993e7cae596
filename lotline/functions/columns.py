"""Scalar Column -> Column functions.

Titles are read as ``<year> <brand> <model> <trim>`` by splitting on single U+0020 spaces, the
way the site renders them; a no-break space is not a separator. Numbers shown as text
(``$23,995``, ``45,120 mi.``) keep only their ASCII digits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space and no-break space: the characters a display name may be padded with.
_SPACES = "[ \u00a0]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_piece(c, index: int) -> Column:
    """The ``index``-th piece (0-based) of a title split on single spaces; NULL when absent."""
    return F.get(F.split(_col(c), " "), index)


def car_brand(c="car_name") -> Column:
    """Second piece of the title: '' after a double space, NULL when there is no second piece."""
    return title_piece(c, 1)


def car_year(c="car_name") -> Column:
    """First piece of the title as int when it is an optionally signed ASCII integer in range."""
    piece = title_piece(c, 0)
    return F.when(piece.rlike("^[+-]?[0-9]+$"), piece.try_cast("int"))


def has_ascii_digit(c) -> Column:
    """True when the text holds at least one ASCII digit; false for NULL."""
    return F.coalesce(_col(c).rlike("[0-9]"), F.lit(False))


def digits_to_long(c) -> Column:
    """All ASCII digits of the text read as bigint: '$1,299.00' gives 129900.

    NULL when there is no digit or the number does not fit in a bigint.
    """
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return digits.try_cast("bigint")


def norm_name(c) -> Column:
    """Display-name key: outer spaces and no-break spaces removed, inner runs made one space,
    lower-cased. Case and spacing stop mattering; accents and punctuation still do."""
    trimmed = F.regexp_replace(_col(c), f"^{_SPACES}+|{_SPACES}+$", "")
    return F.lower(F.regexp_replace(trimmed, f"{_SPACES}+", " "))


def absolute_url(base: str, href) -> Column:
    """Base + href without any normalising, so a rooted href after a '/' base gives '//'."""
    return F.concat(F.lit(base), _col(href))


def score_to_double(c="score_text") -> Column:
    """Rating text without outer spaces read as a decimal number; 'N/A', '4,6' and NULL give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))


def amenities_json(c="amenities") -> Column:
    """Amenity list as JSON array text, order and repeats kept, '[]' when empty."""
    return F.to_json(_col(c))


def start_of_day(c) -> Column:
    """Floor a timestamp_ntz to midnight of its day, with no time-zone shift."""
    return F.to_date(_col(c)).cast("timestamp_ntz")


def week_start(c) -> Column:
    """The Monday on or before the date of the timestamp."""
    return F.trunc(F.to_date(_col(c)), "week")


def micros_between(start, end) -> Column:
    """end - start in microseconds, for timestamp_ntz values (no zone involved)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def seconds_between(start, end) -> Column:
    """end - start in seconds as double."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def ntz_micros(c) -> Column:
    """Microseconds since the epoch of a timestamp_ntz, used to order by it descending."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _col(c))

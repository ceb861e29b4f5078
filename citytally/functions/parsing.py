"""Strict parsers for numbers, dates and codes that arrive as strings.

Spark's casts are lenient: they trim whitespace, accept exponents and complete partial dates.
Each parser here validates the exact format first and returns null for anything else.
"""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from citytally.functions import ColumnOrName, as_column

_YEAR = "(?!0000)[0-9]{4}"
_TIMESTAMP_PATTERN = (
    _YEAR + "-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this rejects a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def is_digits(text: ColumnOrName) -> Column:
    """Check whether the text is one or more Unicode decimal digits; null returns false."""
    return F.coalesce(is_full_match(text, r"\p{Nd}+"), F.lit(False))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    """Replace non-matching text with null. Casting null is much faster than a failed cast."""
    return F.when(is_full_match(text, pattern), as_column(text))


def whole_number(text: ColumnOrName, max_digits: int = 9) -> Column:
    """Parse an integer of 1 to `max_digits` ASCII digits."""
    return _null_unless_matches(text, f"[0-9]{{1,{max_digits}}}").try_cast("int")


def money(text: ColumnOrName) -> Column:
    """Parse a decimal with an optional minus sign, 1-16 digits and up to two decimal places."""
    return _null_unless_matches(text, r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?").try_cast(
        "decimal(18,2)"
    )


def hyphenated_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date formatted as `2019-01-05` or `2019-1-5`."""
    return F.try_to_date(_null_unless_matches(text, _YEAR + "-[0-9]{1,2}-[0-9]{1,2}"))


def slashed_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date formatted as `2019/01/05`."""
    date_str = _null_unless_matches(text, _YEAR + "/[0-9]{2}/[0-9]{2}")
    return F.try_to_date(F.replace(date_str, F.lit("/"), F.lit("-")))


def clock_time(text: ColumnOrName) -> Column:
    """Parse the start of a string like `2018-05-01 06:27:28+00` as a `timestamp_ntz`.

    Anything after the seconds is ignored, so a UTC offset never shifts the hour.
    """
    timestamp_str = F.substring(text, 1, _TIMESTAMP_LENGTH)
    return _null_unless_matches(timestamp_str, _TIMESTAMP_PATTERN).try_cast(
        "timestamp_ntz"
    )


def normalize_timestamp_format(text: ColumnOrName, time_format: str) -> Column:
    """A time written like `M/d/yyyy H:mm` as the text that `clock_time` reads; others unchanged."""
    # Parse as UTC to avoid daylight saving gaps in the session time zone.
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit(" +0000")), F.lit(f"{time_format} Z")
    )
    ntz_timestamp = F.timestamp_add(
        "MICROSECOND", F.unix_micros(utc_timestamp), F.expr(_EPOCH)
    )
    return F.coalesce(ntz_timestamp.cast("string"), text)


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds between two wall-clock timestamps, regardless of session time zone."""
    return (end - start).cast("long")


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a wall-clock timestamp to whole seconds since 1970-01-01."""
    return seconds_between(F.expr(_EPOCH), as_column(timestamp))


def literal_map(mapping: Mapping) -> Column:
    """Build a literal map column from a small static mapping."""
    return F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))


def recode(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a value in a small static mapping, returning null for missing keys."""
    return F.try_element_at(literal_map(mapping), value)

"""Validation and normalisation of street names and house numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citytally.functions import ColumnOrName
from citytally.functions.parsing import is_full_match
from citytally.functions.text import collapse_spaces


def is_street_name(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return F.regexp_like(text, F.lit(r"\P{IsWhite_Space}"))


def street_name(text: ColumnOrName) -> Column:
    """Uppercase a street name and collapse whitespace; null or blank input becomes an empty string.

    The result is non-nullable, so joins do not infer a null filter that evaluates it twice.
    """
    return F.coalesce(F.upper(collapse_spaces(text)), F.lit(""))


def is_house_number(text: ColumnOrName) -> Column:
    """Check whether the text consists of hyphen-separated groups of 1-18 digits, like `68-31`."""
    return is_full_match(text, "[0-9]{1,18}+(?:-[0-9]{1,18}+)*+")


def house_parts(text: ColumnOrName) -> Column:
    """Split a valid house number into integer parts: `10-05` becomes `[10, 5]`.

    Spark sorts arrays lexicographically, with prefixes first, which matches the order of
    addresses along a street.
    """
    return F.split(text, "-").try_cast("array<bigint>")


def is_odd(parts: ColumnOrName) -> Column:
    """Check whether the last part of a house number is odd."""
    return F.try_element_at(parts, F.lit(-1)) % 2 == 1


def street_side(parts: ColumnOrName) -> Column:
    """Return the street side: `L` (left) for odd house numbers and `R` (right) for even ones."""
    return F.when(is_odd(parts), "L").otherwise("R")

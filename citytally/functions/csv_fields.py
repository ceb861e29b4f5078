"""Validation and positional field extraction for raw CSV lines.

`from_csv` repairs broken quoting and pads short lines, so it cannot distinguish malformed lines
from valid ones. These expressions accept standard CSV only.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citytally.functions import ColumnOrName
from citytally.functions.parsing import is_full_match

_QUOTED_CONTENT = '[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_CONTENT = '[^",]*+'
_FIELD = f'(?>"{_QUOTED_CONTENT}"|{_UNQUOTED_CONTENT})'


def is_well_formed(line: ColumnOrName) -> Column:
    """Check whether every quote opens a field, closes one or is escaped by doubling inside one."""
    return is_full_match(line, f"(?:{_FIELD},)*+{_FIELD}")


def has_closed_quotes(line: ColumnOrName) -> Column:
    """Check whether every quoted field has a closing quote, treating other quotes as literals."""
    field_pattern = f'(?>"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
    return is_full_match(line, f"(?:{field_pattern},)*+{field_pattern}")


def has_field_count(line: ColumnOrName, num_fields: int) -> Column:
    """Check whether the line is well-formed CSV with exactly `num_fields` fields."""
    return is_full_match(line, f"(?:{_FIELD},){{{num_fields - 1}}}+{_FIELD}")


def field_count(record: ColumnOrName) -> Column:
    """Count the fields in a record, ignoring commas inside quotes."""
    return F.length(F.regexp_replace(record, '"[^"]*+"?|[^",]++', "")) + 1


def field_at(line: ColumnOrName, position: int) -> Column:
    """Extract and unquote the field at zero-based `position` in a well-formed line."""
    content = f'(?<="){_QUOTED_CONTENT}|{_UNQUOTED_CONTENT}'
    field = F.regexp_extract(line, rf'\A(?:{_FIELD},){{{position}}}+"?+({content})', 1)
    return F.replace(field, F.lit('""'), F.lit('"'))

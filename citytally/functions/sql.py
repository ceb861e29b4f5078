"""DuckDB SQL expressions shared across data domains."""

# Regex character classes for Unicode whitespace; free text also includes the ASCII separators.
UNICODE_SPACE = r"\t-\r\x{85}\p{Z}"
TEXT_SPACE = UNICODE_SPACE + r"\x{1C}-\x{1F}"


def collapse_spaces_sql(expr: str) -> str:
    """Build SQL that trims `expr` and collapses each whitespace run to a single space."""
    return f"trim(regexp_replace({expr}, '[{UNICODE_SPACE}]+', ' ', 'g'), ' ')"


def trim_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing whitespace from `expr`."""
    return f"regexp_replace({expr}, '^[{TEXT_SPACE}]+|[{TEXT_SPACE}]+$', '', 'g')"


def five_year_slope(prefix: str) -> str:
    """Build SQL for the least-squares slope over columns `PREFIX_2015` to `PREFIX_2019`."""
    return f"(2 * ({prefix}_2019 - {prefix}_2015) + {prefix}_2018 - {prefix}_2016) / 10"

"""Status updates per transit line. Line names are not normalized."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytally.functions.text import split_part_literal
from citytally.operators.ranking import latest_per_key
from citytally.operators.sequences import find_episodes

SEPARATOR = " : "
DELAY_KEYWORD = "Delays"
UPDATE_ORDER = ["scraped_at", "line_no"]
LINE_STATUS_SCHEMA = "line_name string, status string, scraped_at timestamp_ntz, line_no bigint, is_delayed boolean"


def _parse_line_names() -> Column:
    return F.split(split_part_literal("status_text", SEPARATOR, 1), ",")


def _is_delayed() -> Column:
    return F.col("status_text").contains(DELAY_KEYWORD)


def _with_status(updates: DataFrame) -> DataFrame:
    return updates.filter(F.col("status_text").contains(SEPARATOR)).withColumns(
        {
            "status": split_part_literal("status_text", SEPARATOR, 2),
            "is_delayed": _is_delayed(),
        }
    )


def count_delay_mentions(updates: DataFrame) -> DataFrame:
    """Count each line's `mentions` in delay updates, with `total_mentions` across all lines."""
    mention_counts = (
        updates.filter(_is_delayed())
        .select(F.explode(_parse_line_names()).alias("line_name"))
        .groupBy("line_name")
        .agg(F.count("*").alias("mentions"))
    )
    return mention_counts.withColumn(
        "total_mentions", mention_counts.agg(F.sum("mentions")).scalar()
    )


def explode_updates(updates: DataFrame) -> DataFrame:
    """Explode updates into one `update_text` per listed line; `place` is its 1-based position."""
    return (
        _with_status(updates)
        .select(
            "line_no",
            F.posexplode(_parse_line_names()).alias("place", "line_name"),
            "status",
        )
        .withColumn("place", F.col("place") + 1)
        .withColumn("update_text", F.concat_ws(SEPARATOR, "line_name", "status"))
    )


def extract_line_updates(updates: DataFrame) -> DataFrame:
    """Return one row per update and distinct line, dropping updates without a timestamp."""
    return _with_status(updates.filter(F.col("scraped_at").isNotNull())).select(
        F.explode(F.array_distinct(_parse_line_names())).alias("line_name"),
        "status",
        *UPDATE_ORDER,
        "is_delayed",
    )


def newest_per_line(per_line: DataFrame) -> DataFrame:
    """Return the latest row for each line from the output of `extract_line_updates`."""
    return latest_per_key(per_line, ["line_name"], UPDATE_ORDER)


def find_delay_periods(updates: DataFrame) -> DataFrame:
    """Find each line's periods of consecutive delay reports; `ended_at` is null if ongoing."""
    episodes = find_episodes(
        extract_line_updates(updates), ["line_name"], UPDATE_ORDER, F.col("is_delayed")
    )
    return episodes.select(
        "line_name",
        F.col("first.line_no").alias("first_line_no"),
        F.col("first.scraped_at").alias("started_at"),
        F.col("ended_by.scraped_at").alias("ended_at"),
        F.col("length").alias("updates"),
    )

"""Global running count over an event log, without moving the log to a single partition.

Any segment of the log is summarised by three values, all relative to its start: the `net` change
in the count, and the `highest` and `lowest` levels reached. Rows are aggregated into slices, and
slices into days, in parallel. Only the final step is sequential, and it processes one row per
calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytally.operators.slices import ROWS_PER_SLICE, SLICE_COLUMN, Slices

DAILY_SUMMARY_SCHEMA = "day date, net bigint, highest bigint, lowest bigint"


def _level_before(order_by: Sequence[str], partition_by: Sequence[str] = ()) -> Column:
    running_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("net").over(running_window) - F.col("net")


def _combine_segments(
    segments: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    offset, initial_level = F.col("_before"), F.lit(0)
    return (
        segments.withColumn("_before", _level_before(order_by, partition_by))
        .groupBy(*partition_by)
        .agg(
            F.sum("net").alias("net"),
            F.greatest(initial_level, F.max(offset + F.col("highest"))).alias(
                "highest"
            ),
            F.least(initial_level, F.min(offset + F.col("lowest"))).alias("lowest"),
        )
    )


def _changes_to_segments(changes: DataFrame) -> DataFrame:
    net = F.col("net")
    return changes.withColumns(
        {"day": F.to_date("time"), "highest": net, "lowest": net}
    )


def summarise_events(
    events: DataFrame, keys: Sequence[str] = (), *, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Summarise events per key and `day`. Each needs a `time`, a unique `sequence` and a `net`.

    Events with the same timestamp are applied one at a time, in `sequence` order.
    """
    order_by = ["time", "sequence"]
    sliced_df = _changes_to_segments(
        Slices(events, [*keys, *order_by], rows_per_slice).numbered()
    )
    return _combine_segments(
        _combine_segments(sliced_df, [*keys, "day", SLICE_COLUMN], order_by),
        [*keys, "day"],
        [SLICE_COLUMN],
    )


def interval_changes(
    intervals: DataFrame, start_column: str, stop_column: str
) -> DataFrame:
    """Return the `net` change in the number of active half-open intervals at each `time`."""
    endpoints = F.array(
        F.struct(F.col(start_column).alias("time"), F.lit(1).alias("net")),
        F.struct(F.col(stop_column).alias("time"), F.lit(-1).alias("net")),
    )
    return sum_changes_by_time(
        intervals.select(
            F.inline(F.when(F.col(stop_column) > F.col(start_column), endpoints))
        )
    )


def sum_changes_by_time(changes: DataFrame) -> DataFrame:
    """Sum simultaneous changes into one row per `time`."""
    return changes.groupBy("time").agg(F.sum("net").alias("net"))


def summarise_instants(changes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Summarise changes per key and `day`. Expects at most 86,400 per group, one per second."""
    return _combine_segments(_changes_to_segments(changes), [*keys, "day"], ["time"])


def roll_up_to_days(period_summaries: DataFrame, period_column: str) -> DataFrame:
    """Roll up summaries of consecutive periods into one summary per `day`."""
    return _combine_segments(period_summaries, ["day"], [period_column])


def compute_daily_levels(daily_summaries: DataFrame) -> DataFrame:
    """Compute daily `opening`, `peak` and `closing` counts, starting at 0 with no daily reset."""
    opening = F.col("opening")
    return daily_summaries.withColumn("opening", _level_before(["day"])).select(
        "day",
        opening,
        (opening + F.col("highest")).alias("peak"),
        (opening + F.col("net")).alias("closing"),
    )


def compute_peak_level(daily_summaries: DataFrame) -> DataFrame:
    """Return one row with the maximum running count as `peak`, which is 0 for an empty log."""
    return compute_daily_levels(daily_summaries).agg(
        F.coalesce(F.max("peak"), F.lit(0)).alias("peak")
    )

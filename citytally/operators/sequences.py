"""Lag and run detection (gaps and islands) over the ordered rows of each key.

In both operators, `keys` and `order_by` together must uniquely identify a row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytally.operators.slices import ROWS_PER_SLICE, SLICE_COLUMN, Slices
from citytally.sources.scratch import checkpoint


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    *,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's key, ordering and value columns.

    It is null for the first row of each key. This is equivalent to `lag` and takes one shuffle,
    but spreads a hot key across many tasks.
    """
    columns = [*keys, *order_by, *values]
    slices = Slices(df, columns, rows_per_slice)
    previous_in_slice = F.lag(F.struct(*columns)).over(
        Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    )
    boundary_row = slices.row_before()
    same_key = F.struct(*(boundary_row[key].alias(key) for key in keys)) == F.struct(
        *keys
    )
    previous = F.coalesce(previous_in_slice, F.when(same_key, boundary_row))
    return slices.numbered().withColumn("previous", previous).drop(SLICE_COLUMN)


def _run_length_encode(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Return the rows where `value` changes, each with the `length` of the run it starts."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_rows = F.count("*").over(full_window) - F.row_number().over(window) + 1
    changed = ~value.eqNullSafe(F.lag(value).over(window))
    return (
        df.withColumns({"_rows_left": remaining_rows, "_changed": changed})
        .filter("_changed")
        .withColumn(
            "length", F.col("_rows_left") - F.lead("_rows_left", default=0).over(window)
        )
    )


def _merge_segments(
    segments: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge consecutive segments, starting a new group after each non-null `ended_by`."""
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumn("_stretch", F.count("ended_by").over(preceding_window))
        .groupBy(*partition_by, "_stretch")
        .agg(
            F.min("first").alias("first"),
            F.sum("length").alias("length"),
            F.max("ended_by").alias("ended_by"),
        )
    )


def find_episodes(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: Column,
    *,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return one row per run of consecutive rows within a key that satisfy `condition`.

    `first` holds the ordering columns of the run's first row, `length` is its row count, and
    `ended_by` holds the ordering columns of the row after it, or null if the run is still open.
    Runs are detected per slice; only the two at each slice's boundaries are then merged per key.
    """
    sliced_df = Slices(df, [*keys, *order_by], rows_per_slice).numbered()
    flagged_df = sliced_df.select(
        *keys,
        SLICE_COLUMN,
        *order_by,
        F.coalesce(condition, F.lit(False)).alias("_active"),
    )
    is_active = F.col("_active")
    sort_key = F.struct(*order_by)
    runs = _run_length_encode(
        flagged_df, [*keys, SLICE_COLUMN], order_by, is_active
    ).withColumns(
        {
            "first": F.when(is_active, sort_key),
            "length": F.when(is_active, F.col("length")).otherwise(0),
            "ended_by": F.when(~is_active, sort_key),
        }
    )
    segments = checkpoint(_merge_segments(runs, [*keys, SLICE_COLUMN], order_by))
    at_boundary = (F.col("_stretch") == 0) | F.col("ended_by").isNull()
    interior_df = segments.filter(~at_boundary).drop(SLICE_COLUMN)
    merged_df = _merge_segments(
        segments.filter(at_boundary), keys, [SLICE_COLUMN, "_stretch"]
    )
    return (
        interior_df.unionByName(merged_df).filter(F.col("length") > 0).drop("_stretch")
    )

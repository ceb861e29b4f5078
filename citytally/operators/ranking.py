"""Ranking and top-N selection, globally and per key. Top-N prunes rows before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citytally.functions import ColumnOrName
from citytally.operators.joins import lookup_join
from citytally.operators.slices import ROWS_PER_SLICE, SLICE_COLUMN, Slices
from citytally.sources.scratch import materialize


def get_top_n(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, with a 1-based rank in `place`."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("place", rank)


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows per key sorted by `order_by`, with a 1-based rank in `place`.

    Spark applies the limit before the shuffle for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, which is 1000 by default.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add `place`, a 0-based row number per key. `order_by` must be unique within each key.

    Slices are numbered in parallel and offset by the row counts of the preceding slices, so no
    key has to fit in a single task.
    """
    sliced_df = Slices(
        materialize(df, "to-rank"), [*keys, *order_by], rows_per_slice
    ).numbered()
    slice_size = F.col("count")
    offset = (
        F.sum(slice_size).over(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
        - slice_size
    )
    offsets = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .count()
        .select(*keys, SLICE_COLUMN, offset.alias("_before"))
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    )
    ranked_df = lookup_join(
        sliced_df.withColumn("_within", rank_in_slice), offsets, [*keys, SLICE_COLUMN]
    )
    return ranked_df.select(
        *df.columns, (F.col("_before") + F.col("_within") - 1).alias("place")
    )


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    selected_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("_row")
    )
    return selected_df.select(*keys, "_row.*").select(*df.columns)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest `order_by` per key, using a streaming-safe aggregation."""
    return _pick_per_key(df, keys, order_by, F.min)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` per key, using a streaming-safe aggregation."""
    return _pick_per_key(df, keys, order_by, F.max)

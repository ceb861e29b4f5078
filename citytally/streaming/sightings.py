"""Stateful detection of first occurrences in a stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_first_occurrences(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, **conditions: Column
) -> DataFrame:
    """For each key in a batch, flag whether the batch has its first row matching each condition.

    A condition's column is true if so, false if an earlier batch had a match, and null if no row
    has matched yet. `aggregates` are computed over all batches. The stream must run in update mode.

    `dropDuplicates` could do the same, but it shuffles every row and sends all rows for a hot key
    to one task. An aggregation combines them before the shuffle. Batches are identified by
    `current_timestamp`, which is constant within a micro-batch and restored on replay.
    """
    batch_ts = F.current_timestamp()
    matched_at = {
        name: F.when(cond, F.col("_batch")) for name, cond in conditions.items()
    }
    ts_ranges = [
        F.array(F.min(ts), F.max(ts)).alias(name) for name, ts in matched_at.items()
    ]
    return (
        df.withColumn("_batch", batch_ts)
        .groupBy(*keys)
        .agg(*ts_ranges, *aggregates)
        .withColumns(
            {
                name: (F.get(name, 0) == batch_ts) & (F.get(name, 1) == batch_ts)
                for name in conditions
            }
        )
    )

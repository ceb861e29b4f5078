"""Joins that handle skewed keys."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table aggregated on `keys`, allowing Spark to split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A plain join would reuse the aggregate's partitioning and send all rows for a hot key to one
    task. Packing the join keys into a struct forces a separate shuffle of the lookup table.
    """
    join_key = F.struct(*keys)
    lookup = lookup.dropna(subset=list(keys)).withColumn("_key", join_key).drop(*keys)
    return df.withColumn("_key", join_key).join(lookup, "_key", how).drop("_key")


def sized_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, lookup_bytes: int, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table, choosing the strategy by measured size instead of Spark's estimate.

    The lookup is broadcast if it fits the session's broadcast threshold, and shuffled otherwise.
    """
    if lookup_bytes <= _get_broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(lookup), key, how)
    return lookup_join(df, lookup.hint("merge"), [key], how)


def _cuts(names: DataFrame, name_column: str) -> DataFrame:
    """Generate every (`_before`, `_after`) split of each name, skipping zero or one character."""
    split_index = F.col("_cut")
    return names.withColumn(
        "_cut", F.explode(F.sequence(F.lit(0), 2 * F.length(name_column)))
    ).select(
        *names.columns,
        F.left(name_column, F.shiftright(split_index, 1)).alias("_before"),
        F.substr(name_column, F.shiftright(split_index + 1, 1) + 1).alias("_after"),
    )


def suggest_one_edit_matches(
    misspelt_names: DataFrame,
    known_names: DataFrame,
    keys: Sequence[str],
    name_column: str,
) -> DataFrame:
    """Return the smallest known name within one edit of each misspelt name, as `suggestion`.

    Two distinct names are one insertion, deletion or substitution apart if and only if they can be
    split into the same prefix and suffix. Known names are deduplicated to one per split, so each
    split of a misspelt name matches at most one row and no pairwise comparison is needed. Names
    without a suggestion are omitted.
    """
    join_keys = [*keys, "_before", "_after"]
    suggestions = (
        _cuts(known_names.select(*keys, name_column), name_column)
        .groupBy(join_keys)
        .agg(F.min(name_column).alias("suggestion"))
    )
    # Splitting is quadratic in name length, so first drop names whose length rules out a match.
    length = F.length(name_column)
    known_lengths = known_names.agg(F.collect_set(length)).scalar()
    candidates = misspelt_names.select(*keys, name_column).filter(
        F.arrays_overlap(F.array(length - 1, length, length + 1), known_lengths)
    )
    return (
        _cuts(candidates, name_column)
        .join(suggestions.hint("merge"), join_keys)
        .groupBy(*keys, name_column)
        .agg(F.min("suggestion").alias("suggestion"))
    )

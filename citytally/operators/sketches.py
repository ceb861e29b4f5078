"""Approximate frequent items (heavy hitters) in fixed memory."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch that tracks k items has an error below 3.5 / k of the row count. Setting k to ten times
# the inverse of the support threshold keeps the error well under half that threshold.
_ITEMS_PER_SHARE = 10
_MERGE_GROUPS = 128


def find_frequent_items(
    df: DataFrame, item_column: str, inverse_support: int
) -> DataFrame:
    """Find items that make up at least `1 / inverse_support` of the non-null rows.

    Returns each item with an `estimate` of its count and the exact `total` of non-null rows. Every
    item that meets the threshold is reported, and none below half of it. Estimates overcount by at
    most half the threshold. Each task builds one fixed-size sketch, and sketches are merged in two
    stages, so neither memory nor shuffle size grows with the number of distinct items.
    """
    max_items_tracked = F.lit(_ITEMS_PER_SHARE * inverse_support)
    num_candidates = F.lit(ceil(_ITEMS_PER_SHARE * inverse_support / 4))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(item_column), max_items_tracked
    )
    sketches = (
        df.filter(F.col(item_column).isNotNull())
        .withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    # Group by a constant so that empty input, which has no sketch to merge, produces no row.
    overall_df = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_estimate", merged_sketch, num_candidates).alias(
            "items"
        ),
        F.sum("total").alias("total"),
    )
    return overall_df.select(
        F.inline("items").alias(item_column, "estimate"), "total"
    ).filter(F.col("estimate") * inverse_support >= F.col("total"))

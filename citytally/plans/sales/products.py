"""Per-product sales aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.functions.parsing import slashed_date
from citytally.operators.sequences import with_previous
from citytally.operators.trends import yearly_slope, yearly_sums
from citytally.operators.validation import with_column_computed_once
from citytally.plans.sales.purchases import clean_purchases

SUMMARY_FIELDS = ["customer_id", "product_id", "item_cost"]


def summarize_products(purchases: DataFrame) -> DataFrame:
    """Compute distinct customer count and exact revenue per product. Input need not be sorted.

    Spark counts distinct values by grouping on product and customer first, which distributes a
    best-selling product across all tasks and avoids skew.
    """
    return (
        clean_purchases(purchases)
        .groupBy("product_id")
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("cost").alias("total_revenue"),
        )
    )


def summarize_products_approx(purchases: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Compute exact revenue and approximate customer count, using bounded memory per product.

    Each product's HyperLogLog sketch grows from a few bytes to at most `2**lg_config_k` registers.
    The default gives a standard error of 0.8 percent.
    """
    # An unmerged sketch's estimate depends on insertion order. A self-union discards that state,
    # so the estimate depends only on the set of customers.
    approx_customers = F.hll_sketch_estimate(F.hll_union("customers", "customers"))
    return (
        clean_purchases(purchases)
        .groupBy("product_id")
        .agg(
            F.hll_sketch_agg("customer_id", lg_config_k).alias("customers"),
            F.sum("cost").alias("total_revenue"),
        )
        .select(
            "product_id", approx_customers.alias("approx_customers"), "total_revenue"
        )
    )


def count_customer_runs(purchases: DataFrame) -> DataFrame:
    """Count same-customer `runs` per product in feed order, alongside the exact `customer_count`.

    Counting runs is a cheap substitute for a distinct count, but only if the feed is sorted by
    customer. A mismatch between the two counts indicates an unsorted feed.
    """
    cleaned_df = clean_purchases(purchases).select(
        "product_id", "line_no", "customer_id"
    )
    is_run_start = ~F.col("previous.customer_id").eqNullSafe(F.col("customer_id"))
    return (
        with_previous(cleaned_df, ["product_id"], ["line_no"], ["customer_id"])
        .filter(is_run_start)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("runs"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )


def compute_revenue_trends(
    purchases: DataFrame, years: Sequence[int] = range(2015, 2020)
) -> DataFrame:
    """Pivot each product's revenue by year and add the least-squares `slope`."""
    return (
        with_column_computed_once(
            clean_purchases(purchases), "year", F.year(slashed_date("sale_date"))
        )
        .filter(F.col("year").isin(list(years)))
        .groupBy("product_id")
        .agg(*yearly_sums("year", F.col("cost"), "revenue", years))
        .withColumn("slope", yearly_slope("revenue", years))
    )

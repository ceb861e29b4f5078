"""Incremental sales summary over a stream of purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.plans.sales.products import SUMMARY_FIELDS
from citytally.plans.sales.purchases import clean_purchases
from citytally.sources.feeds import PURCHASES
from citytally.sources.stored_table import StoredTable
from citytally.streaming.base import LARGE_STATE_SETTINGS, MergingJob
from citytally.streaming.sightings import flag_first_occurrences


def _aggregate_by_product(gains: DataFrame) -> DataFrame:
    return gains.groupBy("product_id").agg(
        F.sum("customer_count").alias("customer_count"),
        F.max_by("total_revenue", "items").cast("decimal(28,2)").alias("total_revenue"),
        F.max("items").alias("items"),
    )


class SalesSummary(MergingJob):
    """Maintains the exact distinct customer count and revenue per product.

    The state is the set of (product, customer) pairs seen so far. Keying by the pair spreads a
    best-selling product across all tasks, avoiding skew. An extra key per product, with a null
    customer, accumulates revenue, so each batch needs only one aggregation. The stored summary
    sums the new customers and takes the revenue from the row with the highest item count.
    """

    feed = PURCHASES
    fields = SUMMARY_FIELDS
    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "product_id string, customer_count long, total_revenue decimal(28,2), items long"
        self.table = StoredTable(
            spark, f"{folder}/summary", schema, _aggregate_by_product
        )

    def transform(self, df: DataFrame) -> DataFrame:
        customer_key = F.explode(F.array("customer_id", F.lit(None))).alias(
            "customer_id"
        )
        keyed_df = clean_purchases(df).select("product_id", "cost", customer_key)
        cost = F.when(F.col("customer_id").isNull(), F.col("cost"))
        totals = F.sum(cost).alias("total_revenue"), F.count(cost).alias("items")
        flagged_df = flag_first_occurrences(
            keyed_df, ["product_id", "customer_id"], *totals, is_new=cost.isNull()
        )
        new_customer_count = (
            F.when(F.col("is_new"), 1).otherwise(0).alias("customer_count")
        )
        return flagged_df.select(
            "product_id", new_customer_count, "total_revenue", "items"
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("items")

"""Sales report queries over a directory of archived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.plans.sales import baskets, jobs, products
from citytally.session import estimate_partition_count
from citytally.sources import replay
from citytally.sources.feeds import PURCHASES
from citytally.sources.scratch import make_scratch_path


def sales_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the sales job end to end, returning distinct customers and exact revenue per product."""
    input_path = replay.stage_csv_files(
        spark, sf_dir, PURCHASES, products.SUMMARY_FIELDS
    )
    return jobs.write_sales_summary(
        spark, input_path, make_scratch_path(spark, "sales") + ".csv"
    )


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the basket job end to end, returning frequent product pairs and their lift."""
    input_path = replay.stage_csv_files(spark, sf_dir, PURCHASES, baskets.BASKET_FIELDS)
    return jobs.write_basket_report(
        spark, input_path, make_scratch_path(spark, "baskets"), overwrite=True
    )


def approx_product_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate customer count and sum exact revenue per product, in one pass and bounded memory."""
    return products.summarize_products_approx(PURCHASES.read(spark, sf_dir))


def customer_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count same-customer runs per product; more runs than customers indicates an unsorted feed."""
    return products.count_customer_runs(PURCHASES.read(spark, sf_dir))


def product_revenue_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each product's yearly revenue and trend for 2015 to 2019."""
    return products.compute_revenue_trends(PURCHASES.read(spark, sf_dir))


def typed_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load purchases, quarantine invalid rows and return the typed table."""
    store = jobs.PurchaseStore(spark, make_scratch_path(spark, "purchases"))
    store.load(PURCHASES.read(spark, sf_dir))
    return store.typed.read()


def sorted_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all purchases sorted by customer and return each one's global row number."""
    output_folder = make_scratch_path(spark, "sorted-purchases")
    num_files = estimate_partition_count(spark, PURCHASES.size(spark, sf_dir))
    sorted_df = jobs.write_sorted_purchases(
        PURCHASES.read(spark, sf_dir), output_folder, num_files
    )
    return sorted_df.select("line_no", "customer_id", "sale_date", "place")


def first_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first ten purchases, sorted by customer and feed order."""
    purchases = PURCHASES.read(spark, sf_dir)
    return purchases.orderBy(F.asc_nulls_last("customer_id"), "line_no").limit(10)

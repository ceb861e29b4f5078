"""End-to-end sales jobs that read and write files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.plans.sales.baskets import (
    BASKET_FIELDS,
    PAIR_KEYS,
    find_frequent_product_pairs,
)
from citytally.plans.sales.products import SUMMARY_FIELDS, summarize_products
from citytally.plans.sales.purchases import (
    TYPED_SCHEMA,
    get_rejected_purchases,
    get_valid_purchases,
)
from citytally.sources.csv_files import read_feed, write_report, write_report_file
from citytally.sources.feeds import PURCHASES
from citytally.sources.numbering import number_parquet_rows
from citytally.sources.parquet_files import write_sorted_table
from citytally.sources.stored_table import StoredTable

# Header row of the sales report.
SUMMARY_HEADERS = ["Product ID", "Customer Count", "Total Revenue"]


def write_sales_summary(
    spark: SparkSession,
    input_path: str,
    output_file: str,
    *,
    multi_line: bool = True,
    overwrite: bool = False,
) -> DataFrame:
    """Summarise CSV purchases into one CSV file sorted by product, and return the written rows."""
    purchases = read_feed(
        spark, input_path, PURCHASES, SUMMARY_FIELDS, multi_line=multi_line
    )
    summary = summarize_products(purchases)
    sort_keys = ["product_id"]
    return write_report_file(
        summary, output_file, sort_keys, SUMMARY_HEADERS, overwrite=overwrite
    )


def write_basket_report(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    *,
    multi_line: bool = True,
    overwrite: bool = False,
) -> DataFrame:
    """Write frequent product pairs to a directory of sorted CSVs, and return the written rows.

    With `overwrite`, an existing report is replaced only after the new one is complete.
    """
    purchases = read_feed(
        spark, input_path, PURCHASES, BASKET_FIELDS, multi_line=multi_line
    )
    pairs = find_frequent_product_pairs(purchases)
    return write_report(
        pairs, output_folder, PAIR_KEYS, pairs.columns, overwrite=overwrite
    )


def write_sorted_purchases(
    purchases: DataFrame, folder: str, num_files: int
) -> DataFrame:
    """Write all purchases sorted by customer, raw date string and feed order, with nulls last.

    Returns the written rows with their 1-based row number in `place`.
    """
    sort_keys = [
        F.asc_nulls_last(name) for name in ("customer_id", "sale_date", "line_no")
    ]
    sorted_df = write_sorted_table(purchases, folder, sort_keys, num_files)
    return number_parquet_rows(sorted_df, "place", start=1)


class PurchaseStore:
    """Stores valid purchases in the `typed` table and rejected rows in the `quarantine` table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.typed = StoredTable(spark, f"{folder}/typed", TYPED_SCHEMA)
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", f"{PURCHASES.schema}, reason string"
        )

    def load(self, purchases: DataFrame) -> None:
        """Validate raw purchases and overwrite both tables."""
        self.quarantine.replace(get_rejected_purchases(purchases))
        self.typed.replace(get_valid_purchases(purchases))


def load_purchases(
    spark: SparkSession, input_path: str, store: str, *, multi_line: bool = True
) -> DataFrame:
    """Load CSV purchases into a typed table, quarantining invalid rows, and return the table."""
    purchase_store = PurchaseStore(spark, store)
    purchase_store.load(read_feed(spark, input_path, PURCHASES, multi_line=multi_line))
    return purchase_store.typed.read()

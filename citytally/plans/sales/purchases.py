"""Validation and type conversion for raw purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.functions.parsing import money, slashed_date
from citytally.operators.validation import (
    first_failed_check,
    with_column_computed_once,
    with_required_column,
)

TYPED_SCHEMA = "line_no bigint, customer_id bigint, product_id string, sold_on date, cost decimal(18,2)"


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Keep rows with a customer, a product and a parseable amount, which is added as `cost`."""
    purchases_with_ids = purchases.filter(
        F.col("customer_id").isNotNull() & (F.col("product_id") != "")
    )
    return with_required_column(purchases_with_ids, "cost", money("item_cost"))


def _with_rejection_reason(purchases: DataFrame) -> DataFrame:
    checks = {
        "no_customer": F.col("customer_id").isNotNull(),
        "no_product": ~F.col("product_id").isin("", "N/A"),
        "bad_date": F.col("sold_on").isNotNull(),
        "bad_cost": F.col("cost").isNotNull(),
    }
    with_date_df = with_column_computed_once(
        purchases, "sold_on", slashed_date("sale_date")
    )
    parsed_df = with_column_computed_once(with_date_df, "cost", money("item_cost"))
    return parsed_df.withColumn("reason", first_failed_check(checks))


def get_valid_purchases(purchases: DataFrame) -> DataFrame:
    """Return rows that pass validation, with the date and amount parsed."""
    valid_df = _with_rejection_reason(purchases).filter(F.col("reason").isNull())
    return valid_df.select("line_no", "customer_id", "product_id", "sold_on", "cost")


def get_rejected_purchases(purchases: DataFrame) -> DataFrame:
    """Return rows that fail validation, with their original columns and a rejection `reason`."""
    rejected_df = _with_rejection_reason(purchases).filter(F.col("reason").isNotNull())
    return rejected_df.select(*purchases.columns, "reason")

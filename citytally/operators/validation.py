"""Helpers for filtering invalid rows and reporting which check they failed."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_true(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions)


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null for a row, or null if all pass."""
    return F.coalesce(
        *(F.when(condition, None).otherwise(name) for name, condition in checks.items())
    )


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    After `withColumn`, Spark pushes down every filter on the column by copying its expression.
    It does not push filters through `explode`. Filters on other columns still reach the scan.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def with_required_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a parsed column and drop the rows in which it is null."""
    return with_column_computed_once(df, name, value).filter(F.col(name).isNotNull())

"""Yearly columns and least-squares trends."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def yearly_columns(prefix: str, years: Iterable[int]) -> list[str]:
    """Return a `PREFIX_YEAR` column name for each year."""
    return [f"{prefix}_{year}" for year in years]


def yearly_sums(
    year_column: str, value: Column, prefix: str, years: Sequence[int]
) -> list[Column]:
    """Build aggregates that sum `value` into one column per year, with 0 for years without rows.

    Unlike `pivot`, this needs only a single aggregation.
    """
    return [
        F.sum(F.when(F.col(year_column) == year, value).otherwise(0)).alias(name)
        for year, name in zip(years, yearly_columns(prefix, years))
    ]


def sum_per_key(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Sum several columns per key, keeping their names."""
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in values))


def yearly_slope(prefix: str, years: Sequence[int]) -> Column:
    """Return the least-squares slope of a row's yearly columns, or null for fewer than two years.

    The years are known up front, so the slope reduces to an integer-weighted sum and one division.
    """
    weights = [len(years) * year - sum(years) for year in years]
    divisor = sum(weight * year for weight, year in zip(weights, years))
    columns = yearly_columns(prefix, years)
    weighted_sum = sum(F.col(name) * weight for name, weight in zip(columns, weights))
    return F.try_divide(weighted_sum, F.lit(divisor)).cast("double")


def rounded_slope(x: str, y: str, decimals: int = 2) -> Column:
    """Build an aggregate for the least-squares slope of integer points, rounded half to even.

    The sums are exact, so unlike `regr_slope`, the result does not depend on row order. It is
    null for fewer than two distinct values of `x`.
    """
    xs = F.col(x).cast(_EXACT_DECIMAL_TYPE)
    ys = F.col(y).cast(_EXACT_DECIMAL_TYPE)
    n = F.count("*")
    covariance = n * F.sum(xs * ys) - F.sum(xs) * F.sum(ys)
    variance = n * F.sum(xs * xs) - F.sum(xs) * F.sum(xs)
    scale = 10**decimals
    scaled_slope = F.try_divide(
        (covariance * scale).cast("double"), variance.cast("double")
    )
    return F.bround(scaled_slope) / scale

"""Complaint aggregations by product, year and company.

Every report starts with per-company counts, which are mostly aggregated map-side before the
shuffle. Later stages use those counts, so a heavily skewed product does not become a bottleneck.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.functions.parsing import hyphenated_date
from citytally.operators.ranking import get_top_n_per_key
from citytally.operators.trends import rounded_slope
from citytally.operators.validation import with_required_column

REPORT_FIELDS = ["date_received", "product", "company"]
PRODUCT_YEAR = ["product", "received_year"]


@dataclass(frozen=True)
class ReportStyle:
    """Options that distinguish the variants of the complaints report.

    Attributes:
        upper_case: Convert product names to uppercase instead of lowercase.
        halves_up: Round percentages half-up (12.5 to 13) instead of half-even (12.5 to 12).
        keep_blanks: Treat a missing product or company as "" instead of dropping the row.
    """

    upper_case: bool = False
    halves_up: bool = False
    keep_blanks: bool = False


STANDARD_STYLE = ReportStyle()
POSITIONAL_STYLE = ReportStyle(upper_case=True, halves_up=True, keep_blanks=True)


def clean_complaints(
    complaints: DataFrame, style: ReportStyle = STANDARD_STYLE
) -> DataFrame:
    """Return case-normalized `product`, `received_year` and `company` for valid rows."""
    if style.keep_blanks:
        complaints = complaints.fillna("", ["product", "company"])
    else:
        complaints = complaints.filter(
            (F.col("product") != "") & (F.col("company") != "")
        )
    normalize_case = F.upper if style.upper_case else F.lower
    valid_complaints = with_required_column(
        complaints, "received_year", F.year(hyphenated_date("date_received"))
    )
    return valid_complaints.select(
        normalize_case("product").alias("product"), "received_year", "company"
    )


def build_product_year_report(
    complaints: DataFrame, style: ReportStyle = STANDARD_STYLE
) -> DataFrame:
    """Compute complaint count, company count and top company percentage per product and year."""
    round_fn = F.round if style.halves_up else F.bround
    return (
        clean_complaints(complaints, style)
        .groupBy(*PRODUCT_YEAR, "company")
        .count()
        .groupBy(PRODUCT_YEAR)
        .agg(
            F.sum("count").alias("total_complaints"),
            F.count("*").alias("total_companies"),
            round_fn(100 * F.max("count") / F.sum("count"))
            .cast("int")
            .alias("highest_percent"),
        )
    )


def get_top_companies(complaints: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` companies by complaint count per product and year, with their `share`."""
    company_counts = (
        clean_complaints(complaints)
        .groupBy(*PRODUCT_YEAR, "company")
        .agg(F.count("*").alias("company_complaints"))
    )
    totals = company_counts.groupBy(PRODUCT_YEAR).agg(
        F.sum("company_complaints").alias("total")
    )
    order_by = [F.desc("company_complaints"), "company"]
    share = F.col("company_complaints") / F.col("total")
    return (
        get_top_n_per_key(company_counts, PRODUCT_YEAR, order_by, n)
        .join(totals, PRODUCT_YEAR)
        .select(
            *PRODUCT_YEAR,
            "place",
            "company",
            "company_complaints",
            share.alias("share")
        )
    )


def compute_company_trends(complaints: DataFrame) -> DataFrame:
    """Compute each company's total complaints and the regression `slope` of its yearly counts.

    Years with no complaints are excluded from the fit.
    """
    return (
        clean_complaints(complaints)
        .groupBy("company", "received_year")
        .count()
        .groupBy("company")
        .agg(
            F.count("*").cast("int").alias("years_seen"),
            F.sum("count").alias("total_complaints"),
            rounded_slope("received_year", "count").alias("slope"),
        )
    )

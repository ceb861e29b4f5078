"""Complaint queries over a directory of archived tables."""

from pyspark.sql import DataFrame, SparkSession

from citytally.plans.complaints import jobs
from citytally.plans.complaints.report import compute_company_trends, get_top_companies
from citytally.sources import replay
from citytally.sources.csv_files import read_csv
from citytally.sources.feeds import COMPLAINTS
from citytally.sources.scratch import make_scratch_path

_EXPORT_FIELDS = [name for name in COMPLAINTS.types if name != "line_no"]


def complaints_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the report job: complaint count, company count and top share per product and year."""
    input_path = replay.stage_csv_files(spark, sf_dir, COMPLAINTS, _EXPORT_FIELDS)
    return jobs.write_complaints_report(
        spark, input_path, make_scratch_path(spark, "complaints") + ".csv"
    )


def complaints_report_positional(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the report job with positional fields, uppercase products and half-up rounding."""
    input_path = replay.stage_csv_files(spark, sf_dir, COMPLAINTS, _EXPORT_FIELDS)
    return jobs.write_positional_report(
        spark, input_path, make_scratch_path(spark, "complaints")
    )


def top_companies_per_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three companies with the most complaints for each product and year."""
    return get_top_companies(COMPLAINTS.read(spark, sf_dir))


def company_complaint_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the linear trend in each company's yearly complaint counts."""
    return compute_company_trends(COMPLAINTS.read(spark, sf_dir))


def complaints_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the exports one at a time and return the latest version of each complaint."""
    store = jobs.ComplaintStore(spark, make_scratch_path(spark, "complaints"))
    for export_name, export in replay.split_into_batches(
        COMPLAINTS.read(spark, sf_dir)
    ):
        store.merge(export, export_name)
    return store.latest.read().select(
        "complaint_id",
        "line_no",
        "date_received",
        "product",
        "company",
        "public_response",
    )


def csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write complaints to CSV and read them back. Lossless except empty strings become null."""
    return read_csv(
        spark, replay.stage_csv_files(spark, sf_dir, COMPLAINTS), COMPLAINTS.schema
    )

"""File-based reporting and upsert jobs for complaint exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.operators.ranking import latest_per_key
from citytally.plans.complaints.report import (
    POSITIONAL_STYLE,
    PRODUCT_YEAR,
    REPORT_FIELDS,
    STANDARD_STYLE,
    ReportStyle,
    build_product_year_report,
)
from citytally.sources.csv_files import (
    read_feed,
    read_fields_by_position,
    write_report,
    write_report_file,
)
from citytally.sources.feeds import COMPLAINTS
from citytally.sources.filesystem import FileSystemClient, build_escaped_path
from citytally.sources.stored_table import StoredTable

# Header row of the complaints report.
REPORT_HEADERS = [
    "Product",
    "Year",
    "Number of Complaints",
    "Number of Companies",
    "Highest Percentage of Total Complaints Against One Company",
]

# Zero-based column positions of the report's input fields in an export.
EXPORT_POSITIONS = {"date_received": 0, "product": 1, "company": 7}


def write_complaints_report(
    spark: SparkSession,
    input_path: str,
    output_file: str,
    *,
    style: ReportStyle = STANDARD_STYLE,
    multi_line: bool = True,
    overwrite: bool = False,
) -> DataFrame:
    """Build the report from CSV exports, write it to one CSV file and return the written rows.

    The file is sorted by product and year.
    """
    complaints = read_feed(
        spark, input_path, COMPLAINTS, REPORT_FIELDS, multi_line=multi_line
    )
    report = build_product_year_report(complaints, style)
    written_report = write_report_file(
        report, output_file, PRODUCT_YEAR, REPORT_HEADERS, overwrite=overwrite
    )
    return written_report.fillna("", ["product"])


def write_positional_report(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    *,
    style: ReportStyle = POSITIONAL_STYLE,
    multi_line: bool = True,
    overwrite: bool = False,
) -> DataFrame:
    """Write the sorted report to a CSV directory and return the written rows.

    Input fields are read by position, ignoring header names. Records with too few fields are
    skipped.
    """
    complaints = read_fields_by_position(
        spark, input_path, EXPORT_POSITIONS, multi_line=multi_line
    )
    report = build_product_year_report(complaints, style)
    written_report = write_report(
        report, output_folder, PRODUCT_YEAR, REPORT_HEADERS, overwrite=overwrite
    )
    return written_report.fillna("", ["product"])


def _get_latest_versions(complaints: DataFrame) -> DataFrame:
    return latest_per_key(complaints, ["complaint_id"], ["line_no"])


class ComplaintStore:
    """Stores the `latest` version of each complaint and a `quarantine` table for rows with no ID.

    The entire row with the highest `line_no` is kept, so exports can be merged in any order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.latest = StoredTable(
            spark, f"{folder}/latest", COMPLAINTS.schema, _get_latest_versions
        )
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", COMPLAINTS.schema)

    def merge(self, export: DataFrame, export_name: str) -> None:
        """Upsert an export. Idempotent, so an interrupted merge can be completed by retrying."""
        has_id = F.col("complaint_id").isNotNull()
        self.quarantine.add(export.filter(~has_id), export_name)
        self.latest.add(export.filter(has_id), export_name)


def merge_exports(
    spark: SparkSession, inbox: str, store: str, *, multi_line: bool = True
) -> DataFrame:
    """Upsert new CSV exports from `inbox` and return the latest version of each complaint.

    Each export is a file or directory identified by name, and must include the feed's `line_no`.
    """
    complaint_store = ComplaintStore(spark, store)
    for export_name in FileSystemClient(spark).names(inbox):
        if not complaint_store.latest.has(export_name):
            path = build_escaped_path(inbox, export_name)
            export = read_feed(
                spark, path, COMPLAINTS, multi_line=multi_line, number_if_missing=False
            )
            complaint_store.merge(export, export_name)
    return complaint_store.latest.read()

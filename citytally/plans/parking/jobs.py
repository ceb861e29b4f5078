"""End-to-end parking jobs, including file input and output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from citytally.plans.parking.report import (
    compute_grand_total,
    build_report_schema,
    build_trend_report,
)
from citytally.plans.parking.rules import CURRENT_RULES, ParkingRules
from citytally.plans.parking.stored_counts import StoredTicketCounts
from citytally.plans.parking.tickets import TICKET_FIELDS, clean_tickets
from citytally.sources.csv_files import (
    merge_part_files,
    read_csv,
    read_feed,
    write_report,
)
from citytally.sources.feeds import PARKING_TICKETS, STREET_SEGMENTS
from citytally.sources.filesystem import FileSystemClient, build_escaped_path
from citytally.sources.parquet_files import write_table


def write_trend_report(
    spark: SparkSession,
    tickets_folder: str,
    segments_file: str,
    output_folder: str,
    *,
    report_file: str | None = None,
    rules: ParkingRules = CURRENT_RULES,
    multi_line: bool = True,
    overwrite: bool = False,
) -> DataFrame:
    """Match a folder's `*.csv` tickets to street segments and write each segment's trend.

    The report is written as headerless CSV part files, sorted by segment ID. If `report_file` is
    set, the parts are also merged into that file. Returns the report as written.
    """
    if report_file and not overwrite:
        FileSystemClient(spark).require_free(report_file)
    read_input = partial(read_feed, spark, multi_line=multi_line)
    tickets = read_input(
        tickets_folder, PARKING_TICKETS, TICKET_FIELDS, pattern="*.csv"
    )
    segments = read_input(segments_file, STREET_SEGMENTS)
    trends = build_trend_report(tickets, segments, rules)
    report = write_report(trends, output_folder, ["physicalid"], overwrite=overwrite)
    if report_file:
        merge_part_files(spark, output_folder, report_file, overwrite=overwrite)
    return report


def total_written_report(
    spark: SparkSession, report_path: str, *, rules: ParkingRules = CURRENT_RULES
) -> DataFrame:
    """Read a saved report and compute its totals for reconciliation with the matched tickets."""
    schema = build_report_schema(rules.years)
    report = read_csv(spark, report_path, schema, header=False, multi_line=False)
    return compute_grand_total(report, rules.years)


def refresh_trend_report(
    spark: SparkSession,
    inbox: str,
    segments_file: str,
    store: str,
    *,
    rules: ParkingRules = CURRENT_RULES,
    multi_line: bool = True,
) -> DataFrame:
    """Merge new batches from `inbox` into the counts in `store` and return the report.

    A batch is a CSV file or a folder of CSV files, identified by name. Previously processed
    batches are skipped without being read, so the job is idempotent and safe to retry on failure.
    """
    segments = read_feed(spark, segments_file, STREET_SEGMENTS, multi_line=multi_line)
    stored_counts = StoredTicketCounts(store, segments, rules)
    for batch_name in FileSystemClient(spark).names(inbox):
        if not stored_counts.table.has(batch_name):
            path = build_escaped_path(inbox, batch_name)
            tickets = read_feed(
                spark, path, PARKING_TICKETS, TICKET_FIELDS, multi_line=multi_line
            )
            stored_counts.add(tickets, batch_name)
    return stored_counts.report()


def store_clean_tickets(
    tickets: DataFrame, output_folder: str, *, rules: ParkingRules = CURRENT_RULES
) -> DataFrame:
    """Write the cleaned tickets as a Parquet table and return it."""
    valid_tickets = clean_tickets(tickets, rules).select(
        "summons_number",
        "issue_year",
        "borocode",
        "street",
        "house_number",
        "house_parts",
        "is_odd",
    )
    return write_table(valid_tickets, output_folder)

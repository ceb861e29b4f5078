"""Parking report queries over a directory of archived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.functions.parsing import is_digits
from citytally.plans.parking import coverage, jobs
from citytally.plans.parking.matching import SegmentMatcher
from citytally.plans.parking.report import (
    get_top_rising_segments,
    diff_reports,
    build_trend_report,
    build_trend_reports,
)
from citytally.plans.parking.rules import CURRENT_RULES, LEGACY_RULES, ParkingRules
from citytally.plans.parking.segments import (
    nest_by_street,
    paginate_street_index,
    find_overlapping_segments,
)
from citytally.plans.parking.tickets import (
    TICKET_FIELDS,
    count_county_spellings,
    find_duplicate_summonses,
)
from citytally.sources import replay
from citytally.sources.csv_files import write_report
from citytally.sources.feeds import PARKING_TICKETS, STREET_SEGMENTS
from citytally.sources.scratch import make_scratch_path


def _read_tickets_and_segments(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return PARKING_TICKETS.read(spark, sf_dir), STREET_SEGMENTS.read(spark, sf_dir)


def _replay_trend_job(
    spark: SparkSession, sf_dir: str, rules: ParkingRules, *, as_one_file: bool = False
) -> DataFrame:
    output_path = make_scratch_path(spark, "parking-report")
    return jobs.write_trend_report(
        spark,
        replay.stage_csv_files(spark, sf_dir, PARKING_TICKETS, TICKET_FIELDS),
        replay.stage_csv_files(spark, sf_dir, STREET_SEGMENTS),
        output_path,
        report_file=f"{output_path}.csv" if as_one_file else None,
        rules=rules,
    )


def violation_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the parking job end to end and return each segment's yearly counts and trend slope."""
    return _replay_trend_job(spark, sf_dir, CURRENT_RULES, as_one_file=True)


def violation_trends_legacy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the parking job with the legacy rules to reproduce historical reports."""
    return _replay_trend_job(spark, sf_dir, LEGACY_RULES)


def violation_trends_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the parking report incrementally, merging one yearly ticket file at a time."""
    batches_path = replay.stage_csv_batches(
        spark, sf_dir, PARKING_TICKETS, TICKET_FIELDS, named_by="source_file"
    )
    segments_path = replay.stage_csv_files(spark, sf_dir, STREET_SEGMENTS)
    return jobs.refresh_trend_report(
        spark, batches_path, segments_path, make_scratch_path(spark, "parking-counts")
    )


def report_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the parking report, read it back and return its row count and grand total."""
    output_path = make_scratch_path(spark, "parking-report")
    write_report(
        build_trend_report(*_read_tickets_and_segments(spark, sf_dir)),
        output_path,
        ["physicalid"],
    )
    return jobs.total_written_report(spark, output_path)


def legacy_report_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the segments whose counts differ between the legacy and current rules."""
    tickets, segments = _read_tickets_and_segments(spark, sf_dir)
    legacy_report, current_report = build_trend_reports(
        tickets, segments, LEGACY_RULES, CURRENT_RULES
    )
    return diff_reports(legacy_report, current_report, CURRENT_RULES.years)


def top_rising_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten segments per borough with the fastest-growing ticket counts."""
    return get_top_rising_segments(*_read_tickets_and_segments(spark, sf_dir))


def address_range_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each matched ticket with its segment ID and street side."""
    tickets, segments = _read_tickets_and_segments(spark, sf_dir)
    matched_tickets = SegmentMatcher(segments).place_tickets(
        tickets, "summons_number", "issue_year"
    )
    return matched_tickets.select("summons_number", "issue_year", "physicalid", "side")


def clean_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the valid tickets with their year, borough and address normalised."""
    tickets = PARKING_TICKETS.read(spark, sf_dir)
    return jobs.store_clean_tickets(tickets, make_scratch_path(spark, "clean-tickets"))


def distinct_ticket_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The distinct addresses that were ticketed in each year."""
    return coverage.get_distinct_ticket_addresses(PARKING_TICKETS.read(spark, sf_dir))


def street_ticket_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count valid tickets per known street, including streets with zero tickets."""
    return coverage.count_tickets_per_street(*_read_tickets_and_segments(spark, sf_dir))


def ticket_match_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tickets by outcome: matched, or the reason for exclusion from the report."""
    return coverage.count_match_outcomes(*_read_tickets_and_segments(spark, sf_dir))


def unmatched_street_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return unmatched ticket street names with suggested corrections at edit distance 1."""
    return coverage.find_unknown_streets(*_read_tickets_and_segments(spark, sf_dir))


def uncovered_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the blocks of known streets with tickets that match no address range."""
    return coverage.find_uncovered_blocks(*_read_tickets_and_segments(spark, sf_dir))


def repeated_summonses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate summons numbers, whether their records are identical or conflicting."""
    return find_duplicate_summonses(PARKING_TICKETS.read(spark, sf_dir))


def county_code_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each county spelling in the tickets with its borough code, or null if unmapped."""
    return count_county_spellings(PARKING_TICKETS.read(spark, sf_dir))


def classify_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each ticket by whether its house number is all digits."""
    return (
        PARKING_TICKETS.read(spark, sf_dir)
        .select(
            "summons_number",
            "house_number",
            is_digits("house_number").alias("is_number"),
        )
        .withColumn(
            "verdict", F.when(F.col("is_number"), "Number").otherwise("Not a number")
        )
    )


def street_segment_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an array of segments per street, indexed by both full name and label."""
    return nest_by_street(STREET_SEGMENTS.read(spark, sf_dir))


def street_segment_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the street index in pages of up to 100 segments to keep row size bounded."""
    return paginate_street_index(STREET_SEGMENTS.read(spark, sf_dir))


def overlapping_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return segment pairs with overlapping address ranges, which make matches ambiguous."""
    return find_overlapping_segments(STREET_SEGMENTS.read(spark, sf_dir))

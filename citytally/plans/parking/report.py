"""Yearly ticket counts and trends per segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytally.functions.parsing import recode
from citytally.operators.ranking import get_top_n_per_key
from citytally.operators.trends import sum_per_key, yearly_columns, yearly_slope
from citytally.plans.parking.matching import (
    ADDRESS_KEYS,
    SegmentMatcher,
    count_yearly_tickets,
)
from citytally.plans.parking.rules import CURRENT_RULES, ParkingRules
from citytally.plans.parking.segments import get_named_segment_ids
from citytally.sources.scratch import materialize


def _trend_slope(years: Sequence[int]) -> Column:
    return F.bround(yearly_slope("count", years), 2)


def _row_total(years: Sequence[int]) -> Column:
    return sum(F.col(name) for name in yearly_columns("count", years))


def build_report_schema(years: Sequence[int]) -> str:
    """Return the report schema as a DDL string."""
    count_fields = ", ".join(
        f"{name} bigint" for name in yearly_columns("count", years)
    )
    return f"physicalid bigint, {count_fields}, ols_coef double"


def build_report_from_counts(
    counts: DataFrame, segments: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Sum counts per segment and add the trend slope. Segments without tickets are zero-filled."""
    count_columns = yearly_columns("count", years)
    zero_counts = get_named_segment_ids(segments).withColumns(
        dict.fromkeys(count_columns, F.lit(0))
    )
    all_counts = counts.select("physicalid", *count_columns).unionByName(zero_counts)
    return sum_per_key(all_counts, ["physicalid"], count_columns).withColumn(
        "ols_coef", _trend_slope(years)
    )


def build_trend_report(
    tickets: DataFrame, segments: DataFrame, rules: ParkingRules = CURRENT_RULES
) -> DataFrame:
    """Return `physicalid`, the `count_YEAR` columns and the slope `ols_coef` per named segment."""
    counts = SegmentMatcher(segments, rules).count_tickets(tickets)
    return build_report_from_counts(counts, segments, rules.years)


def build_trend_reports(
    tickets: DataFrame, segments: DataFrame, *rule_sets: ParkingRules
) -> list[DataFrame]:
    """Build a report per rule set in one scan. All must share years and county spellings."""
    if len({(tuple(r.years), frozenset(r.county_codes)) for r in rule_sets}) != 1:
        raise ValueError("the rules must agree on which tickets are clean")
    raw_address_keys = ["street", "violation_county", "house_number"]
    raw_counts = materialize(
        count_yearly_tickets(tickets, raw_address_keys, rule_sets[0]), "addresses"
    )

    def build_report(rules: ParkingRules) -> DataFrame:
        with_borocode = raw_counts.withColumn(
            "borocode", recode("violation_county", rules.county_codes)
        )
        address_counts = sum_per_key(
            with_borocode, ADDRESS_KEYS, yearly_columns("count", rules.years)
        )
        counts = SegmentMatcher(segments, rules).count_addresses(address_counts)
        return build_report_from_counts(counts, segments, rules.years)

    return [*map(build_report, rule_sets)]


def diff_reports(
    old_report: DataFrame, new_report: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return the segments whose yearly counts differ, with totals and slopes from both reports."""
    count_columns = yearly_columns("count", years)

    def summarise(report: DataFrame, prefix: str) -> DataFrame:
        return report.select(
            "physicalid",
            F.array(*count_columns).alias(f"{prefix}_counts"),
            _row_total(years).alias(f"{prefix}_tickets"),
            F.col("ols_coef").alias(f"{prefix}_ols_coef"),
        )

    return (
        summarise(old_report, "old")
        .join(summarise(new_report, "new"), "physicalid", "full")
        .filter("not old_counts <=> new_counts")
        .drop("old_counts", "new_counts")
    )


def get_top_rising_segments(
    tickets: DataFrame,
    segments: DataFrame,
    n: int = 10,
    rules: ParkingRules = CURRENT_RULES,
) -> DataFrame:
    """Return the top `n` segments per borough by positive slope, breaking ties by lowest ID."""
    counts = sum_per_key(
        SegmentMatcher(segments, rules).count_tickets(tickets),
        ["borocode", "physicalid"],
        yearly_columns("count", rules.years),
    )
    rising_segments = counts.withColumn("ols_coef", _trend_slope(rules.years)).filter(
        F.col("ols_coef") > 0
    )
    top_segments = get_top_n_per_key(
        rising_segments, ["borocode"], [F.desc("ols_coef"), "physicalid"], n
    )
    return top_segments.select("borocode", "place", "physicalid", "ols_coef")


def compute_grand_total(report: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return one row with the row count (`report_rows`) and sum of all yearly counts (`total`)."""
    return report.agg(
        F.count("*").alias("report_rows"),
        F.zeroifnull(F.sum(_row_total(years))).alias("total"),
    )

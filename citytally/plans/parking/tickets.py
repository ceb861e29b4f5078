"""Parse and validate the year, borough and address of raw parking tickets."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytally.functions.addresses import (
    house_parts,
    is_house_number,
    is_odd,
    is_street_name,
    street_name,
)
from citytally.functions.parsing import literal_map, recode
from citytally.functions.text import split_part_literal
from citytally.operators.validation import all_true, with_column_computed_once
from citytally.plans.parking.rules import COUNTY_CODES, CURRENT_RULES, ParkingRules

TICKET_FIELDS = ["issue_date", "violation_county", "house_number", "street_name"]


def _parse_issue_year(rules: ParkingRules) -> Column:
    """Parse the year (third slash-separated field, before any comma) if it is in `rules.years`."""
    year_text = split_part_literal(F.substring_index("issue_date", ",", 1), "/", 3)
    return recode(year_text, {str(year): year for year in rules.years})


def with_parsed_fields(
    tickets: DataFrame, rules: ParkingRules = CURRENT_RULES
) -> DataFrame:
    """Add `issue_year`, `borocode` and the normalised `street` to raw tickets."""
    return with_column_computed_once(
        with_street(tickets, rules), "issue_year", _parse_issue_year(rules)
    )


def with_street(tickets: DataFrame, rules: ParkingRules = CURRENT_RULES) -> DataFrame:
    """Add only `borocode` and the normalised `street`."""
    borocode = recode("violation_county", rules.county_codes)
    return tickets.withColumns(
        {"borocode": borocode, "street": street_name("street_name")}
    )


def build_ticket_checks(rules: ParkingRules = CURRENT_RULES) -> dict[str, Column]:
    """Return the validation predicates for parsed tickets, keyed by failure reason."""
    return {
        "bad_year": F.col("issue_year").isNotNull(),
        "bad_county": F.col("violation_county").isin(list(rules.county_codes)),
        "no_street": is_street_name("street_name"),
        "bad_house": is_house_number("house_number"),
    }


def clean_tickets(tickets: DataFrame, rules: ParkingRules = CURRENT_RULES) -> DataFrame:
    """Return tickets that pass all checks, with parsed fields, `house_parts` and `is_odd`."""
    return (
        with_parsed_fields(tickets, rules)
        .filter(all_true(build_ticket_checks(rules).values()))
        .withColumn("house_parts", house_parts("house_number"))
        .withColumn("is_odd", is_odd("house_parts"))
    )


def count_county_spellings(
    tickets: DataFrame, county_codes: Mapping[str, int] = COUNTY_CODES
) -> DataFrame:
    """Count `tickets` per raw `county` value and look up its `borocode` (null if unknown)."""
    county_lookup = tickets.sparkSession.range(1).select(
        F.explode(literal_map(county_codes)).alias("county", "borocode")
    )
    return (
        tickets.groupBy(F.coalesce("violation_county", F.lit("")).alias("county"))
        .agg(F.count("*").alias("tickets"))
        .join(county_lookup, "county", "left")
        .select("county", "borocode", "tickets")
    )


def find_duplicate_summonses(tickets: DataFrame) -> DataFrame:
    """Find duplicate summons numbers. The report does not deduplicate these rows.

    `copies` is the row count and `versions` is the number of distinct date/location combinations.
    """
    return (
        tickets.groupBy("summons_number")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.struct(*TICKET_FIELDS)).alias("versions"),
        )
        .filter(F.col("copies") > 1)
    )

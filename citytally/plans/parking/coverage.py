"""Match coverage between tickets and street segments, with diagnostics for unmatched tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.functions.addresses import house_parts
from citytally.operators.joins import lookup_join, suggest_one_edit_matches
from citytally.operators.validation import first_failed_check
from citytally.plans.parking.matching import ADDRESS_KEYS, SegmentMatcher
from citytally.plans.parking.rules import CURRENT_RULES, ParkingRules
from citytally.plans.parking.segments import STREET_KEYS, get_known_streets
from citytally.plans.parking.tickets import (
    clean_tickets,
    build_ticket_checks,
    with_parsed_fields,
    with_street,
)
from citytally.sources.scratch import checkpoint


def count_tickets_per_street(
    tickets: DataFrame, segments: DataFrame, rules: ParkingRules = CURRENT_RULES
) -> DataFrame:
    """Count valid tickets per known street and borough, including streets with zero tickets."""
    counts = clean_tickets(tickets, rules).groupBy(STREET_KEYS).count()
    return (
        get_known_streets(segments)
        .join(counts, STREET_KEYS, "left")
        .select(*STREET_KEYS, F.zeroifnull("count").alias("tickets"))
    )


def get_distinct_ticket_addresses(
    tickets: DataFrame, rules: ParkingRules = CURRENT_RULES
) -> DataFrame:
    """The distinct addresses of clean tickets in each year, with house numbers as written."""
    return (
        clean_tickets(tickets, rules)
        .select(*STREET_KEYS, "issue_year", "house_number")
        .distinct()
    )


def count_match_outcomes(
    tickets: DataFrame, segments: DataFrame, rules: ParkingRules = CURRENT_RULES
) -> DataFrame:
    """Count tickets per match `outcome`. Each input ticket is counted exactly once.

    The outcome is the first failed validation check or, for valid tickets, `unknown_street`,
    `no_range` or `matched`.
    """
    failure = F.col("failure")
    address_counts = (
        with_parsed_fields(tickets, rules)
        .withColumn("failure", first_failed_check(build_ticket_checks(rules)))
        .groupBy(
            failure,
            *(
                F.when(failure.isNull(), F.col(name)).alias(name)
                for name in ADDRESS_KEYS
            )
        )
        .count()
    )
    street_counts = (
        SegmentMatcher(segments, rules)
        .locate(address_counts, "left")
        .groupBy(
            failure, *STREET_KEYS, F.col("physicalid").isNotNull().alias("matched")
        )
        .agg(F.sum("count").alias("count"))
    )
    known_streets = get_known_streets(segments).withColumn("known", F.lit(True))
    unmatched_reason = first_failed_check(
        {"unknown_street": F.col("known"), "no_range": F.col("matched")}
    )
    return (
        street_counts.join(known_streets, STREET_KEYS, "left")
        .groupBy(
            F.coalesce(failure, unmatched_reason, F.lit("matched")).alias("outcome")
        )
        .agg(F.sum("count").alias("tickets"))
    )


def find_uncovered_blocks(
    tickets: DataFrame, segments: DataFrame, rules: ParkingRules = CURRENT_RULES
) -> DataFrame:
    """Count valid tickets that match no address range, per known street, `side` and `block`.

    The block is the first part of a hyphenated house number (68 for `68-31`), or the hundreds of
    a plain one (1 for `152`). Many `addresses` in a block suggest a gap in the street data, while
    a single address suggests a data entry error.
    """
    parts = house_parts("house_number")
    block = F.when(F.array_size(parts) > 1, parts[0]).otherwise(
        F.call_function("div", parts[0], F.lit(100))
    )
    address_counts = clean_tickets(tickets, rules).groupBy(ADDRESS_KEYS).count()
    unmatched_blocks = (
        SegmentMatcher(segments, rules)
        .locate(address_counts, "left")
        .filter(F.col("physicalid").isNull())
        .groupBy(*STREET_KEYS, "side", block.alias("block"))
        .agg(F.count("*").alias("addresses"), F.sum("count").alias("tickets"))
    )
    return lookup_join(
        unmatched_blocks, get_known_streets(segments), STREET_KEYS, "left_semi"
    )


def find_unknown_streets(
    tickets: DataFrame, segments: DataFrame, rules: ParkingRules = CURRENT_RULES
) -> DataFrame:
    """Return ticket street names that match no segment in the same borough.

    `tickets` is the row count for the name. `suggestion` is the lexicographically first known
    street in the borough at edit distance 1, or null if there is none.
    """
    checks = build_ticket_checks(rules)
    known_streets = checkpoint(get_known_streets(segments))
    unknown_streets = checkpoint(
        with_street(tickets.filter(checks["bad_county"] & checks["no_street"]), rules)
        .groupBy(STREET_KEYS)
        .agg(F.count("*").alias("tickets"))
        .join(known_streets, STREET_KEYS, "left_anti")
    )
    return unknown_streets.join(
        suggest_one_edit_matches(
            unknown_streets, known_streets, ["borocode"], "street"
        ),
        STREET_KEYS,
        "left",
    )

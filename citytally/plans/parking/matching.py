"""Match tickets to street segments with a range join on house number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.functions.addresses import house_parts, street_side
from citytally.operators.joins import lookup_join
from citytally.operators.ranges import SEGMENT_COLUMNS, RangeIndex, split_into_segments
from citytally.operators.trends import sum_per_key, yearly_columns, yearly_sums
from citytally.operators.validation import with_column_computed_once
from citytally.plans.parking.rules import CURRENT_RULES, ParkingRules
from citytally.plans.parking.segments import (
    STREET_KEYS,
    STREET_SIDE_KEYS,
    build_side_ranges,
)
from citytally.plans.parking.tickets import clean_tickets
from citytally.sources.scratch import materialize

ADDRESS_KEYS = [*STREET_KEYS, "house_number"]
_SIDE_PIECE_KEYS = [*SEGMENT_COLUMNS, *STREET_SIDE_KEYS]


def count_yearly_tickets(
    tickets: DataFrame, keys: list[str], rules: ParkingRules
) -> DataFrame:
    """Count valid tickets grouped by `keys`, with one `count_YEAR` column per year."""
    count_exprs = yearly_sums("issue_year", F.lit(1), "count", rules.years)
    return clean_tickets(tickets, rules).groupBy(keys).agg(*count_exprs)


class SegmentMatcher:
    """Match ticket batches to street segments using a reusable range index.

    Both sides are deduplicated before the join: tickets to distinct addresses, and segments to
    distinct subranges. As a result, neither skewed addresses nor duplicate or overlapping
    segments increase the cost of the join.
    """

    def __init__(self, segments: DataFrame, rules: ParkingRules = CURRENT_RULES):
        self.rules = rules
        ranges = build_side_ranges(segments, equal_names_twice=rules.equal_names_twice)
        self._pieces = split_into_segments(ranges, STREET_SIDE_KEYS)
        min_segment_ids = self._pieces.groupBy(_SIDE_PIECE_KEYS).agg(
            F.min("physicalid").alias("physicalid")
        )
        self._index = RangeIndex(min_segment_ids, STREET_SIDE_KEYS)

    def _pieces_holding(self, addresses: DataFrame, how: str = "inner") -> DataFrame:
        points = with_column_computed_once(
            addresses, "house_parts", house_parts("house_number")
        )
        points = points.withColumn("side", street_side("house_parts"))
        return self._index.join(points, "house_parts", how)

    def locate(self, addresses: DataFrame, how: str = "inner") -> DataFrame:
        """Add the `side` and the lowest matching `physicalid` to distinct addresses.

        With `how="left"`, an address that no range holds stays, with a null id.
        """
        return (
            self._pieces_holding(addresses, how)
            .groupBy(*addresses.columns, "side")
            .agg(F.min("physicalid").alias("physicalid"))
        )

    def place_tickets(self, tickets: DataFrame, *columns: str) -> DataFrame:
        """Return the address, `columns`, `physicalid` and `side` of each valid, matched ticket."""
        valid_tickets = materialize(
            clean_tickets(tickets, self.rules).select(*columns, *ADDRESS_KEYS), "clean"
        )
        return lookup_join(
            valid_tickets,
            self.locate(valid_tickets.select(ADDRESS_KEYS).distinct()),
            ADDRESS_KEYS,
        )

    def count_tickets(self, tickets: DataFrame) -> DataFrame:
        """Return partial counts with `borocode`, `physicalid` and one `count_YEAR` per year.

        A segment can have multiple rows. The caller is responsible for the final aggregation,
        so it can choose the grouping keys and union in other rows first.
        """
        return self.count_addresses(
            count_yearly_tickets(tickets, ADDRESS_KEYS, self.rules)
        )

    def count_addresses(self, address_counts: DataFrame) -> DataFrame:
        """The same from the `yearly_tickets` of distinct addresses."""
        count_columns = yearly_columns("count", self.rules.years)
        if self.rules.distinct_addresses:
            address_counts = address_counts.withColumns(
                {name: F.least(name, F.lit(1)) for name in count_columns}
            )
        if self.rules.every_match:
            subrange_counts = sum_per_key(
                self._pieces_holding(address_counts), _SIDE_PIECE_KEYS, count_columns
            )
            # Force a sort-merge join: size estimates ignore `explode`, risking an oversized broadcast.
            matched = lookup_join(
                self._pieces, subrange_counts.hint("merge"), _SIDE_PIECE_KEYS
            )
        else:
            matched = self.locate(address_counts)
        return matched.select("borocode", "physicalid", *count_columns)

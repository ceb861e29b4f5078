"""Persisted ticket counts, updated incrementally per batch."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.operators.trends import sum_per_key, yearly_columns
from citytally.plans.parking.matching import SegmentMatcher
from citytally.plans.parking.report import build_report_from_counts
from citytally.plans.parking.rules import CURRENT_RULES, ParkingRules
from citytally.plans.parking.segments import explode_street_names
from citytally.sources.filesystem import FileSystemClient
from citytally.sources.stored_table import StoredTable


def _fingerprint_segments(segments: DataFrame) -> str:
    """Return an order-independent digest of the segments' distinct ranges."""
    distinct_ranges = explode_street_names(segments).distinct()
    row_count, hash_sum = distinct_ranges.agg(
        F.count("*"), F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def _ensure_store_compatible(
    spark: SparkSession, path: str, input_name: str, fingerprint: str
) -> None:
    """Record or verify an input's fingerprint so that incompatible counts are never merged."""
    fs = FileSystemClient(spark)
    stored_fingerprints = fs.names(f"{path}/{input_name}")
    if not stored_fingerprints:
        fs.create_marker(f"{path}/{input_name}/{fingerprint}")
    elif stored_fingerprints != [fingerprint]:
        raise ValueError(f"the counts in {path} were made under other {input_name}")


class StoredTicketCounts:
    """An incrementally updated table of yearly ticket counts per segment.

    Earlier batches are never reprocessed, so the rules and street segments must match those
    used to create the store.
    """

    def __init__(
        self, path: str, segments: DataFrame, rules: ParkingRules = CURRENT_RULES
    ):
        if rules.distinct_addresses:
            raise ValueError(
                "counts of distinct addresses cannot be added up across deliveries"
            )
        _ensure_store_compatible(
            segments.sparkSession, path, "rules", rules.fingerprint()
        )
        _ensure_store_compatible(
            segments.sparkSession, path, "segments", _fingerprint_segments(segments)
        )
        self._segments, self._rules = segments, rules
        self._columns = yearly_columns("count", rules.years)
        merge_counts = partial(sum_per_key, keys=["physicalid"], values=self._columns)
        schema = ", ".join(f"{name} bigint" for name in ["physicalid", *self._columns])
        self.table = StoredTable(segments.sparkSession, path, schema, merge_counts)

    @cached_property
    def _matcher(self) -> SegmentMatcher:
        return SegmentMatcher(self._segments, self._rules)

    def add(self, tickets: DataFrame, batch_name: str) -> None:
        """Merge counts for raw tickets from any years, unless the batch was already processed."""
        self.table.add(self._matcher.count_tickets(tickets), batch_name)

    def report(self) -> DataFrame:
        """Return the trend report for all processed batches."""
        return build_report_from_counts(
            self.table.read(), self._segments, self._rules.years
        )

    def by_year(self) -> DataFrame:
        """Unpivot the report to one row per segment and `issue_year`, with zero-filled `tickets`."""
        year_structs = (
            F.struct(F.lit(year).alias("issue_year"), F.col(name).alias("tickets"))
            for year, name in zip(self._rules.years, self._columns)
        )
        return self.report().select("physicalid", F.inline(F.array(*year_structs)))

"""Streaming parking ticket counts per street segment."""

from pyspark.sql import DataFrame, SparkSession

from citytally.plans.parking.rules import CURRENT_RULES, ParkingRules
from citytally.plans.parking.stored_counts import StoredTicketCounts
from citytally.plans.parking.tickets import TICKET_FIELDS
from citytally.sources.feeds import PARKING_TICKETS
from citytally.streaming.base import MergingJob


class SegmentYearCounts(MergingJob):
    """Matches incoming tickets to static street segments and maintains yearly counts.

    Counts are additive, so each batch is matched independently and the table is the only state.
    """

    feed = PARKING_TICKETS
    fields = TICKET_FIELDS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        segments: DataFrame,
        rules: ParkingRules = CURRENT_RULES,
    ):
        super().__init__(spark, folder)
        self.counts = StoredTicketCounts(f"{folder}/counts", segments, rules)
        self.table = self.counts.table

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.counts.add(batch_df, batch_name)

    def result(self) -> DataFrame:
        return self.counts.by_year()

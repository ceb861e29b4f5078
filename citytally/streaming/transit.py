"""Current status of each transit line, from a stream of scraped updates."""

from pyspark.sql import DataFrame, SparkSession

from citytally.plans.transit.status import (
    LINE_STATUS_SCHEMA,
    extract_line_updates,
    newest_per_line,
)
from citytally.sources.feeds import SERVICE_UPDATES
from citytally.sources.stored_table import StoredTable
from citytally.streaming.base import MergingJob


class LineStatus(MergingJob):
    """Upserts each line's latest update. Late-arriving older updates never overwrite it."""

    feed = SERVICE_UPDATES

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = StoredTable(
            spark, f"{folder}/lines", LINE_STATUS_SCHEMA, newest_per_line
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return extract_line_updates(df)

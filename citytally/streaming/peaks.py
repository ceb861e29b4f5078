"""Peak concurrent bike usage, exact even with arbitrarily late data.

A late row shifts the running count of all subsequent rows. However, each hourly summary is
relative to the start of its hour, so only the hours affected by a batch are recomputed.
"""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.functions.parsing import to_epoch_seconds
from citytally.operators import running_level
from citytally.operators.joins import lookup_join
from citytally.operators.trends import sum_per_key
from citytally.plans.bikes import load
from citytally.sources.feeds import BIKE_TRIPS, DOCK_EVENTS
from citytally.sources.stored_table import StoredTable
from citytally.streaming.base import MergingJob


class _RunningPeak(MergingJob):
    """Maintains a `log` of all changes to the count and one summary row per hour in `table`."""

    log: StoredTable

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"hour bigint, {running_level.DAILY_SUMMARY_SCHEMA}"
        self.table = StoredTable(spark, f"{folder}/hours", schema)

    @abstractmethod
    def _changes(self, df: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _summarise(self, changes: DataFrame) -> DataFrame: ...

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        changes = self._changes(batch_df).withColumn(
            "hour", F.floor(to_epoch_seconds("time") / 3600)
        )
        # Sort by hour so that log scans can use Parquet statistics to skip other hours.
        stored_df = self.log.add(changes.sortWithinPartitions("hour"), batch_name)
        affected_hours = stored_df.select("hour").distinct()
        min_hour, max_hour = stored_df.agg(F.min("hour"), F.max("hour")).first()
        log_df = self.log.read().filter(
            F.col("hour").between(F.lit(min_hour), F.lit(max_hour))
        )
        updated_df = self._summarise(
            lookup_join(log_df, affected_hours, ["hour"], "left_semi")
        )
        unchanged_df = self.table.read().join(affected_hours, "hour", "left_anti")
        self.table.replace(unchanged_df.unionByName(updated_df), batch_name)

    def result(self) -> DataFrame:
        return running_level.compute_peak_level(
            running_level.roll_up_to_days(self.table.read(), "hour")
        )


class EventPeak(_RunningPeak):
    """Tracks the peak number of bikes in use, based on dock events."""

    feed = DOCK_EVENTS
    fields = load.EVENT_FIELDS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "time timestamp_ntz, sequence bigint, net int, hour bigint"
        self.log = StoredTable(spark, f"{folder}/log", schema)

    def _changes(self, df: DataFrame) -> DataFrame:
        return load.events_to_changes(df)

    def _summarise(self, changes: DataFrame) -> DataFrame:
        return running_level.summarise_events(changes, ["hour"])


class TripPeak(_RunningPeak):
    """Tracks the peak number of concurrent trips. The log has one row per second, not per trip."""

    feed = BIKE_TRIPS
    fields = load.INTERVAL_FIELDS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        merge = partial(sum_per_key, keys=["hour", "time"], values=["net"])
        schema = "time timestamp_ntz, net bigint, hour bigint"
        self.log = StoredTable(spark, f"{folder}/log", schema, merge)

    def _changes(self, df: DataFrame) -> DataFrame:
        return load.trips_to_changes(df)

    def _summarise(self, changes: DataFrame) -> DataFrame:
        return running_level.summarise_instants(changes, ["hour"])

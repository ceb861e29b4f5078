"""Streaming jobs over bike trips and dock events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citytally.operators.ranking import latest_per_key
from citytally.plans.bikes import load, times
from citytally.sources.csv_files import FILE_PLACE
from citytally.sources.feeds import BIKE_TRIPS, DOCK_EVENTS
from citytally.sources.numbering import FILE_POSITION_TYPE
from citytally.sources.stored_table import StoredTable
from citytally.streaming.base import SMALL_STATE_SETTINGS, MergingJob

_FIRST_RIDE_SCHEMA = f"ride_date date, {BIKE_TRIPS.schema}"
_TRIP_COLUMN_TYPES = {
    "line_no": "bigint",
    "started_at": "timestamp_ntz",
    "stopped_at": "timestamp_ntz",
    "bikeid": "bigint",
    "start_station_id": "bigint",
    "end_station_id": "bigint",
}


class TripIngest(MergingJob):
    """Appends trips with parseable timestamps to a typed table and the rest to `quarantine`."""

    feed = BIKE_TRIPS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in _TRIP_COLUMN_TYPES.items()
        )
        self.table = StoredTable(spark, f"{folder}/trips", schema)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", BIKE_TRIPS.schema)

    def transform(self, df: DataFrame) -> DataFrame:
        return times.with_times(df)

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        is_valid = F.col("started_at").isNotNull() & F.col("stopped_at").isNotNull()
        batch_df.persist()
        try:
            self.quarantine.add(
                batch_df.filter(~is_valid).select(*BIKE_TRIPS.types), batch_name
            )
            self.table.add(
                batch_df.filter(is_valid).select(*_TRIP_COLUMN_TYPES), batch_name
            )
        finally:
            batch_df.unpersist()


class HourHistogram(MergingJob):
    """Maintains trip counts per hour of the day. The state is 24 counters."""

    feed = BIKE_TRIPS
    fields = ["starttime"]
    output_mode = "complete"
    settings = SMALL_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = StoredTable(
            spark, f"{folder}/hours", "hour_of_day int, trips bigint"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return times.trips_per_hour(df)


def _get_first_rides(rides: DataFrame) -> DataFrame:
    return times.first_rides(rides.select(*BIKE_TRIPS.types))


class FirstRides(MergingJob):
    """Maintains each day's earliest ride, replacing it whenever an earlier one arrives.

    Only one ride is stored per day, so late data can be accepted indefinitely.
    """

    feed = BIKE_TRIPS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = StoredTable(
            spark, f"{folder}/first-rides", _FIRST_RIDE_SCHEMA, _get_first_rides
        )


def _aggregate_by_day(df: DataFrame) -> DataFrame:
    return df.groupBy("ride_date").agg(
        F.min("ride").alias("ride"), F.max("last").alias("last")
    )


class FinalizedFirstRides(MergingJob):
    """Emits each day's earliest ride once, when the day closes, then evicts the day from state.

    The stream time is the latest accepted start time. A day closes once the stream time passes
    its end by `patience` (the allowed lateness); rides for that day in later batches are dropped.
    `table` holds only the open days.

    With a plain watermark, one mistyped year would close every open day. To prevent this, the
    stream time never advances across a gap of more than `max_gap_days` without rides, and rides
    beyond such a gap go to `quarantine`. The gap check starts at the first batch's median date.
    Processing time is never used.
    """

    feed = BIKE_TRIPS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patience: str = "6 hours",
        max_gap_days: int = 14,
    ):
        super().__init__(spark, folder)
        self.patience = patience
        self.max_gap_days = max_gap_days
        ride_type = f"struct<started_at timestamp_ntz, {BIKE_TRIPS.schema}>"
        schema = f"ride_date date, ride {ride_type}, last timestamp_ntz"
        self.table = StoredTable(spark, f"{folder}/open-days", schema)
        self.closed = StoredTable(spark, f"{folder}/closed-days", _FIRST_RIDE_SCHEMA)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", BIKE_TRIPS.schema)

    def _last_plausible_day(
        self, rides: DataFrame, open_days: DataFrame
    ) -> date | None:
        """Return the latest date reachable from the stream time with no gap over `max_gap_days`.

        Only one row per day is collected to the driver.
        """
        daily_counts = sorted(rides.groupBy("ride_date").count().collect())
        max_date = open_days.agg(F.max("ride_date")).first()[0]
        rows_to_median = 0 if max_date else sum(count for _, count in daily_counts) / 2
        for day, count in daily_counts:
            if rows_to_median > 0 or 0 < (day - max_date).days <= self.max_gap_days:
                max_date = day
            rows_to_median -= count
        return max_date

    def transform(self, df: DataFrame) -> DataFrame:
        rides = times.with_start_time(times.blanks_to_null(df))
        return rides.withColumn("ride_date", F.to_date("started_at"))

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        open_days = self.table.read()
        is_plausible = F.col("ride_date") <= F.lit(
            self._last_plausible_day(batch_df, open_days)
        )
        self.quarantine.add(
            batch_df.filter(~is_plausible).select(*BIKE_TRIPS.types), batch_name
        )

        day_end = F.date_add("ride_date", 1).cast("timestamp_ntz")
        closes_at = day_end + F.expr(f"INTERVAL '{self.patience}'")
        is_open = F.coalesce(
            closes_at > open_days.agg(F.max("last")).scalar(), F.lit(True)
        )
        ride = F.struct("started_at", *BIKE_TRIPS.types).alias("ride")
        valid_df = batch_df.filter(is_plausible & is_open).select(
            "ride_date", ride, "started_at"
        )
        daily_df = _aggregate_by_day(open_days.union(valid_df))
        daily_df = daily_df.withColumn(
            "clock", F.max("last").over(Window.partitionBy())
        ).persist()
        try:
            is_closed = closes_at <= F.col("clock")
            closed_df = (
                daily_df.filter(is_closed)
                .select("ride_date", "ride.*")
                .drop("started_at")
            )
            self.closed.add(closed_df, batch_name)
            self.table.replace(daily_df.filter(~is_closed).drop("clock"), batch_name)
        finally:
            daily_df.unpersist()

    def result(self) -> DataFrame:
        return self.closed.read()


def _get_latest_events(events: DataFrame) -> DataFrame:
    return latest_per_key(events, ["bikeid"], ["last_seen_at", FILE_PLACE])


class LatestBikeLocations(MergingJob):
    """Maintains each bike's latest dock or undock event from a raw CSV log without line numbers.

    Timestamp ties are won by the later file name, then the later line, regardless of arrival order.
    """

    feed = DOCK_EVENTS
    fields = ["event_time", "bikeid", "station_id", "event_kind", FILE_PLACE]
    usual_format = "csv"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "bikeid bigint, is_out boolean, station_id bigint, last_seen_at timestamp_ntz,"
            f" {FILE_PLACE} {FILE_POSITION_TYPE}"
        )
        self.table = StoredTable(spark, f"{folder}/bikes", schema, _get_latest_events)

    def transform(self, df: DataFrame) -> DataFrame:
        return load.filter_valid_events(df.filter("bikeid is not null")).select(
            "bikeid",
            (F.col("event_kind") == "undock").alias("is_out"),
            "station_id",
            F.col("event_time").alias("last_seen_at"),
            FILE_PLACE,
        )

    def result(self) -> DataFrame:
        return self.table.read().drop(FILE_PLACE)

"""Concurrent bike usage metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.functions.parsing import recode
from citytally.operators import running_level
from citytally.plans.bikes.times import with_times

EVENT_FIELDS = ["line_no", "event_time", "event_kind"]
INTERVAL_FIELDS = ["starttime", "stoptime"]

# Change in the number of bikes in use for each event kind.
EVENT_DELTAS = {"undock": 1, "dock": -1}


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep pick-up and drop-off events with a non-null timestamp."""
    is_known_kind = F.col("event_kind").isin(list(EVENT_DELTAS))
    return events.filter(F.col("event_time").isNotNull() & is_known_kind)


def events_to_changes(events: DataFrame, *keys: str) -> DataFrame:
    """Return the `time`, feed `sequence` and `net` change of each valid dock event."""
    return filter_valid_events(events).select(
        *keys,
        F.col("event_time").alias("time"),
        F.col("line_no").alias("sequence"),
        recode("event_kind", EVENT_DELTAS).alias("net"),
    )


def trips_to_changes(trips: DataFrame) -> DataFrame:
    """Return the `net` change in active trips (starts minus stops) at each `time`."""
    return running_level.interval_changes(with_times(trips), "started_at", "stopped_at")


def compute_peak_bikes_in_use(events: DataFrame) -> DataFrame:
    """Compute the `peak` number of bikes in use, counting from 0 at the start of the dock log."""
    return running_level.compute_peak_level(
        running_level.summarise_events(events_to_changes(events))
    )


def compute_peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute the `peak` number of concurrent trips. Back-to-back trips do not overlap."""
    return running_level.compute_peak_level(
        running_level.summarise_instants(trips_to_changes(trips))
    )


def compute_daily_load(events: DataFrame) -> DataFrame:
    """Compute daily `opening`, `peak` and `closing` bikes in use. The count is never reset."""
    daily_summaries = running_level.summarise_events(events_to_changes(events))
    return running_level.compute_daily_levels(daily_summaries).withColumnRenamed(
        "day", "event_date"
    )


def compute_station_requirements(events: DataFrame) -> DataFrame:
    """Compute the inventory each station needed at midnight to not run empty or full that day.

    `bikes_needed` is the peak cumulative excess of pick-ups over drop-offs, `free_docks_needed` is
    the reverse, and `net_outflow` is the day's pick-ups minus its drop-offs.
    """
    changes = events_to_changes(
        events.filter(F.col("station_id").isNotNull()), "station_id"
    )
    return running_level.summarise_events(changes, ["station_id"]).select(
        "station_id",
        F.col("day").alias("event_date"),
        F.col("highest").alias("bikes_needed"),
        (-F.col("lowest")).alias("free_docks_needed"),
        F.col("net").alias("net_outflow"),
    )

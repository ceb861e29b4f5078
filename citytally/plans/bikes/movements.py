"""Bike movements derived from each bike's consecutive events or trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.operators.sequences import with_previous
from citytally.plans.bikes.load import filter_valid_events
from citytally.plans.bikes.times import with_start_time, with_times
from citytally.sources.scratch import checkpoint


def reconstruct_rides(events: DataFrame) -> DataFrame:
    """Return one ride for each pick-up immediately followed by a drop-off of the same bike."""
    bike_events = filter_valid_events(events).filter(F.col("bikeid").isNotNull())
    bike_events = bike_events.withColumn(
        "picked_up", F.col("event_kind") == "undock"
    ).drop("event_kind")
    return (
        with_previous(
            bike_events,
            ["bikeid"],
            ["event_time", "line_no"],
            ["station_id", "picked_up"],
        )
        .filter(F.col("previous.picked_up") & ~F.col("picked_up"))
        .select(
            F.col("previous.line_no").alias("undock_line_no"),
            "bikeid",
            F.col("previous.event_time").alias("started_at"),
            F.col("event_time").alias("stopped_at"),
            F.col("previous.station_id").alias("start_station_id"),
            F.col("station_id").alias("end_station_id"),
        )
    )


def count_relocations(trips: DataFrame) -> DataFrame:
    """Count relocations (`moves`) and distinct `bikes` per origin and destination station.

    A relocation is inferred when a bike's trip starts at a different station from where its
    previous trip ended. Trips are deduplicated by bike and start time, keeping the first in the feed.
    """
    station_columns = ["start_station_id", "end_station_id"]
    # Slicing scans its input twice, so checkpoint the parsed and deduplicated trips.
    distinct_trips = checkpoint(
        with_start_time(trips.filter(F.col("bikeid").isNotNull()))
        .groupBy("bikeid", "started_at")
        .agg(*(F.min_by(name, "line_no").alias(name) for name in station_columns))
    )
    from_station = F.col("previous.end_station_id")
    to_station = F.col("start_station_id")
    return (
        with_previous(distinct_trips, ["bikeid"], ["started_at"], ["end_station_id"])
        .filter(from_station != to_station)
        .groupBy(
            from_station.alias("from_station_id"), to_station.alias("to_station_id")
        )
        .agg(F.count("*").alias("moves"), F.count_distinct("bikeid").alias("bikes"))
    )


def compare_feeds(trips: DataFrame, events: DataFrame) -> DataFrame:
    """Count the rides per `ride_date` that are `in_both` feeds, `only_in_trips` or `only_in_log`.

    Rides are matched and deduplicated by bike, start time and stop time.
    """
    ride_keys = ["bikeid", "started_at", "stopped_at"]
    trip_rides = (
        with_times(trips).select(ride_keys).dropna().withColumn("is_trip", F.lit(True))
    )
    log_rides = (
        reconstruct_rides(events).select(ride_keys).withColumn("is_trip", F.lit(False))
    )
    in_trips = F.col("in_trips")
    in_log = F.col("in_log")
    return (
        trip_rides.union(log_rides)
        .groupBy(ride_keys)
        .agg(
            F.bool_or("is_trip").alias("in_trips"),
            F.bool_or(~F.col("is_trip")).alias("in_log"),
        )
        .groupBy(F.to_date("started_at").alias("ride_date"))
        .agg(
            F.count_if(in_trips & in_log).alias("in_both"),
            F.count_if(~in_log).alias("only_in_trips"),
            F.count_if(~in_trips).alias("only_in_log"),
        )
    )

"""Bike-share queries over a directory of archived tables."""

from pyspark.sql import DataFrame, SparkSession

from citytally.plans.bikes import arrivals, jobs, load, movements, stations, times
from citytally.sources.feeds import BIKE_TRIPS, DOCK_EVENTS, TRIP_ARRIVALS
from citytally.sources.replay import stage_csv_files
from citytally.sources.scratch import make_scratch_path


def hour_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count trips by start hour."""
    return jobs.count_trips_per_hour(
        spark, stage_csv_files(spark, sf_dir, BIKE_TRIPS, ["starttime"])
    )


def weekday_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count trips by start weekday and hour."""
    return times.count_trips_per_weekday_hour(BIKE_TRIPS.read(spark, sf_dir))


def first_ride_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full record of each day's earliest ride."""
    csv_path = stage_csv_files(spark, sf_dir, BIKE_TRIPS)
    return jobs.write_first_rides(
        spark, csv_path, make_scratch_path(spark, "first-rides")
    )


def approx_trip_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile trip duration per start station."""
    return times.compute_duration_quantiles(BIKE_TRIPS.read(spark, sf_dir))


def peak_from_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the peak number of bikes in use from the dock log."""
    return jobs.find_event_peak(
        spark, stage_csv_files(spark, sf_dir, DOCK_EVENTS, load.EVENT_FIELDS)
    )


def peak_from_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the peak number of concurrent trips from their start and stop times."""
    return jobs.find_trip_peak(
        spark, stage_csv_files(spark, sf_dir, BIKE_TRIPS, load.INTERVAL_FIELDS)
    )


def daily_peak_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily peak number of bikes in use, carrying the count across midnight."""
    return load.compute_daily_load(DOCK_EVENTS.read(spark, sf_dir))


def station_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the trips that start or end at each station."""
    csv_path = stage_csv_files(spark, sf_dir, BIKE_TRIPS, stations.STATION_FIELDS)
    return jobs.count_station_trips(spark, csv_path)


def busy_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the stations where more than 1000 trips start or end."""
    csv_path = stage_csv_files(spark, sf_dir, BIKE_TRIPS, stations.STATION_FIELDS)
    return jobs.count_station_trips(spark, csv_path, more_than=1000)


def station_pair_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count trips per station pair, regardless of direction."""
    csv_path = stage_csv_files(spark, sf_dir, BIKE_TRIPS, stations.STATION_FIELDS)
    return jobs.count_station_pairs(spark, csv_path)


def top_station_per_gender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the station with the most pick-ups by subscribers of each gender."""
    csv_path = stage_csv_files(spark, sf_dir, BIKE_TRIPS, stations.PICKUP_FIELDS)
    return jobs.find_top_stations(spark, csv_path)


def station_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score stations by the long-run distribution of bikes across them."""
    return stations.rank_stations(BIKE_TRIPS.read(spark, sf_dir))


def rides_from_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct rides from the dock log by pairing each pick-up with the bike's drop-off."""
    return movements.reconstruct_rides(DOCK_EVENTS.read(spark, sf_dir))


def bike_relocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often bikes were moved between stations without a recorded trip."""
    return movements.count_relocations(BIKE_TRIPS.read(spark, sf_dir))


def station_daily_needs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the bikes and free docks each station needed at the start of each day."""
    return load.compute_station_requirements(DOCK_EVENTS.read(spark, sf_dir))


def ride_feed_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the trip feed with the dock log, counting matched and unmatched rides per day."""
    return movements.compare_feeds(
        BIKE_TRIPS.read(spark, sf_dir), DOCK_EVENTS.read(spark, sf_dir)
    )


def ride_arrival_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count on-time, late, implausible and unreadable live ride records per arrival date."""
    return arrivals.count_arrival_outcomes(TRIP_ARRIVALS.read(spark, sf_dir))

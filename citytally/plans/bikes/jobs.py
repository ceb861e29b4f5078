"""Bike-share jobs that read CSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.plans.bikes import load, stations, times
from citytally.sources.csv_files import CELLS, to_csv_line, read_feed
from citytally.sources.feeds import BIKE_TRIPS, DOCK_EVENTS
from citytally.sources.filesystem import FileSystemClient
from citytally.sources.scratch import materialize


def count_trips_per_hour(
    spark: SparkSession,
    path: str,
    *,
    multi_line: bool = True,
    time_format: str | None = None,
) -> DataFrame:
    """Count trips by start hour."""
    options = {"multi_line": multi_line, "time_format": time_format}
    return times.trips_per_hour(
        read_feed(spark, path, BIKE_TRIPS, ["starttime"], **options)
    )


def write_first_rides(
    spark: SparkSession,
    path: str,
    output_folder: str,
    *,
    multi_line: bool = True,
    time_format: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write each day's earliest trip as a CSV line, ordered by date.

    Each line contains exactly the fields of the input record, regardless of its schema. Returns
    each `ride_date` with that record's feed columns.
    """
    optional_columns = [name for name in BIKE_TRIPS.types if name != "starttime"]
    options = {
        "multi_line": multi_line,
        "time_format": time_format,
        "optional": optional_columns,
    }
    trips = read_feed(spark, path, BIKE_TRIPS, [*BIKE_TRIPS.types, CELLS], **options)
    with FileSystemClient(spark).publishing(
        output_folder, overwrite=overwrite
    ) as staging_path:
        rides = materialize(times.first_rides(trips), "first-rides")
        rides.orderBy("ride_date").select(to_csv_line(F.col(CELLS))).write.text(
            staging_path
        )
    return rides.drop(CELLS)


def find_event_peak(
    spark: SparkSession,
    path: str,
    *,
    multi_line: bool = True,
    time_format: str | None = None,
) -> DataFrame:
    """Find the peak number of bikes in use from a dock log."""
    options = {"multi_line": multi_line, "time_format": time_format}
    events = read_feed(spark, path, DOCK_EVENTS, load.EVENT_FIELDS, **options)
    # The running count scans the events twice, so materialize them to avoid reparsing.
    return load.compute_peak_bikes_in_use(
        materialize(load.filter_valid_events(events), "events")
    )


def find_trip_peak(
    spark: SparkSession,
    path: str,
    *,
    multi_line: bool = True,
    time_format: str | None = None,
) -> DataFrame:
    """Find the peak number of concurrent trips."""
    options = {"multi_line": multi_line, "time_format": time_format}
    return load.compute_peak_concurrent_trips(
        read_feed(spark, path, BIKE_TRIPS, load.INTERVAL_FIELDS, **options)
    )


def count_station_trips(
    spark: SparkSession, path: str, *, more_than: int = 0, multi_line: bool = True
) -> DataFrame:
    """Count the trips that start or end at each station, keeping counts above `more_than`."""
    trips = read_feed(
        spark, path, BIKE_TRIPS, stations.STATION_FIELDS, multi_line=multi_line
    )
    return stations.find_stations_above_threshold(trips, more_than)


def count_station_pairs(
    spark: SparkSession, path: str, *, multi_line: bool = True
) -> DataFrame:
    """Count trips per station pair, regardless of direction."""
    trips = read_feed(
        spark, path, BIKE_TRIPS, stations.STATION_FIELDS, multi_line=multi_line
    )
    return stations.count_trips_per_station_pair(trips)


def find_top_stations(
    spark: SparkSession, path: str, *, multi_line: bool = True
) -> DataFrame:
    """Find the station with the most pick-ups by subscribers of each gender."""
    trips = read_feed(
        spark, path, BIKE_TRIPS, stations.PICKUP_FIELDS, multi_line=multi_line
    )
    return stations.get_top_start_station_per_gender(trips)

"""Trip start time and duration metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citytally.functions.parsing import clock_time, empty_to_null, seconds_between
from citytally.operators.ranking import earliest_per_key
from citytally.operators.validation import (
    with_column_computed_once,
    with_required_column,
)


def with_start_time(trips: DataFrame) -> DataFrame:
    """Parse `starttime` into the wall-clock timestamp `started_at`, dropping unparseable rows."""
    return with_required_column(trips, "started_at", clock_time("starttime"))


def with_times(trips: DataFrame) -> DataFrame:
    """Add `started_at` and `stopped_at` timestamps. Unparseable values become null."""
    trips_with_start = with_column_computed_once(
        trips, "started_at", clock_time("starttime")
    )
    return with_column_computed_once(
        trips_with_start, "stopped_at", clock_time("stoptime")
    )


def trips_per_hour(trips: DataFrame) -> DataFrame:
    """Count trips by start hour (`hour_of_day`). Supports batch and streaming input."""
    hour = F.hour("started_at").alias("hour_of_day")
    return with_start_time(trips).groupBy(hour).agg(F.count("*").alias("trips"))


def count_trips_per_weekday_hour(trips: DataFrame) -> DataFrame:
    """Count trips per `day_of_week` (Monday is 0) and hour, and add each weekday's total."""
    weekday = F.weekday("started_at").alias("day_of_week")
    return (
        with_start_time(trips)
        .groupBy(weekday, F.hour("started_at").alias("hour_of_day"))
        .agg(F.count("*").alias("trips"))
        .withColumn(
            "weekday_trips", F.sum("trips").over(Window.partitionBy("day_of_week"))
        )
    )


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, matching the result of a CSV round trip."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: empty_to_null(name) for name in string_cols})


def first_rides(trips: DataFrame) -> DataFrame:
    """Return the earliest trip record for each `ride_date`, breaking ties by lowest `line_no`.

    Supports batch and streaming input.
    """
    dated_trips = with_start_time(trips).withColumn(
        "ride_date", F.to_date("started_at")
    )
    earliest_trips = earliest_per_key(
        dated_trips, ["ride_date"], ["started_at", "line_no"]
    )
    return blanks_to_null(earliest_trips.select("ride_date", *trips.columns))


def compute_duration_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Compute trip counts and approximate duration percentiles (`pNN_seconds`) per start station.

    The relative rank error is at most 1 / `accuracy`.
    """
    duration = seconds_between(F.col("started_at"), F.col("stopped_at"))
    quantiles = F.percentile_approx("seconds", [p / 100 for p in percentiles], accuracy)
    return (
        with_times(trips.filter(F.col("start_station_name") != ""))
        .select(F.col("start_station_name").alias("station"), duration.alias("seconds"))
        .filter(F.col("seconds") > 0)
        .groupBy("station")
        .agg(F.count("*").alias("trips"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{p}_seconds": F.get("quantiles", i) for i, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )

"""Arrival latency audit for the live ride feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.functions.parsing import (
    clock_time,
    normalize_timestamp_format,
    seconds_between,
)
from citytally.operators.validation import with_column_computed_once

US_TIME_FORMAT = "M/d/yyyy H:mm"


def count_arrival_outcomes(
    arrivals: DataFrame, *, allowed_lateness_hours: int = 6, max_age_days: int = 30
) -> DataFrame:
    """Count `records` per `arrival_date` by how a stream with daily windows would classify them.

    A record is `unreadable` if its start time cannot be parsed, and `implausible` if that time is
    after its arrival or more than `max_age_days` before it. Any other record is `late` if it
    arrived at least `allowed_lateness_hours` after the end of its day, and `on_time` otherwise.
    """
    started_at = F.col("started_at")
    arrived_at = F.col("arrived_at")
    seconds_since_midnight = seconds_between(
        F.to_date(started_at).cast("timestamp_ntz"), arrived_at
    )
    is_too_old = seconds_between(started_at, arrived_at) > max_age_days * 86_400
    outcome = (
        F.when(started_at.isNull(), "unreadable")
        .when((started_at > arrived_at) | is_too_old, "implausible")
        .when(seconds_since_midnight >= (24 + allowed_lateness_hours) * 3600, "late")
        .otherwise("on_time")
    )
    parsed_start = clock_time(normalize_timestamp_format("starttime", US_TIME_FORMAT))
    classified_df = with_column_computed_once(
        arrivals, "started_at", parsed_start
    ).withColumn("outcome", outcome)
    outcomes = ("on_time", "late", "implausible", "unreadable")
    return classified_df.groupBy(F.to_date(arrived_at).alias("arrival_date")).agg(
        F.count("*").alias("records"),
        *(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes),
    )

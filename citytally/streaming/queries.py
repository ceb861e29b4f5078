"""Queries that replay a folder of archived tables through the streaming jobs.

Each table is replayed in a few chunks. The job stops after each chunk and resumes from its
checkpoint for the next, as it would when run by a scheduler.
"""

from pyspark.sql import DataFrame, SparkSession

from citytally.plans.census.tree import fit_on_full_dataset
from citytally.session import estimate_partition_count
from citytally.sources.feeds import CENSUS_PEOPLE, STREET_SEGMENTS
from citytally.sources.replay import replay_in_order, replay_raw_log
from citytally.sources.scratch import make_scratch_path
from citytally.streaming.base import StreamJob
from citytally.streaming.bikes import (
    LatestBikeLocations,
    FinalizedFirstRides,
    FirstRides,
    HourHistogram,
    TripIngest,
)
from citytally.streaming.census import CensusScoring
from citytally.streaming.mail import ReciprocalPairs
from citytally.streaming.parking import SegmentYearCounts
from citytally.streaming.peaks import EventPeak, TripPeak
from citytally.streaming.sales import SalesSummary
from citytally.streaming.transit import LineStatus

# Maps the raw dock log's headers to column names.
_DOCK_LOG_HEADERS = {
    "time": "event_time",
    "bikeid": "bikeid",
    "station_id": "station_id",
    "event": "event_kind",
}


def _replay_job(job: StreamJob, sf_dir: str, file_format: str = "parquet") -> DataFrame:
    inbox = make_scratch_path(job.spark, "inbox")
    source_df = job.feed.read(job.spark, sf_dir)
    partitions = estimate_partition_count(job.spark, job.feed.size(job.spark, sf_dir))
    for _ in replay_in_order(source_df, job.columns, inbox, file_format=file_format):
        job.catch_up(inbox, file_format=file_format, partitions=partitions)
    return job.result()


def stream_ingest_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest trips from a stream of CSV files into a typed table, exactly once."""
    return _replay_job(
        TripIngest(spark, make_scratch_path(spark, "trip-ingest")), sf_dir, "csv"
    )


def stream_hour_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute running trip counts per hour of the day."""
    return _replay_job(
        HourHistogram(spark, make_scratch_path(spark, "hour-histogram")), sf_dir
    )


def stream_first_ride_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's earliest ride, updated whenever an earlier one arrives late."""
    return _replay_job(
        FirstRides(spark, make_scratch_path(spark, "first-rides")), sf_dir
    )


def stream_closed_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first ride of each closed day, ignoring rides that arrived after it closed."""
    return _replay_job(
        FinalizedFirstRides(spark, make_scratch_path(spark, "closed-days")), sf_dir
    )


def stream_bike_whereabouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each bike's last known station and whether it is in use, from the raw dock log."""
    job = LatestBikeLocations(spark, make_scratch_path(spark, "whereabouts"))
    inbox = make_scratch_path(spark, "inbox")
    for _ in replay_raw_log(job.feed.read(spark, sf_dir), _DOCK_LOG_HEADERS, inbox):
        job.catch_up(inbox)
    return job.result()


def stream_peak_from_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the peak number of bikes in use from a stream of dock events."""
    return _replay_job(EventPeak(spark, make_scratch_path(spark, "event-peak")), sf_dir)


def stream_peak_from_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the peak number of concurrent rides from a stream of trips."""
    return _replay_job(TripPeak(spark, make_scratch_path(spark, "trip-peak")), sf_dir)


def stream_sales_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute distinct customers and exact revenue per product from a stream of purchases."""
    return _replay_job(
        SalesSummary(spark, make_scratch_path(spark, "sales-summary")), sf_dir
    )


def stream_segment_year_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally count tickets per street segment and year."""
    segments = STREET_SEGMENTS.read(spark, sf_dir)
    return _replay_job(
        SegmentYearCounts(spark, make_scratch_path(spark, "segments"), segments), sf_dir
    )


def stream_line_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each transit line's current status from a stream of updates."""
    return _replay_job(
        LineStatus(spark, make_scratch_path(spark, "line-status")), sf_dir
    )


def stream_reciprocal_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return staff pairs, each emitted as soon as mail has been seen in both directions."""
    return _replay_job(
        ReciprocalPairs(spark, make_scratch_path(spark, "reciprocal-pairs")), sf_dir
    )


def stream_census_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the category of each incoming record with a saved and reloaded decision tree."""
    model_path = make_scratch_path(spark, "census-tree")
    fit_on_full_dataset(CENSUS_PEOPLE.read(spark, sf_dir)).save(model_path)
    return _replay_job(
        CensusScoring(spark, make_scratch_path(spark, "scoring"), model_path), sf_dir
    )

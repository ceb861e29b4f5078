"""Streaming job registry and runner for the command line."""

from pyspark.sql import DataFrame, SparkSession

from citytally.sources.csv_files import read_feed
from citytally.sources.feeds import STREET_SEGMENTS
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

_CSV_OPTIONS = ("headings", "multi_line", "time_format")

STREAM_JOBS = {
    "trip-ingest": TripIngest,
    "hour-histogram": HourHistogram,
    "first-rides": FirstRides,
    "closed-days": FinalizedFirstRides,
    "bike-whereabouts": LatestBikeLocations,
    "event-peak": EventPeak,
    "trip-peak": TripPeak,
    "sales-summary": SalesSummary,
    "segment-counts": SegmentYearCounts,
    "line-status": LineStatus,
    "reciprocal-pairs": ReciprocalPairs,
    "census-scoring": CensusScoring,
}


def run_stream(
    spark: SparkSession,
    name: str,
    inbox: str,
    folder: str,
    *,
    file_format: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    partitions: int | None = None,
    segments_file: str | None = None,
    **job_options,
) -> DataFrame:
    """Run a streaming job over the files in `inbox`, resuming from the checkpoint in `folder`.

    Without an `interval`, process all available files, then stop and return the result.
    """
    if segments_file:
        job_options["segments"] = read_feed(spark, segments_file, STREET_SEGMENTS)
    csv_options = {
        key: job_options.pop(key) for key in _CSV_OPTIONS if key in job_options
    }
    job = STREAM_JOBS[name](spark, folder, **job_options)
    job.start(
        inbox,
        file_format=file_format,
        files_per_batch=files_per_batch,
        interval=interval,
        partitions=partitions,
        **csv_options,
    ).awaitTermination()
    return job.result()

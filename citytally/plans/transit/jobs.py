"""Transit jobs that read text files with one status update per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.plans.transit.status import count_delay_mentions, explode_updates
from citytally.sources.numbering import number_records
from citytally.sources.text_files import read_lines


def _read_updates(spark: SparkSession, path: str) -> DataFrame:
    return read_lines(spark, path).select(F.col("line").alias("status_text"))


def list_delayed_lines(spark: SparkSession, path: str) -> DataFrame:
    """List the transit lines reported as delayed, with their mention counts."""
    return count_delay_mentions(_read_updates(spark, path))


def expand_status_lines(spark: SparkSession, path: str) -> DataFrame:
    """Explode combined updates into one row per transit line, preserving input order."""
    updates = number_records([_read_updates(spark, path)], "line_no", start=1)
    return explode_updates(updates).orderBy("line_no", "place")

"""Transit report queries over a directory of archived tables."""

from pyspark.sql import DataFrame, SparkSession

from citytally.plans.transit import status
from citytally.sources.feeds import SERVICE_UPDATES


def delayed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count delay mentions for each transit line reported as delayed."""
    return status.count_delay_mentions(SERVICE_UPDATES.read(spark, sf_dir))


def expand_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each combined update into one row per transit line, with its list position."""
    return status.explode_updates(SERVICE_UPDATES.read(spark, sf_dir))


def delay_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each line's consecutive delay reports into episodes with start and end times."""
    return status.find_delay_periods(SERVICE_UPDATES.read(spark, sf_dir))

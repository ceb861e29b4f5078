"""SparkSession creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs rerun the same plans; a larger cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
BYTES_PER_PARTITION = 128 * 2**20
_MAX_PARTITIONS = 100_000


def build_session(
    app_name: str = "citytally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults. If `master` is unset, spark-submit sets it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def estimate_partition_count(spark: SparkSession, input_bytes: int) -> int:
    """Estimate the partition count needed to use every core and keep partitions small."""
    partitions_by_size = input_bytes // BYTES_PER_PARTITION
    return min(
        max(partitions_by_size, spark.sparkContext.defaultParallelism, 2),
        _MAX_PARTITIONS,
    )


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the initial shuffle partition count to fit the input, unless set explicitly.

    Adaptive query execution coalesces small partitions but cannot split those of an aggregation.
    """
    is_configured = any(
        spark.conf.get(key, None)
        for key in (_INITIAL_PARTITIONS_KEY, _SHUFFLE_PARTITIONS_KEY)
    )
    num_partitions = estimate_partition_count(spark, input_bytes)
    if not is_configured and num_partitions > int(
        spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, str(num_partitions))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

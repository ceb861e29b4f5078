"""Working data in the shared folder that the cluster names in `spark.checkpoint.dir`.

Everything written here outlives the executor that wrote it, so a job that loses executors
rereads it instead of starting over.
"""

import tempfile
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citytally.sources.filesystem import FileSystemClient
from citytally.sources.parquet_files import write_table

_FIELD_BYTES = 16
_app_scratch_folders: dict[str, str] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="citytally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    parent = get_checkpoint_folder(spark)
    if parent not in _app_scratch_folders:
        folder = f"{parent}/citytally-{uuid4().hex}"
        FileSystemClient(spark).create_temporary_folder(folder)
        _app_scratch_folders[parent] = folder
    return f"{_app_scratch_folders[parent]}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage and replaces Spark's size estimate with the actual file size,
    so downstream joins broadcast the table only if it really is small.
    """
    return write_table(df, make_scratch_path(df.sparkSession, prefix))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


class CheckpointResult(NamedTuple):
    """A checkpointed DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    row_count: int
    size_bytes: int
    figures: dict[str, Any]


def checkpoint_with_metrics(df: DataFrame, **aggregates: Column) -> CheckpointResult:
    """Checkpoint a flat DataFrame, collecting row count, size and `aggregates` in the same pass."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    fixed_bytes = F.lit(_FIELD_BYTES * len(df.columns))
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in string_cols), fixed_bytes
    )
    aggregates = {"_rows": F.count("*"), "_bytes": F.sum(row_bytes), **aggregates}
    observation = Observation()
    metric_cols = (aggregate.alias(name) for name, aggregate in aggregates.items())
    saved_df = checkpoint(df.observe(observation, *metric_cols))
    metrics = dict(observation.get)
    return CheckpointResult(
        saved_df, metrics.pop("_rows"), metrics.pop("_bytes") or 0, metrics
    )

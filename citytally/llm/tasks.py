"""Helpers for running Arrow code in Spark tasks and materializing intermediate results."""

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.functions import ColumnOrName
from citytally.session import session_settings
from citytally.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]
Built = TypeVar("Built")

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured; working arrays take 30x that size."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "2m")


def sanitize_text(column: ColumnOrName) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same names."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def apply_arrow_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    return_type: str,
    *inputs: ColumnOrName
) -> Column:
    """Apply `function` to the input columns as an Arrow UDF."""
    limit_arrow_batch_size(spark)
    udf = F.arrow_udf(lambda *arrays: function(*arrays), return_type)
    # Mark as nondeterministic, or the optimizer duplicates the call in every filter on its result.
    return udf.asNondeterministic()(*inputs)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `function` to each partition's iterator of Arrow record batches."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(function, schema)


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable[..., Built], *model: Any
) -> Callable[[], Built]:
    """Broadcast a bounded-size model and return a getter that tasks call for `factory(*model)`.

    Each Python worker builds the object lazily and reuses it, including its caches, across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"model": model})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["model"])
        return cache["built"]

    return get_or_build


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared scratch directory and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return materialize(df, label)


def bounded_sample(df: DataFrame, key: str, row_count: int, limit: int) -> DataFrame:
    """Sample at most `limit` of `row_count` rows by hashing `key`, independent of partitioning."""
    key_hash = F.xxhash64(key)
    # Prefilter so that each partition does not send its own `limit` rows to the final merge.
    candidates = df.filter(F.pmod(key_hash, F.lit(max(row_count, 1))) < 2 * limit)
    return candidates.orderBy(key_hash).limit(limit)

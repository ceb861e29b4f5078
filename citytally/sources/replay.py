"""Replay archived tables through the file ingestion jobs.

A backfill should take the same code path as the daily run. These functions stage an archived
table, row for row, in its feed's original delivery format.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.sources.csv_files import WRITE_OPTIONS, write_csv
from citytally.sources.feeds import DOCUMENTS, Feed
from citytally.sources.filesystem import FileSystemClient
from citytally.sources.scratch import make_scratch_path
from citytally.sources.text_files import write_texts

NUM_BATCHES = 3
MIN_ROWS_PER_FILE = 20_000
MAX_ROWS_PER_FILE = 1_000_000


def _choose_rows_per_file(spark: SparkSession, row_count: int) -> int:
    """Choose a row count that targets one file per core, clamped to the per-file limits."""
    rows_per_core = ceil(row_count / spark.sparkContext.defaultParallelism)
    return min(max(rows_per_core, MIN_ROWS_PER_FILE), MAX_ROWS_PER_FILE)


def _write_batches(
    df: DataFrame, output_dir: str, file_format: str, rows_per_batch: int
) -> None:
    options = {**WRITE_OPTIONS, "header": True} if file_format == "csv" else {}
    options["maxRecordsPerFile"] = _choose_rows_per_file(
        df.sparkSession, rows_per_batch
    )
    df.write.save(output_dir, file_format, partitionBy="delivery", **options)


def stage_csv_files(
    spark: SparkSession, data_dir: str, feed: Feed, columns: Sequence[str] | None = None
) -> str:
    """Stage a table as multiple CSV files with headers and return their directory."""
    df = feed.read(spark, data_dir).select(*(columns or feed.types))
    staging_dir = make_scratch_path(spark, feed.name)
    row_count = df.count()
    rows_per_file = min(_choose_rows_per_file(spark, row_count), ceil(row_count / 2))
    write_csv(df, staging_dir, rows_per_file=rows_per_file)
    return staging_dir


def stage_csv_batches(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    columns: Sequence[str],
    *,
    named_by: str,
) -> str:
    """Stage a table in an inbox as CSV files with headers, one directory per `named_by` value."""
    df = feed.read(spark, data_dir).select(*columns, F.md5(named_by).alias("delivery"))
    inbox = make_scratch_path(spark, feed.name)
    rows_per_batch = df.groupBy("delivery").count().agg(F.avg("count")).first()[0]
    _write_batches(df, inbox, "csv", ceil(rows_per_batch or 0))
    return inbox


def stage_text_files(spark: SparkSession, data_dir: str) -> str:
    """Stage the documents as plain text files and return their directory."""
    staging_dir = make_scratch_path(spark, DOCUMENTS.name)
    write_texts(DOCUMENTS.read(spark, data_dir), "text", staging_dir)
    return staging_dir


def _compute_batch_bounds(df: DataFrame, num_batches: int) -> tuple[list[int], int]:
    """Return the bounds of equal-width sequence number ranges, and the total row count."""
    sequence_col = df.columns[0]
    low, high, row_count = df.agg(
        F.min(sequence_col), F.max(sequence_col), F.count("*")
    ).first()
    low, high = (low, high) if row_count else (0, 0)
    return [
        low + (high - low + 1) * i // num_batches for i in range(num_batches + 1)
    ], row_count


def split_into_batches(
    df: DataFrame, num_batches: int = NUM_BATCHES
) -> Iterator[tuple[str, DataFrame]]:
    """Yield named batches covering consecutive ranges of the sequence number (the first column)."""
    bounds, _ = _compute_batch_bounds(df, num_batches)
    for batch_index, (start, stop) in enumerate(pairwise(bounds)):
        yield f"delivery-{batch_index}", df.filter(
            F.col(df.columns[0]).between(start, stop - 1)
        )


def replay_in_order(
    df: DataFrame,
    columns: Sequence[str],
    inbox: str,
    *,
    file_format: str = "parquet",
    num_batches: int = NUM_BATCHES,
) -> Iterator[str]:
    """Replay `columns` into `inbox` one batch at a time, yielding each new directory.

    Batches cover the same ranges as in `split_into_batches`.
    """
    spark = df.sparkSession
    bounds, row_count = _compute_batch_bounds(df, num_batches)
    staging_dir = make_scratch_path(spark, "outbox")
    if row_count:
        sequence_col = F.col(df.columns[0])
        batch_col = sum(
            ((sequence_col >= start).cast("int") for start in bounds[1:-1]), F.lit(0)
        )
        batched_df = df.select(*columns, batch_col.alias("delivery"))
        _write_batches(
            batched_df, staging_dir, file_format, ceil(row_count / num_batches)
        )
    else:
        df.select(*columns).write.save(
            f"{staging_dir}/delivery=0", file_format, header=True
        )

    fs = FileSystemClient(spark)
    for batch_index in range(num_batches):
        if fs.exists(f"{staging_dir}/delivery={batch_index}"):
            fs.rename(
                f"{staging_dir}/delivery={batch_index}",
                f"{inbox}/delivery-{batch_index}",
            )
            yield f"{inbox}/delivery-{batch_index}"


def replay_raw_log(
    df: DataFrame, headings: Mapping[str, str], inbox: str
) -> Iterator[int]:
    """Replay a table into `inbox` as CSV without its sequence number, yielding each batch index.

    File name order matches sequence order, but files are assigned to batches round-robin, so they
    can arrive out of order. `headings` maps each CSV heading to its source column.
    """
    spark = df.sparkSession
    staging_dir = make_scratch_path(df.sparkSession, "outbox")
    sorted_df = df.orderBy(df.columns[0]).select(*headings.values()).toDF(*headings)
    rows_per_batch = ceil(df.count() / NUM_BATCHES)
    write_csv(
        sorted_df,
        staging_dir,
        rows_per_file=min(_choose_rows_per_file(spark, rows_per_batch), rows_per_batch),
    )
    fs = FileSystemClient(spark)
    names = fs.names(staging_dir)
    for batch_index in range(min(NUM_BATCHES, len(names))):
        for name in names[batch_index::NUM_BATCHES]:
            fs.rename(f"{staging_dir}/{name}", f"{inbox}/{name}")
        yield batch_index

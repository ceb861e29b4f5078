"""Number records by their position in the source files.

Each task numbers the block that it reads. Only one row per block is shuffled to compute the block
offsets, so a file of any size is numbered in parallel.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytally.sources.scratch import materialize

FILE_POSITION_TYPE = "struct<name: string, path: string, block: bigint, record: bigint>"


def _count_preceding_records(
    order_cols: Sequence[str], within: Sequence[str] = ()
) -> Column:
    window = Window.partitionBy(*within).orderBy(*order_cols)
    return F.sum("_records").over(window) - F.col("_records")


def unescape_uri(uri: Column) -> Column:
    """Decode a percent-encoded file path or name from a reader's `_metadata` column."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def file_place() -> Column:
    """Return a `FILE_POSITION_TYPE` sort key that orders records by file name, then position.

    This avoids counting records, but keys within a file are only comparable in the same scan.
    """
    path = F.col("_metadata.file_path")
    return F.struct(
        unescape_uri(F.substring_index(path, "/", -1)).alias("name"),
        path.alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("record"),
    )


def number_records(
    scans: Sequence[DataFrame],
    position_col: str,
    *,
    start: int,
    **partition_exprs: Callable[[Column], Column],
) -> DataFrame:
    """Union the scans and number their records in `position_col` from `start`, in file path order.

    Each scan must come directly from a text or CSV reader. Each entry in `partition_exprs` adds a
    column derived from the file path; numbering restarts for each of its values.
    """
    block_keys = ["_path", "_block_start"]
    scans_with_metadata = (
        df.select(
            "*",
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block_start"),
            F.monotonically_increasing_id().alias("_scan_id"),
        )
        for df in scans
    )
    # Materialize the scan, since rescanning might split the files at different boundaries.
    records = materialize(reduce(DataFrame.union, scans_with_metadata), "scanned")
    offset = (
        start
        + _count_preceding_records(block_keys, within=list(partition_exprs))
        - F.col("_first_id")
    )
    block_offsets = (
        records.groupBy(block_keys)
        .agg(F.count("*").alias("_records"), F.min("_scan_id").alias("_first_id"))
        .withColumns(
            {
                name: build_expr(F.col("_path"))
                for name, build_expr in partition_exprs.items()
            }
        )
        .select(*block_keys, *partition_exprs, offset.alias("_shift"))
    )
    return records.join(materialize(block_offsets, "blocks"), block_keys).select(
        *partition_exprs,
        (F.col("_scan_id") + F.col("_shift")).alias(position_col),
        *scans[0].columns,
    )


def number_parquet_rows(df: DataFrame, position_col: str, *, start: int) -> DataFrame:
    """Number a Parquet directory's rows in `position_col` from `start`, in file name order."""
    df_with_metadata = df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    file_offsets = (
        df_with_metadata.groupBy("_file")
        .agg(F.count("*").alias("_records"))
        .select("_file", (start + _count_preceding_records(["_file"])).alias("_shift"))
    )
    return df_with_metadata.join(materialize(file_offsets, "files"), "_file").select(
        (F.col("_row") + F.col("_shift")).alias(position_col), *df.columns
    )

"""Writers for plain Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from citytally.functions import ColumnOrName

# Spark pads part numbers to five digits, so file name order matches task order up to this limit.
MAX_SORTED_FILES = 100_000


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows as Parquet to a new directory and return a DataFrame that reads them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_sorted_table(
    rows: DataFrame, folder: str, order_cols: Sequence[ColumnOrName], files: int
) -> DataFrame:
    """Write range-partitioned Parquet files that are globally sorted in file name order."""
    partitioned_df = rows.repartitionByRange(min(files, MAX_SORTED_FILES), *order_cols)
    return write_table(partitioned_df.sortWithinPartitions(*order_cols), folder)

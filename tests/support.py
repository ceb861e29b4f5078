"""Helpers for building small tables and comparing results."""

import csv
from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession

from citytally.sources.feeds import Feed
from citytally.sources.filesystem import FileSystemClient


def table(spark: SparkSession, feed: Feed, columns: str, rows) -> DataFrame:
    """Build a DataFrame with the feed's schema from values for a subset of its columns.

    `line_no` defaults to the 1-based row number; other omitted columns are null.
    """
    records = (
        {"line_no": line_no, **dict(zip(columns.split(), row, strict=True))}
        for line_no, row in enumerate(rows, 1)
    )
    values = [tuple(map(record.get, feed.types)) for record in records]
    return spark.createDataFrame(values, feed.schema)


def write_csv_file(path: Path, header, rows) -> str:
    """Write a CSV file with a header row and return its path."""
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([list(header), *rows])
    return str(path)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset of plain tuples for order-independent comparison."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_equals_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names and rows match those of a DuckDB query."""
    columns, rows = run_sql(sql, data_dir)
    assert result.columns == columns
    actual = to_multiset(result)
    expected = to_multiset(rows)
    assert {
        "extra": list(actual - expected)[:5],
        "missing": list(expected - actual)[:5],
    } == {
        "extra": [],
        "missing": [],
    }


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def interrupted_commit(nth: int = 1, *, after: bool = False):
    """Make the nth commit to any stored table fail, just before or just after it takes effect."""
    create_marker = FileSystemClient.create_marker
    commit_counter = count(1)

    def create_or_fail(fs: FileSystemClient, path: str) -> None:
        should_fail = next(commit_counter) == nth
        if after or not should_fail:
            create_marker(fs, path)
        if should_fail:
            raise SimulatedCrash

    with patch.object(FileSystemClient, "create_marker", create_or_fail):
        yield

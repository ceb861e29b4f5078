"""Read and write standard CSV, including quoted commas, doubled quotes and multiline fields.

Readers first group files by layout (see `csv_layouts`), so results never depend on file size.
With `multi_line=False`, any multiline field raises an error. A glob `pattern` such as `*.csv`
filters files by name.
"""

import csv
import io
from collections.abc import Callable, Mapping, Sequence
from functools import cache, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from citytally.functions.csv_fields import field_count
from citytally.functions.parsing import empty_to_null, normalize_timestamp_format
from citytally.sources.csv_layouts import (
    READ_OPTIONS,
    CsvLayout,
    Paths,
    make_positional_column_names,
    detect_layouts,
    quote_column_name,
    build_string_schema,
)
from citytally.sources.feeds import Feed
from citytally.sources.filesystem import FileSystemClient
from citytally.sources.numbering import file_place, number_records
from citytally.sources.scratch import make_scratch_path

WRITE_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "compression": "none",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

RECORD_NUMBER_COL = "line_no"
# Virtual columns available for any feed: a record's raw fields and its position (`file_place`).
CELLS, FILE_PLACE = "cells", "file_place"


def _format_header_line(headings: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(headings)
    return buffer.getvalue()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    header: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Read files written by `write_csv` using `schema`, failing on malformed records."""
    return spark.read.options(**READ_OPTIONS).csv(
        path, schema, header=header, multiLine=multi_line, lineSep="\n", mode="FAILFAST"
    )


def read_with_inferred_schema(
    spark: SparkSession,
    path: str,
    *,
    pattern: str = "*",
    multi_line: bool = True,
    as_written: Callable[[str], bool] = lambda heading: False,
) -> list[DataFrame]:
    """Read CSV files with headers into one DataFrame per layout, inferring types in an extra pass.

    Columns whose heading satisfies `as_written` remain raw strings, and their quoted empty fields
    are not converted to null.
    """

    def cast_field(field: Column, heading: str, dtype: str) -> Column:
        if as_written(heading):
            return field
        cleaned = F.replace(field, F.lit(",")) if dtype.startswith("decimal") else field
        return empty_to_null(cleaned).try_cast(dtype)

    @cache
    def infer_dtypes(*headings: str) -> list[tuple[str, str]]:
        matching = [layout for layout in layouts if tuple(layout.headings) == headings]
        paths = (
            path
            if len(matching) == len(layouts)
            else [p for layout in matching for p in layout.paths]
        )
        inference_layout = max(matching, key=lambda layout: layout.spans_lines)
        reader = inference_layout.configure(
            spark.read.options(pathGlobFilter=pattern, inferSchema=True)
        )
        return reader.csv(
            paths, ignoreTrailingWhiteSpace=inference_layout.spans_lines
        ).dtypes

    def read_layout(layout: CsvLayout) -> DataFrame:
        dtypes = infer_dtypes(*layout.headings)
        # Use a nullValue that matches no field, so only unquoted empty fields are read as null.
        raw_df = layout.cells(
            spark.read.options(pathGlobFilter=pattern, nullValue=uuid4().hex)
        )
        columns = zip(raw_df.columns, layout.headings, dtypes)
        return raw_df.select(
            *(cast_field(F.col(c), h, dtype).alias(n) for c, h, (n, dtype) in columns)
        )

    layouts = detect_layouts(spark, path, pattern=pattern, multi_line=multi_line)
    if not layouts:
        raise ValueError(f"{path} has no header to take columns from")
    return [*map(read_layout, layouts)]


def _resolve_feed_columns(
    layout: CsvLayout,
    feed: Feed,
    columns: Sequence[str],
    optional: Sequence[str] = (),
    time_format: str | None = None,
) -> list[Column]:
    names = make_positional_column_names(len(layout.headings))
    raw_cols = {
        feed.column_for(h): F.col(n)
        for h, n in reversed([*zip(layout.headings, names)])
    }
    raw_cols = dict.fromkeys(optional, F.lit(None).cast("string")) | raw_cols
    for name in raw_cols.keys() & feed.times if time_format else ():
        raw_cols[name] = normalize_timestamp_format(raw_cols[name], time_format)
    resolved = {
        name: raw_cols[name].try_cast(dtype)
        for name, dtype in feed.types.items()
        if name in raw_cols
    }
    if CELLS in columns:
        resolved[CELLS] = F.array(names)
    if FILE_PLACE in columns:
        resolved[FILE_PLACE] = file_place()
    if missing := [name for name in columns if name not in resolved]:
        raise ValueError(f"{layout.paths} has no column for {', '.join(missing)}")
    return [resolved[name].alias(name) for name in columns]


def read_feed(
    spark: SparkSession,
    paths: Paths,
    feed: Feed,
    columns: Sequence[str] | None = None,
    *,
    pattern: str = "*",
    multi_line: bool = True,
    optional: Sequence[str] = (),
    time_format: str | None = None,
    number_if_missing: bool = True,
    first_number: int = 1,
) -> DataFrame:
    """Read a feed's `columns` from CSV files with headers, cast to the feed's declared types.

    Columns are resolved by heading, so files may have extra columns and any column order. Missing
    `optional` columns are null. Timestamp columns also accept `time_format`. If `line_no` is
    requested, records from files that lack it are numbered in file order from `first_number`,
    unless `number_if_missing` is false.
    """
    columns, dfs, unnumbered_dfs = list(columns or feed.types), [], []
    for layout in detect_layouts(spark, paths, pattern=pattern, multi_line=multi_line):
        lacks_number = RECORD_NUMBER_COL in {*columns} - {
            *map(feed.column_for, layout.headings)
        }
        needs_numbering = lacks_number and number_if_missing
        source_cols = [
            name for name in columns if name != RECORD_NUMBER_COL or not needs_numbering
        ]
        raw_df = layout.cells(spark.read.option("pathGlobFilter", pattern))
        records = raw_df.select(
            _resolve_feed_columns(layout, feed, source_cols, optional, time_format)
        )
        (unnumbered_dfs if needs_numbering else dfs).append(records)
    if unnumbered_dfs:
        dfs.append(
            number_records(
                unnumbered_dfs, RECORD_NUMBER_COL, start=first_number
            ).select(columns)
        )
    if not dfs:
        default_layout = CsvLayout(paths, ",".join(feed.types), spans_lines=False)
        empty_df = default_layout.cells(spark.read.option("pathGlobFilter", pattern))
        return empty_df.select(_resolve_feed_columns(default_layout, feed, columns))
    return reduce(DataFrame.union, dfs)


def stream_feed(
    spark: SparkSession,
    reader: DataStreamReader,
    inbox: str,
    feed: Feed,
    columns: Sequence[str],
    *,
    headings: Sequence[str] | None = None,
    multi_line: bool = False,
    time_format: str | None = None,
) -> DataFrame:
    """Stream a feed's `columns` from CSV files with headers that share a single layout.

    If given, `headings` apply to every file. Otherwise they come from the files in `inbox`, or
    from the feed's schema if there are none, and a header mismatch fails the job to avoid
    misreading data. Unless `multi_line` is set, each line is a record and files are splittable.
    """
    header = _format_header_line(headings or list(feed.types)).rstrip("\n")
    if not headings and FileSystemClient(spark).names(inbox):
        line_sep = "\n" if multi_line else None
        first_row = spark.read.text(
            inbox, lineSep=line_sep, recursiveFileLookup=True
        ).first()
        header = first_row.value if first_row else header
    layout = CsvLayout(inbox, header, multi_line)
    expected = layout.headings
    if header.endswith(f"{expected[-1]}\r"):
        expected[-1] += "\r"
    reader = layout.configure(reader).options(
        enforceSchema=bool(headings), columnPruning=True
    )
    raw_df = (
        reader.schema(build_string_schema(expected))
        .csv(inbox)
        .toDF(*make_positional_column_names(len(expected)))
    )
    return layout.tidy(raw_df).select(
        _resolve_feed_columns(layout, feed, columns, (), time_format)
    )


def read_fields_by_position(
    spark: SparkSession,
    path: str,
    positions: Mapping[str, int],
    *,
    multi_line: bool = True,
) -> DataFrame:
    """Read string fields by 0-based position, skipping each file's header.

    Records that end before the last requested field are dropped. Empty fields become empty strings.
    """
    min_fields = max(positions.values()) + 1
    # Empty and missing last fields both parse as null; only the raw record distinguishes them.
    has_required_fields = (
        F.col(f"field_{min_fields - 1}").isNotNull()
        | F.col("odd_width").isNull()
        | (field_count("odd_width") >= min_fields)
    )

    def read_layout(layout: CsvLayout) -> DataFrame:
        # Records whose field count differs from the schema take a slow path through the parser.
        names = make_positional_column_names(max(min_fields, len(layout.headings)))
        reader = spark.read.options(
            columnNameOfCorruptRecord="odd_width", columnPruning=False
        )
        records = layout.configure(reader).csv(
            layout.paths, build_string_schema([*names, "odd_width"])
        )
        return layout.tidy(records.filter(has_required_fields), len(names)).select(
            *(
                F.coalesce(names[index], F.lit("")).alias(name)
                for name, index in positions.items()
            )
        )

    layouts = detect_layouts(spark, path, multi_line=multi_line) or [
        CsvLayout(path, "", False)
    ]
    return reduce(DataFrame.union, map(read_layout, layouts))


def to_csv_line(fields: Column) -> Column:
    """Serialize an array of fields as a CSV record with minimal quoting."""

    def quote_if_needed(field: Column) -> Column:
        quoted = F.format_string('"%s"', F.replace(field, F.lit('"'), F.lit('""')))
        return F.when(field.rlike('[",\r\n]'), quoted).otherwise(field)

    return F.array_join(F.transform(fields, quote_if_needed), ",", null_replacement="")


def write_csv(
    rows: DataFrame, folder: str, *, header: bool = True, rows_per_file: int = 0
) -> None:
    """Write rows as CSV to a new directory. File name order preserves any existing sort order."""
    rows.write.options(
        **WRITE_OPTIONS, header=header, maxRecordsPerFile=rows_per_file
    ).csv(folder)


def write_report(
    rows: DataFrame,
    folder: str,
    order: Sequence[str],
    headings: Sequence[str] | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write sorted rows to a directory of CSV files and return a DataFrame that reads them back.

    If given, `headings` form each file's header. The directory is published only once complete,
    and replaces an existing one only if `overwrite` is set.
    """
    sorted_df = rows.orderBy(*order)
    with FileSystemClient(rows.sparkSession).publishing(
        folder, overwrite=overwrite
    ) as staging_path:
        write_csv(
            sorted_df.toDF(*headings) if headings else sorted_df,
            staging_path,
            header=bool(headings),
        )
    schema = ", ".join(
        f"{quote_column_name(name)} {dtype}" for name, dtype in rows.dtypes
    )
    has_string_cols = any(dtype == "string" for _, dtype in rows.dtypes)
    return read_csv(
        rows.sparkSession,
        folder,
        schema,
        header=bool(headings),
        multi_line=has_string_cols,
    )


def merge_part_files(
    spark: SparkSession,
    folder: str,
    file: str,
    headings: Sequence[str] | None = None,
    *,
    overwrite: bool = False,
) -> None:
    """Concatenate a report's headerless part files into one file, with `headings` as its header.

    The executors have already sorted and formatted the rows, so this only appends bytes. The file
    is published only once complete.
    """
    fs = FileSystemClient(spark)
    part_paths = (f"{folder}/{name}" for name in fs.names(folder))
    with fs.publishing(file, overwrite=overwrite) as staging_path:
        fs.concatenate(
            part_paths,
            staging_path,
            _format_header_line(headings).encode() if headings else b"",
        )


def write_report_file(
    rows: DataFrame,
    file: str,
    order: Sequence[str],
    headings: Sequence[str],
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write sorted rows to a single CSV file with a header and return the written rows."""
    if not overwrite:
        FileSystemClient(rows.sparkSession).require_free(file)
    parts_dir = make_scratch_path(rows.sparkSession, "report")
    report_df = write_report(rows, parts_dir, order)
    merge_part_files(rows.sparkSession, parts_dir, file, headings, overwrite=overwrite)
    return report_df

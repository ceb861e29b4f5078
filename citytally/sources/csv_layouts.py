"""Layout detection and reader options for CSV files with headers.

A single parallel pass detects each file's header and whether it has multiline fields. Files
without multiline fields are split across tasks; the others are read by one task each. In both
cases records end at LF or CRLF, and an unclosed quote fails the job.
"""

import csv
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from citytally.functions.csv_fields import has_closed_quotes
from citytally.session import configure_shuffle_partitions
from citytally.sources.filesystem import path_of_uri

Paths = str | list[str]

READ_OPTIONS = {
    "header": True,
    "escape": '"',
    # This option defaults to NUL, which would drop NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}
# Set lineSep explicitly, or the parser infers it from the first line break, even a quoted one.
_MULTILINE_OPTIONS = {
    "multiLine": True,
    "lineSep": "\n",
    "unescapedQuoteHandling": "RAISE_ERROR",
}


class CsvLayout(NamedTuple):
    """A group of files that share a `header` line and parser options.

    `quoted_cr` indicates that a quoted field may end in a carriage return.
    """

    paths: Paths
    header: str
    spans_lines: bool
    quoted_cr: bool = False

    @property
    def headings(self) -> list[str]:
        """The column names parsed from the header line."""
        return next(csv.reader([self.header.rstrip("\r")]))

    def configure(self, reader: DataFrameReader | DataStreamReader):
        """Return `reader` with this layout's CSV options applied."""
        return reader.options(
            **READ_OPTIONS, **(_MULTILINE_OPTIONS if self.spans_lines else {})
        )

    def tidy(self, records: DataFrame, num_fields: int | None = None) -> DataFrame:
        """Remove the carriage returns that the multiline parser leaves from CRLF line endings.

        The CR remains on the last field if it is unquoted. When quoted fields may themselves end
        in a CR, all records are assumed to use the header's line ending.
        """
        if not self.spans_lines or (self.quoted_cr and not self.header.endswith("\r")):
            return records
        names = records.columns[:num_fields]
        is_blank_line = F.col(names[0]).eqNullSafe("\r")
        last_index = len(self.headings) - 1
        cols_to_trim = names[last_index : last_index + 1] if self.quoted_cr else names
        return records.filter(~is_blank_line).withColumns(
            {n: _strip_trailing_cr(F.col(n)) for n in cols_to_trim}
        )

    def cells(self, reader: DataFrameReader) -> DataFrame:
        """Read the records as string columns named by `make_positional_column_names`."""
        schema = build_string_schema(make_positional_column_names(len(self.headings)))
        reader = self.configure(reader).option("columnPruning", True)
        return self.tidy(reader.csv(self.paths, schema))


def _strip_trailing_cr(field: Column) -> Column:
    stripped = F.nullif(F.left(field, F.length(field) - 1), F.lit(""))
    return F.when(field.endswith("\r"), stripped).otherwise(field)


def quote_column_name(name: str) -> str:
    """Quote a column name with backticks so it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def make_positional_column_names(num_fields: int) -> list[str]:
    """Generate positional column names, since headings may be empty or duplicated."""
    return [f"field_{position}" for position in range(num_fields)]


def build_string_schema(names: Sequence[str]) -> str:
    """Build a DDL schema with a string column for each name."""
    return ", ".join(f"{quote_column_name(name)} string" for name in names)


def _profile_files(lines: DataFrame) -> DataFrame:
    line = F.col("value")
    has_quote = line.contains('"')
    is_multiline = has_quote & (~has_closed_quotes(line) | line.rlike(r"\r[\s\S]"))
    layout_flag = F.when(
        is_multiline, F.when(line.contains('\r"'), "quoted_cr").otherwise("spans")
    )
    quote_count = F.when(
        has_quote, F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    )
    is_header_candidate = (F.col("_metadata.file_block_start") == 0) & ~line.isin(
        "", "\r"
    )
    return lines.groupBy(F.col("_metadata.file_path").alias("uri")).agg(
        F.first(F.when(is_header_candidate, line), ignorenulls=True).alias("header"),
        F.collect_set(layout_flag).alias("traits"),
        F.sum(quote_count).alias("quotes"),
        F.max("_metadata.file_size").alias("bytes"),
    )


def detect_layouts(
    spark: SparkSession, paths: Paths, *, pattern: str = "*", multi_line: bool = True
) -> list[CsvLayout]:
    """Group non-empty files by layout. Multiline fields raise an error if `multi_line` is false."""
    lines = spark.read.text(paths, lineSep="\n", pathGlobFilter=pattern)
    is_multiline = F.size("traits") > 0
    is_malformed = (F.col("quotes") % 2 == 1) | F.col("header").rlike(r"\r[\s\S]")
    groups = (
        _profile_files(lines)
        .filter("header is not null")
        .groupBy(
            F.regexp_extract("header", r"\A[^\r]*\r?", 0).alias("first_line"),
            is_multiline.alias("spans"),
            F.array_contains("traits", "quoted_cr").alias("quoted_cr"),
        )
        .agg(
            F.collect_list("uri").alias("uris"),
            F.sum("bytes").alias("bytes"),
            F.min(
                F.when(
                    is_multiline & (is_malformed | F.lit(not multi_line)), F.col("uri")
                )
            ).alias("bad"),
        )
        .collect()
    )
    if malformed_uris := [group.bad for group in groups if group.bad]:
        raise ValueError(
            f"{min(malformed_uris)} has an unclosed quote, or lines that end in CR alone"
        )
    configure_shuffle_partitions(spark, sum(group.bytes for group in groups))
    return [
        CsvLayout(
            paths if len(groups) == 1 else [*map(path_of_uri, group.uris)], *group[:3]
        )
        for group in sorted(groups)
    ]

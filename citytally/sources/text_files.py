"""Readers and writers for plain UTF-8 text files. Lines end with LF, CR or CRLF."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.functions.text import strip
from citytally.operators.joins import lookup_join
from citytally.sources.numbering import number_records, unescape_uri

Paths = str | list[str]

# A file written by multiple tasks is a `file=NAME.parts` folder of part files ordered by name.
_PARTS_SUFFIX = ".parts"
_PARTS_FOLDER_PATTERN = r"/file=([^/]*)\.parts/[^/]+\z"
# `monotonically_increasing_id` starts each task at a multiple of this.
_IDS_PER_TASK = 2**33


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the given files or folders as one row per line, in a `line` column."""
    return spark.read.text(paths).select(F.col("value").alias("line"))


def read_documents(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one row per file, with its path in `file` and its full contents in `text`."""
    files = spark.read.text(paths, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("text")
    )


def _escape_leading_bom(text: Column, is_file_start: Column | None = None) -> Column:
    """Duplicate a U+FEFF at the start of an output file, since readers strip one as a BOM."""
    is_partition_start = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
    is_start = (
        is_partition_start
        if is_file_start is None
        else is_partition_start | is_file_start
    )
    bom = F.lit("\ufeff")
    return F.when(is_start & text.startswith(bom), F.concat(bom, text)).otherwise(text)


def write_texts(df: DataFrame, column: str, folder: str) -> None:
    """Write each non-empty value of `column` to a new folder of text files, on a new line."""
    text = F.col(column)
    # The writer appends a line feed to every row, so drop the text's own trailing one.
    length = F.length(text) - text.endswith("\n").cast("int")
    df.filter(text != "").select(_escape_leading_bom(F.left(text, length))).write.text(
        folder
    )


def write_named_files(
    lines: DataFrame, folder: str, *, name: str, order: str, text: str
) -> None:
    """Write each row's `text` as a line of the file given by `name`, sorted by `order`.

    Rows are range-partitioned, so a very large file is written as multiple parts in parallel.
    """
    file = F.concat(F.url_encode(name), F.lit(_PARTS_SUFFIX)).alias("file")
    min_order_df = lines.groupBy(name).agg(F.min(order).alias("_first"))
    (
        lookup_join(lines, min_order_df, [name], "left")
        .select(file, order, text, "_first")
        .orderBy("file", order)
        .select(
            "file", _escape_leading_bom(F.col(text), F.col(order) == F.col("_first"))
        )
        .write.partitionBy("file")
        .text(folder)
    )


def _extract_file_name(uri: Column) -> Column:
    path = unescape_uri(uri)
    folder_name = F.url_decode(
        unescape_uri(F.regexp_extract(path, _PARTS_FOLDER_PATTERN, 1))
    )
    basename = F.substring_index(path, "/", -1)
    return F.when(path.rlike(_PARTS_FOLDER_PATTERN), folder_name).otherwise(basename)


def read_numbered_lines(
    spark: SparkSession, path: str, *, stripped: bool = True
) -> DataFrame:
    """Read each line of a file or folder as `file_name`, `line_index` (0-based) and `line_text`.

    The parts of a file written by `write_named_files` are treated as a single file.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    text = strip("value") if stripped else F.col("value")
    text_df = lines.select(text.alias("line_text"))
    return number_records(
        [text_df], "line_index", start=0, file_name=_extract_file_name
    )

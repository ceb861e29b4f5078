"""Census jobs that read CSV files with headers and infer the schema."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.operators.profiling import profile_columns
from citytally.plans.census.features import FEATURE_COLS, LABEL_COL
from citytally.plans.census.tree import MAX_DEPTH, evaluate_holdout
from citytally.sources.csv_files import read_with_inferred_schema
from citytally.sources.feeds import CENSUS_PEOPLE
from citytally.sources.numbering import number_records

log = logging.getLogger(__name__)


def profile_csv_folder(
    spark: SparkSession, folder: str, *, multi_line: bool = True
) -> DataFrame:
    """Infer the schema of a folder's `*.csv` files and profile each column."""
    dfs = read_with_inferred_schema(
        spark, folder, pattern="*.csv", multi_line=multi_line
    )
    return profile_columns(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    )


def _is_label_header(heading: str) -> bool:
    return CENSUS_PEOPLE.column_for(heading) == LABEL_COL


def _read_people(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Read census rows, keeping labels as raw strings.

    If any file lacks `person_id`, IDs are generated for all rows in file order.
    """
    dfs = read_with_inferred_schema(
        spark, path, multi_line=multi_line, as_written=_is_label_header
    )
    dfs = [df.toDF(*map(CENSUS_PEOPLE.column_for, df.columns)) for df in dfs]
    columns = [*(F.col(name).try_cast("double") for name in FEATURE_COLS), LABEL_COL]
    if all("person_id" in df.columns for df in dfs):
        columns.insert(0, F.col("person_id").try_cast("long"))
        return reduce(DataFrame.union, (df.select(columns) for df in dfs))
    return number_records([df.select(columns) for df in dfs], "person_id", start=1)


def classify_people(
    spark: SparkSession,
    path: str,
    *,
    max_depth: int = MAX_DEPTH,
    model_path: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Fit the tree on a 70% split, log train and test error, and score all complete rows."""
    result = evaluate_holdout(
        _read_people(spark, path, multi_line), max_depth=max_depth
    )
    for row in result.errors.collect():
        log.info("%s error: %.4f over %d people", row.split, row.error_rate, row.people)
    if model_path:
        result.model.save(model_path)
    return result.predictions

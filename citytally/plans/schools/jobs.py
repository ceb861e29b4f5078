"""School scores job that reads the school directory and SAT results from CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.plans.schools import scores
from citytally.plans.schools.directory import parse_directory
from citytally.sources.csv_files import read_feed
from citytally.sources.feeds import SAT_RESULTS
from citytally.sources.text_files import read_numbered_lines

GROUPINGS = {
    "borough": scores.scores_by_borough,
    "bus": scores.scores_by_bus_route,
    "subway": scores.scores_by_subway_entry,
}


def mean_math_scores(
    spark: SparkSession,
    directory_path: str,
    results_path: str,
    *,
    by: str = "borough",
    multi_line: bool = True,
) -> DataFrame:
    """Compute mean maths scores by borough, bus route or subway entry."""
    lines = read_numbered_lines(spark, directory_path, stripped=False).select(
        (F.col("line_index") + 1).alias("file_line"),
        F.col("line_text").alias("csv_line"),
    )
    results = read_feed(
        spark, results_path, SAT_RESULTS, scores.SCORE_FIELDS, multi_line=multi_line
    )
    return GROUPINGS[by](parse_directory(lines), results)

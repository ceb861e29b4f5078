"""School report queries over a directory of archived tables."""

from pyspark.sql import DataFrame, SparkSession

from citytally.plans.schools import scores
from citytally.plans.schools.directory import (
    count_parse_outcomes,
    parse_directory,
    get_schools_with_enrollment,
)
from citytally.sources.feeds import SAT_RESULTS, SCHOOL_DIRECTORY
from citytally.sources.scratch import make_scratch_path
from citytally.sources.text_files import read_numbered_lines, write_named_files


def _read_schools_and_results(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return parse_directory(SCHOOL_DIRECTORY.read(spark, sf_dir)), SAT_RESULTS.read(
        spark, sf_dir
    )


def borough_math_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean maths score per borough for schools with more than 500 students."""
    return scores.scores_by_borough(*_read_schools_and_results(spark, sf_dir))


def bus_route_math_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean maths score of the schools on each bus route."""
    return scores.scores_by_bus_route(*_read_schools_and_results(spark, sf_dir))


def subway_math_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean maths score of the schools served by each subway entry."""
    return scores.scores_by_subway_entry(*_read_schools_and_results(spark, sf_dir))


def school_score_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each directory record to every valid test result for the same school."""
    joined_df = scores.join_schools_with_scores(
        *_read_schools_and_results(spark, sf_dir)
    )
    return joined_df.select(
        "line_no", "dbn", "boro", "total_students", "test_takers", "math_avg"
    )


def csv_lenient_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the directory, dropping headers, malformed lines and schools with no student count."""
    return get_schools_with_enrollment(SCHOOL_DIRECTORY.read(spark, sf_dir))


def school_directory_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count parsed lines and rejected lines (by reason) in each school directory file."""
    return count_parse_outcomes(SCHOOL_DIRECTORY.read(spark, sf_dir))


def text_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the school directory files as stripped text lines, numbered within each file."""
    staging_dir = make_scratch_path(spark, SCHOOL_DIRECTORY.name)
    lines = SCHOOL_DIRECTORY.read(spark, sf_dir)
    write_named_files(
        lines, staging_dir, name="file_name", order="line_no", text="csv_line"
    )
    return read_numbered_lines(spark, staging_dir)

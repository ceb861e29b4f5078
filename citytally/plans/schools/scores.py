"""Mean maths scores, weighted by the number of test takers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytally.functions.parsing import whole_number
from citytally.functions.text import split_literal
from citytally.operators.joins import lookup_join
from citytally.operators.validation import with_required_column
from citytally.plans.schools.directory import NOT_AVAILABLE

SCORE_FIELDS = ["dbn", "test_takers", "math_avg"]


def get_valid_scores(results: DataFrame) -> DataFrame:
    """Keep results with numeric `test_takers` and `math_avg`, which drops suppressed results."""
    for name in ("test_takers", "math_avg"):
        results = with_required_column(results, name, whole_number(name, max_digits=6))
    return results.select(SCORE_FIELDS)


def join_schools_with_scores(schools: DataFrame, results: DataFrame) -> DataFrame:
    """Inner join schools to valid results on `dbn`, returning one row per matching pair."""
    return schools.join(get_valid_scores(results), "dbn")


def _compute_weighted_means(
    schools: DataFrame, results: DataFrame, group_expr: Column, group_col: str
) -> DataFrame:
    """Compute total `test_takers` and the truncated weighted mean `math_score` per group.

    `group_expr` may be an `explode` expression. Results are pre-aggregated per school, so
    duplicate join keys do not cause fan-out.
    """
    total_takers = F.sum("test_takers")
    weighted_score = F.col("test_takers").cast("long") * F.col("math_avg")
    school_totals = (
        get_valid_scores(results)
        .groupBy("dbn")
        .agg(
            total_takers.alias("test_takers"),
            F.sum(weighted_score.cast("decimal(18,0)")).alias("points"),
        )
    )
    weighted_mean = F.call_function("div", F.sum("points"), F.nullifzero(total_takers))
    return (
        lookup_join(schools, school_totals, ["dbn"])
        .withColumn(group_col, group_expr)
        .groupBy(group_col)
        .agg(
            total_takers.alias("test_takers"),
            weighted_mean.cast("int").alias("math_score"),
        )
    )


def scores_by_borough(
    schools: DataFrame, results: DataFrame, more_than: int = 500
) -> DataFrame:
    """Compute the mean score per `boro` for schools with more than `more_than` students."""
    large_schools = schools.filter(F.col("total_students") > more_than)
    return _compute_weighted_means(large_schools, results, F.col("boro"), "boro")


def scores_by_bus_route(schools: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the mean score of the schools on each `bus_route`."""
    schools_with_bus = schools.filter(F.col("bus") != NOT_AVAILABLE)
    return _compute_weighted_means(
        schools_with_bus, results, F.explode(split_literal("bus", ", ")), "bus_route"
    )


def scores_by_subway_entry(schools: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the mean score per `subway_entry` (a group of subway lines and their stop)."""
    schools_with_subway = schools.filter(F.col("subway") != NOT_AVAILABLE)
    return _compute_weighted_means(
        schools_with_subway,
        results,
        F.explode(split_literal("subway", " ; ")),
        "subway_entry",
    )

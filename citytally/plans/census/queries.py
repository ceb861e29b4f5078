"""Census queries over a directory of archived tables."""

from pyspark.sql import DataFrame, SparkSession

from citytally.operators.splits import assign_train_test
from citytally.plans.census import jobs
from citytally.plans.census.features import encode_people
from citytally.plans.census.leaves import extract_leaf_rules
from citytally.plans.census.tree import cross_validate_depths, evaluate_holdout
from citytally.sources import replay
from citytally.sources.feeds import CENSUS_PEOPLE


def census_tree_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the income classification job and return each complete row's split and prediction."""
    return jobs.classify_people(
        spark, replay.stage_csv_files(spark, sf_dir, CENSUS_PEOPLE)
    )


def csv_infer_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the inferred type, non-null count and sum of each census CSV column."""
    return jobs.profile_csv_folder(
        spark, replay.stage_csv_files(spark, sf_dir, CENSUS_PEOPLE)
    )


def census_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the assembled features and encoded label for each complete row."""
    return encode_people(CENSUS_PEOPLE.read(spark, sf_dir))


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each person to train or test using a deterministic 70/30 split."""
    people = CENSUS_PEOPLE.read(spark, sf_dir)
    return people.select("person_id", assign_train_test("person_id").alias("split"))


def classification_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the tree's accuracy and error rate on the train and test splits."""
    return evaluate_holdout(CENSUS_PEOPLE.read(spark, sf_dir)).errors


def tree_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each leaf's decision rule, support and number of correct predictions."""
    return extract_leaf_rules(CENSUS_PEOPLE.read(spark, sf_dir))


def tree_depth_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cross-validated accuracy for four tree depths and flag the best one."""
    return cross_validate_depths(CENSUS_PEOPLE.read(spark, sf_dir))

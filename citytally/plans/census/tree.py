"""Decision tree training and evaluation.

Rows with identical features and label are aggregated into one weighted example. The census data
is therefore scanned once, and the repeated training and cross-validation passes use the counts.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytally.operators.splits import SEED, assign_fold, assign_train_test
from citytally.operators.validation import all_true
from citytally.plans.census.features import (
    FEATURE_COLS,
    LABEL_COL,
    build_feature_assembler,
    build_label_decoder,
    build_label_encoder,
    get_labels_by_frequency,
    count_by_features_and_label,
    filter_complete_rows,
)
from citytally.sources.scratch import checkpoint

MAX_DEPTH = 5
MAX_BINS = 32
_PARALLEL_FITS = 6
_NULL_PREDICTION_SQL = (
    "SELECT *, DOUBLE(NULL) AS leaf_no, STRING(NULL) AS predicted FROM __THIS__"
)


def fit_tree(
    counts: DataFrame, labels: Sequence[str], max_depth: int = MAX_DEPTH
) -> PipelineModel:
    """Fit a Gini decision tree as a pipeline that adds `predicted` and `leaf_no` to raw rows.

    If there are no complete training rows, the model predicts null.
    """
    examples = filter_complete_rows(counts)
    if examples.isEmpty():
        return PipelineModel([SQLTransformer(statement=_NULL_PREDICTION_SQL)])
    assembler = build_feature_assembler()
    classifier = DecisionTreeClassifier(
        labelCol="label_index",
        weightCol="people",
        leafCol="leaf_no",
        rawPredictionCol="",
        probabilityCol="",
        impurity="gini",
        maxDepth=max_depth,
        maxBins=MAX_BINS,
        seed=SEED,
    )
    tree = classifier.fit(
        build_label_encoder(labels).transform(assembler.transform(examples))
    )
    return PipelineModel(
        [assembler, tree, build_label_decoder(labels, "prediction", "predicted")]
    )


def fit_on_full_dataset(people: DataFrame, max_depth: int = MAX_DEPTH) -> PipelineModel:
    """Fit the tree on all complete rows."""
    counts = checkpoint(count_by_features_and_label(people))
    return fit_tree(counts, get_labels_by_frequency(counts), max_depth)


def score_people(model: PipelineModel, people: DataFrame) -> DataFrame:
    """Predict each person's label. Supports batch and streaming input.

    If any feature is null, `scored` is false and `predicted` is null.
    """
    has_features = all_true(F.col(name).isNotNull() for name in FEATURE_COLS)
    return model.transform(people).select(
        "person_id",
        has_features.alias("scored"),
        F.when(has_features, F.col("predicted")).alias("predicted"),
    )


def count_correct(weighted_predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Count total `people` and `correct` predictions per group."""
    correct_count = F.when(
        F.col("predicted") == F.col(LABEL_COL), F.col("people")
    ).otherwise(0)
    return weighted_predictions.groupBy(*group_cols).agg(
        F.sum("people").alias("people"), F.sum(correct_count).alias("correct")
    )


def _accuracy() -> Column:
    return F.col("correct") / F.col("people")


class HoldoutResult(NamedTuple):
    """A tree fitted on the train split, with its predictions and errors on both splits."""

    model: PipelineModel
    predictions: DataFrame
    errors: DataFrame


def evaluate_holdout(
    people: DataFrame, train_fraction: float = 0.7, max_depth: int = MAX_DEPTH
) -> HoldoutResult:
    """Split complete rows into train and test, fit the tree on train, and evaluate on both."""
    people = people.withColumn("split", assign_train_test("person_id", train_fraction))
    counts = checkpoint(count_by_features_and_label(people, "split"))
    model = fit_tree(
        counts.filter(F.col("split") == "train"),
        get_labels_by_frequency(counts),
        max_depth,
    )
    errors = count_correct(
        model.transform(filter_complete_rows(counts)), "split"
    ).select(
        "split",
        F.sum("people").over(Window.partitionBy()).alias("usable_rows"),
        "people",
        "correct",
        _accuracy().alias("accuracy"),
        (1 - _accuracy()).alias("error_rate"),
    )
    predictions = model.transform(filter_complete_rows(people)).select(
        "person_id", LABEL_COL, "split", "predicted"
    )
    return HoldoutResult(model, predictions, errors)


def cross_validate_depths(
    people: DataFrame, depths: Sequence[int] = (1, 3, 5, 8), num_folds: int = 3
) -> DataFrame:
    """Compute cross-validated `accuracy` for each `max_depth`, using the same folds for all.

    The best depth is flagged as `chosen`, with ties going to the smallest depth.
    """
    counts = checkpoint(
        count_by_features_and_label(
            people.withColumn("fold", assign_fold("person_id", num_folds)), "fold"
        )
    )
    labels = get_labels_by_frequency(counts)

    @inheritable_thread_target(people.sparkSession)
    def predict_fold(depth_and_fold: tuple[int, int]) -> DataFrame:
        depth, fold = depth_and_fold
        is_held_out = F.col("fold") == fold
        model = fit_tree(counts.filter(~is_held_out), labels, depth)
        fold_predictions = model.transform(
            filter_complete_rows(counts.filter(is_held_out))
        )
        return fold_predictions.select(
            F.lit(depth).alias("max_depth"), LABEL_COL, "predicted", "people"
        )

    with ThreadPoolExecutor(_PARALLEL_FITS) as pool:
        predictions = reduce(
            DataFrame.union, pool.map(predict_fold, product(depths, range(num_folds)))
        )
    rank = F.row_number().over(Window.orderBy(F.desc("correct"), "max_depth"))
    return count_correct(predictions, "max_depth").select(
        "max_depth",
        "people",
        _accuracy().alias("accuracy"),
        (rank == 1).alias("chosen"),
    )

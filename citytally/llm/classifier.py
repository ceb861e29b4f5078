"""A logistic regression text classifier based on language-agnostic surface features."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.functions import ColumnOrName
from citytally.llm.arrays import count_distinct_per_group, flat, to_list_array, strings
from citytally.llm.tasks import apply_arrow_udf, bounded_sample, sanitize_text
from citytally.llm.words import Words

# Byte categories. The fraction of a text's bytes in each category is a feature.
_BYTE_KINDS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"#$%&*@^~",
    b"|<>=\\",
    b"()[]{}\"'/_+-",
    bytes(range(0x80, 0x100)),
)
# Smoothing added to each text's length, so that very short texts don't get extreme ratios.
_EXTRA_BYTES, _EXTRA_WORDS = 50, 10
_FEATURE_COUNT = len(_BYTE_KINDS) + 4
_RIDGE_PENALTY = 1.0
_MAX_NEWTON_STEPS = 50


def logit(probability: float) -> float:
    """Return the log odds of a probability."""
    return float(np.log(probability / (1 - probability)))


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per text, and a mask of the texts that contain words.

    The features are the fractions of each byte category, of distinct words and of words that
    repeat the previous word, plus the log word count and the log mean word length.
    """
    histograms = np.zeros((len(texts), 256))
    for row, content in zip(histograms, strings(texts.cast(pa.binary()))):
        row[:] = np.bincount(np.frombuffer(content, np.uint8), minlength=256)
    words = Words(texts)
    byte_counts = histograms.sum(axis=1) + _EXTRA_BYTES
    word_counts = words.counts + _EXTRA_WORDS
    is_repeat = np.diff(words.owners << 32 | words.ids, prepend=-1) == 0
    features = [
        *(
            histograms[:, list(category)].sum(axis=1) / byte_counts
            for category in _BYTE_KINDS
        ),
        (count_distinct_per_group(words.owners, words.ids, len(texts)) + _EXTRA_WORDS)
        / word_counts,
        words.sum(is_repeat) / word_counts,
        np.log(word_counts),
        np.log(byte_counts / word_counts),
    ]
    return np.column_stack(features), words.counts > 0


class TextClassifier(NamedTuple):
    """A linear model that maps features to a log likelihood ratio of good versus bad quality.

    The fraction of good training texts is stored separately as `base_rate`, so that callers can
    substitute a different prior.
    """

    weights: np.ndarray
    bias: float
    base_rate: float

    def evidence(self, spark: SparkSession, text: ColumnOrName) -> Column:
        """Return the text's log likelihood ratio, or null if it has no words."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features, has_words = extract_text_features(texts)
            return pa.array(
                (features * self.weights).sum(axis=1) + self.bias, mask=~has_words
            )

        return apply_arrow_udf(spark, score_batch, "double", sanitize_text(text))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> TextClassifier:
    """Fit a ridge logistic regression on standardised features using Newton's method."""
    base_rate = float((labels.sum() + 1) / (len(labels) + 2))
    if labels.all() or not labels.any():
        return TextClassifier(np.zeros(_FEATURE_COUNT), 0.0, base_rate)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    design_matrix = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = design_matrix.T @ (labels - predicted) - _RIDGE_PENALTY * weights
        hessian = (design_matrix.T * predicted * (1 - predicted)) @ design_matrix
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    unscaled_weights = weights[:-1] / std
    bias = float(weights[-1] - unscaled_weights @ mean) - logit(base_rate)
    return TextClassifier(unscaled_weights, bias, base_rate)


def _extract_feature_lists(texts: pa.Array) -> pa.ListArray:
    features, _ = extract_text_features(texts)
    return to_list_array(np.arange(len(texts) + 1) * _FEATURE_COUNT, features.ravel())


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: ColumnOrName = "text",
    label: str = "quality",
    max_training_rows: int = 20_000,
) -> TextClassifier:
    """Train on documents whose `label` is 1 (good) or 0 (bad), ignoring other labels and null ids.

    At most `max_training_rows` documents are sampled by id hash, which bounds both the broadcast
    labels and the features collected to the driver. A document with conflicting labels is treated
    as bad. If either class has no examples, the model's weights and bias are all zero.
    """
    valid_labels = (
        labels.select(
            F.col(id_column).alias("id"), F.col(label).try_cast("double").alias("mark")
        )
        .filter(F.col("id").isNotNull() & F.col("mark").isin(0, 1))
        .groupBy("id")
        .agg((F.min("mark") == 1).alias("good"))
    )
    valid_labels = valid_labels.join(
        docs.select(F.col(id_column).alias("id")), "id", "left_semi"
    )
    sampled_labels = bounded_sample(
        valid_labels, "id", valid_labels.count(), max_training_rows
    )
    features = apply_arrow_udf(
        docs.sparkSession, _extract_feature_lists, "array<double>", "text"
    )
    examples = (
        docs.select(F.col(id_column).alias("id"), sanitize_text(text).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .select("id", "good", features.alias("features"))
        .groupBy("id", "good")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("id")
    )
    _, values = flat(examples["features"].combine_chunks())
    return _fit_logistic_regression(
        values.reshape(-1, _FEATURE_COUNT), examples["good"].to_numpy()
    )

"""Feature preparation and label encoding for census data."""

from collections.abc import Sequence

from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.operators.ranking import with_row_numbers
from citytally.sources.scratch import materialize

FEATURE_COLS = ["age", "education_num"]
LABEL_COL = "category"


def filter_complete_rows(people: DataFrame) -> DataFrame:
    """Drop rows with a missing feature or label."""
    return people.dropna(subset=[*FEATURE_COLS, LABEL_COL])


def count_by_features_and_label(people: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows as `people`, grouped by features, label and `group_cols`."""
    return people.groupBy(*FEATURE_COLS, LABEL_COL, *group_cols).agg(
        F.count("*").alias("people")
    )


def _compute_label_frequencies(counts: DataFrame) -> DataFrame:
    """Compute each label's negated frequency as `rarity`, so the most frequent sorts first."""
    labelled = counts.filter(F.col(LABEL_COL).isNotNull())
    return labelled.groupBy(LABEL_COL).agg((-F.sum("people")).alias("rarity"))


def get_labels_by_frequency(counts: DataFrame) -> list[str]:
    """Return the class labels by descending frequency, breaking ties lexicographically."""
    return [
        row[LABEL_COL]
        for row in _compute_label_frequencies(counts)
        .orderBy("rarity", LABEL_COL)
        .collect()
    ]


def build_feature_assembler() -> VectorAssembler:
    """Build the assembler for the `features` vector. Null inputs become NaN."""
    return VectorAssembler(
        inputCols=FEATURE_COLS, outputCol="features", handleInvalid="keep"
    )


def build_label_encoder(labels: Sequence[str]) -> StringIndexerModel:
    """Build an indexer that encodes each label as `label_index`, its position in `labels`."""
    return StringIndexerModel.from_labels(
        list(labels), inputCol=LABEL_COL, outputCol="label_index"
    )


def build_label_decoder(
    labels: Sequence[str], input_col: str, output_col: str
) -> IndexToString:
    """Build a transformer that maps an index in `labels` back to its label."""
    return IndexToString(
        inputCol=input_col, outputCol=output_col, labels=list(labels) or [""]
    )


def encode_people(people: DataFrame) -> DataFrame:
    """Return `features`, `label_index` and the `decoded` label for each complete row.

    Labels are indexed in the same order as `get_labels_by_frequency`, but the mapping stays in a
    DataFrame so it scales to any number of labels.
    """
    label_ranks = with_row_numbers(
        _compute_label_frequencies(people.withColumn("people", F.lit(1))),
        [],
        ["rarity", LABEL_COL],
    )
    label_index = F.col("place").cast("int").alias("label_index")
    label_lookup = materialize(label_ranks.select(LABEL_COL, label_index), "labels")
    features = vector_to_array(F.col("features")).alias("features")
    return (
        build_feature_assembler()
        .transform(filter_complete_rows(people).join(label_lookup, LABEL_COL))
        .join(label_lookup.withColumnRenamed(LABEL_COL, "decoded"), "label_index")
        .select("person_id", features, "label_index", "decoded")
    )

"""Test the decision tree reports against a reference greedy tree that tries every threshold."""

import logging
from collections import Counter
from math import inf, sqrt

import numpy as np
import pytest

from citytally.operators.splits import assign_fold, assign_train_test
from citytally.plans.census import features, jobs, queries
from citytally.plans.census.leaves import extract_leaf_rules
from citytally.plans.census.tree import cross_validate_depths
from citytally.sources.feeds import CENSUS_PEOPLE
from citytally.streaming.queries import stream_census_scoring
from tests.support import to_multiset, run_sql, table, write_csv_file


def predict_with_greedy_tree(x, y, x_test, depth):
    def impurity(labels):
        return len(labels) - (np.bincount(labels) ** 2).sum() / len(labels)

    splits = [
        (
            impurity(y[x[:, feature] <= threshold])
            + impurity(y[x[:, feature] > threshold]),
            feature,
            threshold,
        )
        for feature in range(x.shape[1] if depth else 0)
        for threshold in np.unique(x[:, feature])[:-1]
    ]
    predicted = np.full(len(x_test), np.bincount(y).argmax())
    if splits:
        _, feature, threshold = min(splits)
        for compare in (np.less_equal, np.greater):
            train_mask = compare(x[:, feature], threshold)
            test_mask = compare(x_test[:, feature], threshold)
            predicted[test_mask] = predict_with_greedy_tree(
                x[train_mask], y[train_mask], x_test[test_mask], depth - 1
            )
    return predicted


def compute_greedy_tree_accuracy(train, test, depth=5):
    labels = sorted({label for *_, label in [*train, *test]})
    x_train, x_test = (np.array([row[:2] for row in rows]) for rows in (train, test))
    y_train, y_test = (
        np.array([labels.index(row[2]) for row in rows]) for rows in (train, test)
    )
    return (predict_with_greedy_tree(x_train, y_train, x_test, depth) == y_test).mean()


@pytest.fixture(scope="module")
def people(data_dir):
    """Map each person_id to (age, education_num, category)."""
    _, rows = run_sql(
        "SELECT person_id, age, education_num, category FROM census_people", data_dir
    )
    return {row[0]: row[1:] for row in rows}


@pytest.fixture(scope="module")
def usable(people):
    return [person for person in people.values() if None not in person]


def test_classifier_accuracy_matches_greedy_tree_on_both_splits(
    spark, data_dir, people, caplog
):
    with caplog.at_level(logging.INFO, "citytally"):
        rows = queries.census_tree_classifier(spark, data_dir).collect()
    labelled = [
        (person_id, row[2]) for person_id, row in people.items() if None not in row
    ]
    assert to_multiset(row[:2] for row in rows) == to_multiset(labelled)
    train = [people[row.person_id] for row in rows if row.split == "train"]
    for split in ("train", "test"):
        split_rows = [row for row in rows if row.split == split]
        accuracy = np.mean([row.predicted == row.category for row in split_rows])
        assert (
            accuracy
            >= compute_greedy_tree_accuracy(
                train, [people[row.person_id] for row in split_rows]
            )
            - 0.03
        )
        assert f"{split} error: {1 - accuracy:.4f}" in caplog.text


def test_classification_error_covers_all_usable_rows(spark, data_dir, usable):
    rows = queries.classification_error(spark, data_dir).collect()
    assert sorted(row.split for row in rows) == ["test", "train"]
    assert sum(row.people for row in rows) == len(usable)
    for row in rows:
        assert row.usable_rows == len(usable)
        assert (
            row.accuracy
            == row.correct / row.people
            == pytest.approx(1 - row.error_rate)
        )
        assert row.accuracy == pytest.approx(
            compute_greedy_tree_accuracy(usable, usable), abs=0.05
        )


def leaf_contains(leaf, age, education):
    def in_range(value, lower, upper):
        return (
            (-inf if lower is None else lower)
            < value
            <= (inf if upper is None else upper)
        )

    return in_range(age, *leaf[1:3]) and in_range(education, *leaf[3:5])


def test_leaf_rules_partition_feature_space_with_correct_counts(
    spark, data_dir, usable
):
    leaves = queries.tree_rules(spark, data_dir).collect()
    for point in (
        (age, years) for age in [*range(-2, 95), 1000] for years in range(18)
    ):
        assert sum(leaf_contains(leaf, *point) for leaf in leaves) == 1
    for leaf in leaves:
        label_counts = Counter(
            label for *point, label in usable if leaf_contains(leaf, *point)
        )
        assert leaf.people == label_counts.total()
        assert (
            leaf.correct == label_counts[leaf.predicted] == max(label_counts.values())
        )
    accuracy = sum(leaf.correct for leaf in leaves) / len(usable)
    assert accuracy >= compute_greedy_tree_accuracy(usable, usable) - 0.03


def test_cross_validation(spark, data_dir, usable):
    rows = sorted(queries.tree_depth_selection(spark, data_dir).collect())
    assert [row.max_depth for row in rows] == [1, 3, 5, 8]
    assert [row for row in rows if row.chosen] == [
        max(rows, key=lambda row: row.accuracy)
    ]
    for depth, row_count, accuracy, _ in rows:
        assert row_count == len(usable)
        assert accuracy == pytest.approx(
            compute_greedy_tree_accuracy(usable, usable, depth), abs=0.05
        )


def test_reloaded_model_scores_all_rows_with_both_features(
    spark, data_dir, people, usable
):
    rows = stream_census_scoring(spark, data_dir).collect()
    assert sorted(row.person_id for row in rows) == sorted(people)
    predictions = {}
    for person_id, scored, predicted in rows:
        point = people[person_id][:2]
        assert scored == (None not in point) == (predicted is not None)
        assert predictions.setdefault(point, predicted) == predicted
    accuracy = np.mean([predictions[person[:2]] == person[2] for person in usable])
    assert accuracy >= compute_greedy_tree_accuracy(usable, usable) - 0.03


def test_train_test_ratio_holds_across_groups(spark, data_dir, people):
    split = dict(queries.train_test_split(spark, data_dir).collect())
    ids = sorted(people)
    groups = [ids, ids[: len(ids) // 2], ids[len(ids) // 2 :]]
    groups += [
        [n for n in ids if people[n][2] == label]
        for label in ("modest", "affluent", None)
    ]
    for group in groups:
        assert abs(np.mean([split[n] == "train" for n in group]) - 0.7) <= 2 / sqrt(
            len(group)
        )


def test_splits_and_folds_are_independent_of_partitioning(spark):
    columns = ["id", assign_train_test("id"), assign_fold("id", 3)]
    first, second = (
        spark.range(3000, numPartitions=n).select(columns).collect() for n in (1, 7)
    )
    assert first == second
    assert Counter(row[2] for row in first) == pytest.approx(
        dict.fromkeys(range(3), 1000), abs=99
    )


def make_census_df(spark, rows):
    rows_with_ids = [(person_id, *row) for person_id, row in enumerate(rows)]
    return table(
        spark, CENSUS_PEOPLE, "person_id age education_num category", rows_with_ids
    )


def test_duplicate_samples_are_weighted_by_count(spark):
    rows = (
        [(20, 9, "low")] * 5 + [(20, 9, "high"), (40, 9, "low")] + [(40, 9, "high")] * 3
    )
    assert sorted(
        extract_leaf_rules(make_census_df(spark, [*rows, (None, 9, "high")])).collect()
    ) == [
        (0, None, 30.0, None, None, "low", 6, 5),
        (1, 30.0, None, None, None, "high", 4, 3),
    ]


def test_single_row_yields_one_leaf_and_smallest_depth(spark):
    people_df = make_census_df(spark, [(30, 9, "only")])
    assert extract_leaf_rules(people_df).collect() == [
        (0, None, None, None, None, "only", 1, 1)
    ]
    assert (
        cross_validate_depths(people_df, depths=(2, 1))
        .filter("chosen")
        .first()
        .max_depth
        == 1
    )


def test_labels_are_ranked_over_all_rows_with_ties_in_code_point_order(spark):
    people_df = make_census_df(
        spark, [(1, 2, "𝄞"), (1, 2, "ｚ"), (None, 2, "b"), (None, 2, "b")]
    )
    encoded_df = features.encode_people(people_df).drop("person_id")
    assert to_multiset(encoded_df) == to_multiset([([1, 2], 1, "ｚ"), ([1, 2], 2, "𝄞")])


def test_indexes_high_cardinality_labels(spark, no_broadcast):
    label_expr = "format_string('%05d', least(id, 49999)) AS category"
    people_df = spark.range(75_000).selectExpr(
        "id AS person_id", "1 age", "2 education_num", label_expr
    )
    encoded_df = features.encode_people(people_df)
    is_correct = (
        "label_index = (decoded + 1) % 50000 AND decoded = least(person_id, 49999)"
    )
    assert encoded_df.filter(is_correct).count() == 75_000


def test_preserves_numeric_and_empty_string_labels(spark, tmp_path):
    rows = [(20, 9, ""), (40, 9, "01"), (60, 9, "1")] * 20
    make_census_df(spark, [*rows, (20, 9, None)]).write.parquet(
        f"{tmp_path}/census_people.parquet"
    )
    predictions_df = queries.census_tree_classifier(spark, str(tmp_path))
    assert to_multiset(predictions_df.select("category", "predicted")) == to_multiset(
        2 * row[2:] for row in rows
    )


def test_assigns_sequential_ids_when_id_column_is_missing(spark, tmp_path):
    rows = [(age, 9, "old" if age > 40 else "young") for age in [20, 60] * 20]
    path = write_csv_file(
        tmp_path / "people.csv", ["age", "education-num", "category"], rows
    )
    predictions = sorted(jobs.classify_people(spark, path).collect())
    assert [(row.person_id, row.predicted) for row in predictions] == [
        (person_id, label) for person_id, (*_, label) in enumerate(rows, 1)
    ]


def test_infers_types_from_all_csv_files_and_ignores_other_files(spark, tmp_path):
    headers = ["whole", "mixed.numbers", "word", "blank"]
    write_csv_file(tmp_path / "a.csv", headers, [(1, 2, 3, ""), (10**20, "", "", "")])
    write_csv_file(tmp_path / "b.csv", headers, [(-1, 0.5, "?", "")])
    (tmp_path / "notes.txt").write_text("not,a\ntable,here")
    assert jobs.profile_csv_folder(spark, str(tmp_path)).collect() == [
        ("whole", "integer", 3, 1e20),
        ("mixed.numbers", "fractional", 2, 2.5),
        ("word", "text", 2, None),
        ("blank", "text", 0, None),
    ]

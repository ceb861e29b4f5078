from math import inf, nan
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citytally.llm import embeddings
from citytally.llm.crowds import NO_CLUSTER, find_dense_clusters
from citytally.llm.embeddings import CosineJoin, cluster_similar_vectors
from citytally.llm.multi_index import fit_multi_index, normalize_rows
from tests.llm.support import find_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def get_classes_and_exact_neighbours(spark, vectors, labels, config):
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    clusters_df = cluster_similar_vectors(spark.createDataFrame(rows, SCHEMA), config)
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels == labels[:, None]
    )
    np.fill_diagonal(adjacency, False)
    return clusters_df.orderBy("vec_id").collect(), [
        np.flatnonzero(row).tolist() for row in adjacency
    ]


def make_pairs_near_threshold(count: int) -> np.ndarray:
    rng = np.random.default_rng(10)
    base = normalize_rows(rng.standard_normal((count, 64)))
    return np.vstack([base, base + 0.047 * rng.standard_normal(base.shape)])


def make_pairs_with_cosine(count: int, cosine: float) -> np.ndarray:
    base, orthogonal = np.random.default_rng(27).standard_normal((2, count, 64))
    base = normalize_rows(base)
    orthogonal = normalize_rows(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    return np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])


def collect_single_label_classes(spark, vectors, config):
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    return cluster_similar_vectors(
        spark.createDataFrame(rows, SCHEMA), config
    ).collect()


@pytest.mark.parametrize("visits", [1, 7, 36, 99])
def test_nearest_cells_are_ordered_by_distance(visits):
    vectors = normalize_rows(np.random.default_rng(11).standard_normal((200, 9)))
    index = fit_multi_index(vectors, 6, seed=0)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    probed_distances = np.take_along_axis(
        distances, index.nearest_cells(vectors, visits), axis=1
    )
    assert probed_distances == pytest.approx(np.sort(distances)[:, :visits], abs=1e-5)


def test_skewed_cells_are_tiled_without_missing_or_duplicate_links(spark):
    rng = np.random.default_rng(12)
    centroids = rng.standard_normal((60, 16))[np.maximum(rng.integers(-40, 60, 500), 0)]
    vectors = centroids * rng.uniform(0.5, 3, (500, 1)) + 0.02 * rng.standard_normal(
        (500, 16)
    )
    vectors[:40] = vectors[40:80]
    labels = rng.integers(0, 2, 500)
    rows, neighbours = get_classes_and_exact_neighbours(
        spark, vectors, labels, CosineJoin(tile_side=32)
    )
    assert [row.n_links for row in rows] == list(map(len, neighbours))
    assert [row.component_id for row in rows] == find_connected_components(neighbours)
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_all_pairs_in_dense_cluster_meet_similarity_threshold():
    angles = np.random.default_rng(24).uniform(0, 2, 3000)
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    spaces = pa.array([5] * len(points))
    vectors = pa.array(points.tolist())
    cluster_ids = (
        find_dense_clusters(spaces, vectors, 0.93, 50).of(spaces, vectors).to_numpy()
    )
    same_cluster = (cluster_ids == cluster_ids[:, None]) & (cluster_ids != NO_CLUSTER)
    assert 0.93 <= (points @ points.T)[same_cluster].min() < 0.931


def test_links_within_between_and_around_dense_clusters_match_brute_force(spark):
    rng = np.random.default_rng(25)
    # Two dense clusters roughly the threshold angle apart, each surrounded by sparser points.
    angles = rng.choice([0, 0.42], 700)
    vectors = rng.choice([0.005, 0.02, 0.1], (700, 1)) * rng.standard_normal((700, 8))
    vectors[:, :2] += np.column_stack([np.cos(angles), np.sin(angles)])
    vectors[:40] = vectors[40:80]
    config = CosineJoin(
        target_recall=1, recall_queries=700, tile_side=32, crowd_size=40
    )
    with patch.object(embeddings, "_tiles", side_effect=embeddings._tiles) as tiles_spy:
        rows, neighbours = get_classes_and_exact_neighbours(
            spark, vectors, rng.integers(0, 2, 700), config
        )
    assert tiles_spy.call_args.args[0].select("crowd").distinct().count() >= 3
    assert [row.n_links for row in rows] == list(map(len, neighbours))
    assert [row.component_id for row in rows] == find_connected_components(neighbours)


def test_dense_cluster_links_are_counted_without_tiling(spark):
    vectors = 1 + 0.05 * np.random.default_rng(26).standard_normal((1500, 16))
    config = CosineJoin(sample_size=100)
    with patch.object(embeddings, "_tiles", side_effect=embeddings._tiles) as tiles_spy:
        rows, _ = get_classes_and_exact_neighbours(
            spark, vectors, np.zeros(1500, int), config
        )
    assert {(row.n_links, row.component_id) for row in rows} == {(1499, 0)}
    assert embeddings._tiles(*tiles_spy.call_args.args).isEmpty()


def test_high_recall_and_no_false_positives_near_threshold(spark):
    vectors = make_pairs_near_threshold(600)
    rows, neighbours = get_classes_and_exact_neighbours(
        spark, vectors, np.zeros(1200, int), CosineJoin()
    )
    assert 300 < sum(map(len, neighbours)) < 1100
    assert all(row.n_links <= len(expected) for row, expected in zip(rows, neighbours))
    assert sum(row.n_links for row in rows) >= 0.9 * sum(map(len, neighbours))


def test_probes_more_cells_until_target_recall_is_reached(spark):
    with patch("citytally.llm.embeddings.visits_for_recall", return_value=1):
        vectors = make_pairs_near_threshold(250)
        rows, neighbours = get_classes_and_exact_neighbours(
            spark, vectors, np.zeros(500, int), CosineJoin()
        )
    recall = sum(row.n_links for row in rows) / sum(map(len, neighbours))
    assert rows[0].recall == pytest.approx(recall) and recall >= 0.95


@pytest.mark.parametrize("options", [{}, {"rows_per_codeword": 10}])
def test_recall_holds_when_table_is_much_larger_than_sample(spark, options):
    vectors = make_pairs_with_cosine(8000, 0.932)
    # This sample size would give ten training rows for each of the 126 codewords.
    config = CosineJoin(sample_size=1260, cell_size=1, **options)
    with patch.object(
        embeddings, "fit_multi_index", side_effect=fit_multi_index
    ) as fit_spy:
        rows = collect_single_label_classes(spark, vectors, config)
    exact_link_count = sum(
        ((batch @ vectors.T >= 0.93).sum() - len(batch))
        for batch in np.split(vectors, 16)
    )
    recall = sum(row.n_links for row in rows) / exact_link_count
    assert recall >= 0.94 and rows[0].recall == pytest.approx(recall, abs=0.025)
    train_vectors, codeword_count, _ = fit_spy.call_args.args
    assert len(train_vectors) >= config.rows_per_codeword * codeword_count


def test_adds_recall_queries_until_rare_links_are_sampled(spark):
    singletons = np.random.default_rng(28).standard_normal((1500, 64))
    vectors = np.vstack([singletons, make_pairs_with_cosine(3, 0.97)])
    with patch("citytally.llm.embeddings.visits_for_recall", return_value=1):
        rows = collect_single_label_classes(
            spark, vectors, CosineJoin(recall_queries=32)
        )
    assert sum(row.n_links for row in rows) == 6
    assert {(row.recall, row.recall_links) for row in rows} == {(1.0, 6)}


def test_recall_is_null_without_links(spark):
    vectors = np.random.default_rng(29).standard_normal((50, 64))
    rows = collect_single_label_classes(spark, vectors, CosineJoin())
    assert rows[0].recall is None and rows[0].recall_links == 0


def test_invalid_vectors_are_unmatched_and_duplicate_rows_cluster_together(
    spark, no_broadcast
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ]
    singletons = [(vector, 1) for vector in 2 * invalid_vectors] + 2 * [
        ([1.0, 2.0], None)
    ]
    singletons += [([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1), ([-1.0, -2.0], 1), ([3.0], 1)]
    rows = [(100 + i, *row) for i, row in enumerate(singletons)]
    rows += 2 * [(7, [1.0, 2.0], 1)] + [
        (None, [1e-200, 2e-200], 1),
        (5, [1e200, 2e200], 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"kept": F.lit(1), "node": F.lit("x")}
    )
    actual = [
        tuple(row)[:4]
        for row in cluster_similar_vectors(df).orderBy("vec_id").collect()
    ]
    assert actual[:4] == [
        (None, 3, 5, False),
        (5, 3, 5, True),
        (7, 3, 5, False),
        (7, 3, 5, False),
    ]
    assert actual[4:] == [(100 + i, 0, 100 + i, True) for i in range(len(singletons))]


@pytest.mark.parametrize("rows", [[], [(1, [2.0], 0)]])
def test_handles_tables_too_small_to_index(spark, rows):
    actual = cluster_similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(row) for row in actual] == [(1, 0, 1, True, None, 0)] * len(rows)

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from citytally.operators import graph
from citytally.operators.pagerank import page_rank
from citytally.plans.bikes.queries import station_rank
from citytally.session import session_settings
from tests.support import to_multiset, run_sql

WITH_AND_WITHOUT_BROADCAST = pytest.mark.parametrize("threshold", ["10MB", "-1"])


@pytest.fixture(scope="module")
def links():
    """Return an edge list combining a sparse random graph, a hub, a clique and a chain."""
    rng = random.Random(9)
    edges = {tuple(sorted(rng.sample(range(150), 2))) for _ in range(130)}
    edges |= {(node, 500) for node in range(0, 150, 5)}
    edges |= set(combinations(range(200, 207), 2)) | set(pairwise(range(300, 310)))
    return [(f"n{a}", f"n{b}") for a, b in sorted(edges)]


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "a string, b string")


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def compute_distances(adjacency, source):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@WITH_AND_WITHOUT_BROADCAST
def test_triangles(spark, links, threshold):
    adjacency = build_adjacency(links)
    expected = {
        tuple(sorted((a, b, c))) for a, b in links for c in adjacency[a] & adjacency[b]
    }
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert to_multiset(
            graph.find_triangles(make_edges_df(spark, links))
        ) == to_multiset(zip(expected))


def test_find_triangles_is_not_quadratic_in_hub_degree(spark):
    """The hub of this fan graph has 5 * 10**9 pairs of neighbours."""
    hub_edges_df = spark.range(1, 100_001).selectExpr("0L AS a", "id AS b")
    chain_edges_df = spark.range(1, 100_000).selectExpr("id AS a", "id + 1 AS b")
    assert graph.find_triangles(hub_edges_df.union(chain_edges_df)).count() == 99_999


@WITH_AND_WITHOUT_BROADCAST
def test_connected_components(spark, links, threshold):
    adjacency = build_adjacency(links)
    reachable = {node: compute_distances(adjacency, node) for node in adjacency}
    expected = [
        (node, min(members), len(members)) for node, members in reachable.items()
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert to_multiset(
            graph.connected_components(make_edges_df(spark, links))
        ) == to_multiset(expected)


def test_long_chain_is_one_component(spark):
    chain_df = spark.range(2000).selectExpr("id AS a", "id + 1 AS b")
    assert to_multiset(graph.connected_components(chain_df)) == to_multiset(
        (node, 0, 2001) for node in range(2001)
    )


@WITH_AND_WITHOUT_BROADCAST
def test_hop_distances(spark, links, threshold, monkeypatch):
    monkeypatch.setattr(graph, "_MAX_OPEN_LEVELS", 3)
    source_df = spark.createDataFrame([("n500",)], "node string")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        hops_df = graph.compute_hop_distances(make_edges_df(spark, links), source_df)
        assert to_multiset(hops_df) == to_multiset(
            compute_distances(build_adjacency(links), "n500").items()
        )


def compute_exact_pagerank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(target), nodes.index(source)] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - damping * transitions / transitions.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(system, np.full(len(nodes), 1 - damping) / len(nodes)),
        )
    )


def assert_pagerank_matches(scores, edges):
    scores = dict(scores.collect())
    assert scores == pytest.approx(compute_exact_pagerank(edges), rel=1e-4)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


def test_pagerank_with_dangling_nodes_self_loops_and_cycles(spark):
    edges = [
        ("in", "a", 1),
        ("in", "end", 9),
        ("a", "b", 2),
        ("b", "a", 5),
        ("trap", "trap", 1),
    ]
    edges += [(f"s{n}", f"end{n % 2}", 1) for n in range(5)]
    assert_pagerank_matches(
        page_rank(spark.createDataFrame(edges, ["source", "target", "weight"])), edges
    )


def test_station_ranks_match_linear_system_solution(spark, data_dir, no_broadcast):
    _, edges = run_sql(
        "SELECT start_station_name AS a, end_station_name AS b, count(*) FROM bike_trips"
        " WHERE a <> '' AND b <> '' GROUP BY ALL",
        data_dir,
    )
    assert_pagerank_matches(station_rank(spark, data_dir), edges)

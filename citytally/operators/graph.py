"""Triangle enumeration, connected components and hop distances for undirected graphs.

A graph is an edge list, `links`, with endpoint columns `a` and `b` and no self-loops or
duplicate edges. Iterative algorithms write their state to the shared checkpoint directory after
each iteration and collect only a few aggregate metrics to the driver.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.operators.joins import lookup_join, sized_lookup_join
from citytally.sources.scratch import (
    CheckpointResult,
    checkpoint,
    checkpoint_with_metrics,
    materialize,
)

_MAX_OPEN_LEVELS = 64


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Expand each edge into two (`node`, `neighbour`) rows, one per direction."""
    directed_edges = (
        F.struct(F.col(src_col).alias("node"), F.col(dst_col).alias("neighbour"))
        for src_col, dst_col in ("ab", "ba")
    )
    return links.select(F.inline(F.array(*directed_edges)))


def compute_degrees(links: DataFrame) -> DataFrame:
    """Return each `node` with its `degree`, the number of incident edges."""
    return symmetrize_edges(links).groupBy("node").agg(F.count("*").alias("degree"))


def find_triangles(links: DataFrame) -> DataFrame:
    """Return one row per triangle, with its three nodes in the sorted array `nodes`.

    Each edge is oriented from its lower-degree endpoint to its higher-degree endpoint. This bounds
    out-degree by sqrt(2 * edge count) and leaves hubs with almost no outgoing edges. Triangles are
    found by intersecting the adjacency lists of each edge's endpoints, which avoids enumerating
    all pairs of neighbours.
    """
    links = materialize(links, "links")
    degrees = compute_degrees(links)
    for endpoint in "ab":
        links = lookup_join(
            links, degrees.toDF(endpoint, f"{endpoint}_degree"), [endpoint]
        )
    ranked_endpoints = [
        F.struct(F.col(f"{endpoint}_degree").alias("by"), F.col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    oriented_edges = links.select(
        F.least(*ranked_endpoints)["node"].alias("low"),
        F.greatest(*ranked_endpoints)["node"].alias("high"),
    )
    adjacency = materialize(
        oriented_edges.groupBy("low").agg(F.collect_list("high").alias("above")),
        "above",
    )
    return (
        adjacency.withColumn("middle", F.explode("above"))
        .join(adjacency.toDF("middle", "above_middle").hint("merge"), "middle")
        .withColumn("top", F.explode(F.array_intersect("above", "above_middle")))
        .select(F.sort_array(F.array("low", "middle", "top")).alias("nodes"))
    )


def _assign_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` a `leader`: whichever of it and its neighbours has the lowest random rank."""
    ranked_endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("node", "neighbour")
    )
    return (
        symmetrize_edges(links)
        .groupBy("node")
        .agg(F.min(F.least(*ranked_endpoints))["node"].alias("leader"))
    )


def _contract_graph(leaders: CheckpointResult, links: DataFrame) -> DataFrame:
    """Replace each node with its leader, dropping self-loops and duplicate edges."""
    leader_cols = ["a_leader", "b_leader"]
    for endpoint, leader_col in zip("ab", leader_cols):
        links = sized_lookup_join(
            links, leaders.rows.toDF(endpoint, leader_col), endpoint, leaders.size_bytes
        )
    non_loop_edges = links.filter("a_leader != b_leader")
    return non_loop_edges.select(
        F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b")
    ).distinct()


def _resolve_final_leaders(passes: Sequence[CheckpointResult]) -> DataFrame:
    """Map each original `node` to its final `leader` by joining the passes in reverse order."""
    assignments = passes[-1].rows
    for later_pass, earlier_pass in pairwise(reversed(passes)):
        final_leaders = assignments.toDF("leader", "last")
        assignments = sized_lookup_join(
            earlier_pass.rows, final_leaders, "leader", later_pass.size_bytes, "left"
        ).select("node", F.coalesce("last", "leader").alias("leader"))
    return assignments


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (labelled by its smallest node) and component `size`.

    Uses randomized contraction: each pass assigns new random ranks and merges every node into the
    lowest-ranked of itself and its neighbours. This shrinks any graph, including long chains, by
    a constant fraction, so the number of passes is logarithmic and each is cheaper than the last
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    links = materialize(links, "links")
    passes: list[CheckpointResult] = []
    while not (passes and links.isEmpty()):
        passes.append(checkpoint_with_metrics(_assign_leaders(links, seed=len(passes))))
        links = materialize(_contract_graph(passes[-1], links), "links")
    assignments = checkpoint(_resolve_final_leaders(passes))
    components = assignments.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(assignments, components, ["leader"]).drop("leader")


def compute_hop_distances(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources` with its shortest distance in `hops`.

    Runs a multi-source breadth-first search, one level per iteration. Every iteration scans
    `links`, so callers should materialize it first. A neighbour of the frontier can only be in
    the previous, current or next level, so the search never rescans older levels.
    """
    directed_edges = symmetrize_edges(links)
    level = checkpoint_with_metrics(
        sources.select("node", F.lit(0).alias("hops")).distinct()
    )
    recent_levels = [level.rows]
    visited_levels = [level.rows]
    for hops in count(1):
        frontier = level.rows.select("node")
        neighbours = sized_lookup_join(
            directed_edges, frontier, "node", level.size_bytes, "left_semi"
        ).select(F.col("neighbour").alias("node"), F.lit(hops).alias("hops"))
        candidates_by_node = reduce(DataFrame.union, recent_levels, neighbours).groupBy(
            "node"
        )
        level = checkpoint_with_metrics(
            candidates_by_node.agg(F.min("hops").alias("hops")).filter(
                F.col("hops") == hops
            )
        )
        if not level.row_count:
            break
        recent_levels = [recent_levels[-1], level.rows]
        visited_levels.append(level.rows)
        if len(visited_levels) == _MAX_OPEN_LEVELS:
            visited_levels = [checkpoint(reduce(DataFrame.union, visited_levels))]
    return reduce(DataFrame.union, visited_levels)

"""Build clusters from per-task similarity links without materializing the full edge list.

Identical items are collapsed into one `node` with a `copies` count. Nodes are compared in tiles of
bounded size. Each tile emits one row per linked node, so its output for a group of near-duplicates
is linear rather than quadratic in the number of members.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.llm.tasks import stored
from citytally.operators.graph import connected_components
from citytally.operators.joins import lookup_join

TILE_SUMMARY_SCHEMA = "node long, root long, links long"


def _find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, using union-find."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def summarize_tile(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return each linked node's tile-local `root` and its `links` count, weighted by `copies`."""
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    degrees = np.bincount(
        node_indices[src], tile["copies"].to_numpy()[dst], minlength=len(nodes)
    )
    roots = nodes[_find_roots(len(nodes), node_indices[left], node_indices[right])]
    linked = degrees > 0
    return pa.table(
        {
            "node": nodes[linked],
            "root": roots[linked],
            "links": degrees[linked].astype(np.int64),
        }
    )


def find_summary_components(summaries: DataFrame) -> DataFrame:
    """Return the connected `component` of each `node` linked in the tile summaries."""
    edges = (
        summaries.filter("root != node")
        .select("root", "node")
        .toDF("a", "b")
        .distinct()
    )
    return connected_components(edges).select("node", "component")


def resolve_clusters(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the `digest`, `n_links` and `leader` of every node with duplicates or links.

    `nodes` must have a `node` id, a `digest`, a `copies` count and the key of the `first` copy.
    The leader is the minimum `first` in the node's connected component. `n_links` is accurate
    provided each link appears in exactly one summary.
    """
    summaries = stored(summaries, "tile-summaries")
    degrees = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = find_summary_components(summaries).join(degrees, "node")
    members = nodes.join(linked_nodes, "node", "left").select(
        "digest",
        "first",
        F.coalesce("component", "node").alias("component"),
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
    )
    members = stored(members.filter("n_links > 0"), "members")
    leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    return lookup_join(members, leaders, ["component"]).select(
        "digest", "n_links", "leader"
    )

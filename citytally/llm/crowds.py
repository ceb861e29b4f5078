"""Dense clusters of near-identical vectors, whose links are counted without pairwise comparison.

Two vectors within half the threshold angle of the same centroid are within the threshold angle of
each other. All members of a cluster are therefore linked, and only need comparing with vectors
outside it. Centroids are estimated from a sample; any cluster it misses falls back to the regular
tiled comparison. The `crowd` column holds the cluster id.
"""

from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.llm.multi_index import as_matrix, normalize_rows
from citytally.operators.joins import lookup_join

NO_CLUSTER = -1

_MIN_SAMPLED_MEMBERS = 3
# Well above cosine rounding error, so every pair of members meets the threshold.
_MARGIN = 1e-9


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of the same dimension to a matrix of L2-normalized rows."""
    return normalize_rows(as_matrix(vectors, len(vectors[0])))


class DenseClusters(NamedTuple):
    """Cluster centroids per space, and the minimum cosine similarity required for membership."""

    centres: dict[int, np.ndarray]
    min_cosine: float

    def of(self, spaces: pa.Array, vectors: pa.ListArray) -> pa.Array:
        """Return each vector's cluster id within its space, or `NO_CLUSTER`."""
        spaces = spaces.to_numpy()
        cluster_ids = np.full(len(vectors), NO_CLUSTER, np.int32)
        for space in self.centres.keys() & set(spaces.tolist()):
            in_space = spaces == space
            similarities = (
                _normalize_vectors(vectors.filter(in_space)) @ self.centres[space].T
            )
            is_member = similarities.max(axis=1) >= self.min_cosine
            cluster_ids[in_space] = np.where(
                is_member, similarities.argmax(axis=1), NO_CLUSTER
            )
        return pa.array(cluster_ids)


def find_dense_clusters(
    spaces: pa.Array, vectors: pa.ListArray, threshold: float, min_members: float
) -> DenseClusters:
    """Greedily find centroids of groups of at least `min_members` vectors similar to a seed."""
    spaces, centroids = spaces.to_numpy(), {}
    min_members = max(min_members, _MIN_SAMPLED_MEMBERS)
    distinct_spaces, sizes = np.unique(spaces, return_counts=True)
    for space in distinct_spaces[sizes >= min_members].tolist():
        remaining = _normalize_vectors(vectors.filter(spaces == space))
        means = []
        while len(remaining) >= min_members:
            is_similar = remaining @ remaining[0] >= threshold
            if is_similar.sum() >= min_members:
                means.append(remaining[is_similar].mean(axis=0))
                remaining = remaining[~is_similar]
            else:
                remaining = remaining[1:]
        if means:
            centroids[space] = normalize_rows(np.array(means))
    return DenseClusters(centroids, sqrt((1 + threshold) / 2) + _MARGIN)


def summarize_cluster_links(nodes: DataFrame) -> DataFrame:
    """Summarize the links within dense clusters, using the tile summary schema."""
    keys = ["space", "crowd"]
    members = nodes.filter(F.col("crowd") != NO_CLUSTER)
    totals = members.groupBy(keys).agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    linked = lookup_join(members, totals, keys).filter("rows > copies")
    return linked.select(
        "node", "root", (F.col("rows") - F.col("copies")).alias("links")
    )

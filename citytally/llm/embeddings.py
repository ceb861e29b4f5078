"""Near-duplicate vector detection by cosine similarity, using an inverted multi-index.

Identical vectors are deduplicated into one node. Each node is indexed in one cell and probes its
nearest cells, where it is compared exactly with the indexed nodes of the same label. Large cells
are split into tiles to bound the number of indexed and probing nodes per task. Members of a dense
cluster are known to be linked (see `crowds`), so they are never compared with each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytally.functions import ColumnOrName, as_column
from citytally.llm.arrays import flat, to_list_array, struct
from citytally.llm.crowds import (
    NO_CLUSTER,
    DenseClusters,
    summarize_cluster_links,
    find_dense_clusters,
)
from citytally.llm.links import TILE_SUMMARY_SCHEMA, resolve_clusters, summarize_tile
from citytally.llm.multi_index import (
    MultiIndex,
    as_matrix,
    cosine_similarities,
    fit_multi_index,
    either_probes_other,
    visits_for_recall,
)
from citytally.llm.tasks import (
    Batches,
    apply_arrow_udf,
    bounded_sample,
    map_batches,
    stored,
    with_struct_fields,
)
from citytally.operators.joins import lookup_join

_MIN_CODEWORDS, _MAX_CODEWORDS = 12, 1024
_QUERIES_PER_BATCH = 256


@dataclass(frozen=True)
class CosineJoin:
    """Configuration for the similarity threshold, index training and recall evaluation.

    The codebooks are sized for about `cell_size` vectors per cell of the largest label, and trained
    on `sample_size` vectors or `rows_per_codeword` per codeword, whichever is larger. Up to
    `sample_size` holdout vectors are used to tune the number of probes.

    Recall is measured by comparing holdout vectors with all vectors, starting with about
    `recall_queries` and adding more until `recall_links` true links are seen or the holdout set is
    exhausted. A table with fewer links is therefore compared by brute force within each label.

    A tile holds about `tile_side` indexed nodes and as many probing nodes. Near-identical vectors
    form a dense cluster if its size, estimated from the sample, is at least `crowd_size`.
    """

    threshold: float = 0.93
    target_recall: float = 0.95
    sample_size: int = 8192
    recall_queries: int = 512
    cell_size: int = 64
    tile_side: int = 256
    crowd_size: int = 256
    seed: int = 0
    rows_per_codeword: int = 32
    recall_links: int = 300

    def __post_init__(self):
        if not (-1 <= self.threshold <= 1 and 0 <= self.target_recall <= 1):
            raise ValueError("threshold must be a cosine, and target_recall a share")


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and vector, or null if either is invalid."""
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    hashes = F.xxhash64("label", "vector").alias("high"), F.xxhash64(
        "vector", "label"
    ).alias("low")
    return F.when(is_valid, F.struct(*hashes))


def _extract_vectors(table: pa.Table) -> np.ndarray:
    """Return the `vector` column as a matrix. All rows must belong to the same space."""
    return as_matrix(table["vector"].combine_chunks(), len(table["vector"][0]))


def _extract_cells(table: pa.Table) -> np.ndarray:
    return flat(table["cells"].combine_chunks())[1].reshape(len(table), -1)


def _find_probe_cells(
    index: MultiIndex, vectors: pa.ListArray, probe_count: int
) -> pa.ListArray:
    cells = index.nearest_cells(as_matrix(vectors, index.width), probe_count)
    return to_list_array(np.arange(len(cells) + 1) * cells.shape[1], cells.ravel())


def _with_probe_cells(
    nodes: DataFrame, index: MultiIndex, probe_count: int, clusters: DenseClusters
) -> DataFrame:
    def assign_batch(spaces: pa.Array, vectors: pa.ListArray) -> pa.StructArray:
        return struct(
            cells=_find_probe_cells(index, vectors, probe_count),
            crowd=clusters.of(spaces, vectors),
        )

    schema = "cells array<int>, crowd int"
    assignments = apply_arrow_udf(
        nodes.sparkSession, assign_batch, schema, "space", "vector"
    )
    return with_struct_fields(
        nodes.select("node", "copies", "space", "vector"), assignments
    )


def _count_links(
    indexed: DataFrame, queries: pa.Table, threshold: float
) -> tuple[int, int]:
    """Count the queries' true links outside their dense clusters, and how many the index finds."""

    def count_block_links(query_block: pa.Table, block: pa.Table) -> tuple[int, int]:
        is_linked = (
            cosine_similarities(_extract_vectors(query_block), _extract_vectors(block))
            >= threshold
        )
        is_linked &= query_block["node"].to_numpy()[:, None] != block["node"].to_numpy()
        cluster_ids = block["crowd"].to_numpy()
        is_linked &= (query_block["crowd"].to_numpy()[:, None] != cluster_ids) | (
            cluster_ids == NO_CLUSTER
        )
        block_cells = _extract_cells(block)
        found_links = 0
        for cells, match_mask in zip(_extract_cells(query_block), is_linked):
            if match_mask.any():
                found_links += either_probes_other(
                    cells[None], block_cells[match_mask]
                ).sum()
        return is_linked.sum(), found_links

    def count_partition_links(batches: Batches) -> Batches:
        totals = np.zeros(2, np.int64)
        query_spaces = queries["space"].to_numpy()
        for batch in batches:
            spaces = batch["space"].to_numpy()
            for space in np.intersect1d(spaces, query_spaces):
                queries_in_space = queries.filter(query_spaces == space)
                block = pa.table(batch.filter(spaces == space))
                for start in range(0, len(queries_in_space), _QUERIES_PER_BATCH):
                    totals += count_block_links(
                        queries_in_space.slice(start, _QUERIES_PER_BATCH), block
                    )
        yield pa.record_batch({"links": totals[:1], "found": totals[1:]})

    counts = map_batches(indexed, count_partition_links, "links long, found long")
    return tuple(counts.agg(F.sum("links"), F.sum("found")).first())


def _iter_query_blocks(
    holdout: DataFrame, holdout_count: int, config: CosineJoin
) -> Iterator[DataFrame]:
    """Yield each holdout `node` once, in hash-based blocks that grow to about the sample size."""
    bucket = F.pmod(F.xxhash64("draw"), F.lit(holdout_count))
    start, size = 0, max(config.recall_queries, 1)
    while start < holdout_count:
        yield holdout.filter(bucket.between(start, start + size - 1)).select("node")
        start = start + size
        size = max(size, min(4 * size, config.sample_size))


def _measure_recall(
    indexed: DataFrame, query_blocks: Iterator[DataFrame], config: CosineJoin
) -> tuple[float | None, int]:
    """Return the index's recall (None without true links) and the number of true links seen."""
    true_links = found_links = 0
    for block in query_blocks:
        queries = indexed.join(F.broadcast(block), "node", "semi").toArrow()
        block_links, block_found = _count_links(indexed, queries, config.threshold)
        true_links = true_links + block_links
        found_links = found_links + block_found
        if true_links >= config.recall_links:
            break
    return found_links / true_links if true_links else None, true_links


def _split_train_holdout(
    nodes: DataFrame, node_count: int, size: int
) -> tuple[pa.ListArray, DataFrame, int]:
    """Return up to `size` training vectors, the holdout nodes, and the holdout count.

    Training vectors lie closer to the codewords and need fewer probes to find their matches, so
    they would overestimate recall. At least half the nodes are held out, unless there are at most
    `size` nodes, in which case all of them are used for both training and evaluation.
    """
    train_on_all = node_count <= size
    size = size if train_on_all else min(size, node_count // 2)
    train_sample = (
        bounded_sample(nodes, "digest", node_count, size)
        .select("node", "vector")
        .toArrow()
    )
    if not train_on_all:
        train_nodes = nodes.sparkSession.createDataFrame(train_sample.select(["node"]))
        nodes = nodes.join(F.broadcast(train_nodes), "node", "anti")
        node_count = node_count - len(train_sample)
    # Rehash so that sampling by `draw` is independent of the training sample by `digest`.
    holdout = nodes.withColumn("draw", F.xxhash64("digest"))
    return train_sample["vector"].combine_chunks(), holdout, node_count


def _index_nodes(
    nodes: DataFrame, config: CosineJoin
) -> tuple[DataFrame, float | None, int]:
    """Return the nodes with their `crowd` and probe `cells`, the recall and its true link count."""
    space_sizes = nodes.groupBy("space").count()
    node_count, max_space_size = space_sizes.agg(F.sum("count"), F.max("count")).first()
    if not node_count:
        index = fit_multi_index(np.ones((1, 2)), 1, config.seed)
        return _with_probe_cells(nodes, index, 1, DenseClusters({}, 1.0)), None, 0
    codeword_count = min(
        max(isqrt(max_space_size // config.cell_size), _MIN_CODEWORDS), _MAX_CODEWORDS
    )
    train_size = max(config.sample_size, config.rows_per_codeword * codeword_count)
    train_vectors, holdout, holdout_count = _split_train_holdout(
        nodes, node_count, train_size
    )
    dimension = int(np.median(train_vectors.value_lengths()))
    index = fit_multi_index(
        as_matrix(train_vectors, dimension), codeword_count, config.seed
    )

    sampled_nodes = bounded_sample(holdout, "draw", holdout_count, config.sample_size)
    sample = sampled_nodes.select("space", "vector").toArrow()
    spaces = sample["space"].combine_chunks()
    vectors = sample["vector"].combine_chunks()
    sample_fraction = len(sample) / node_count
    clusters = find_dense_clusters(
        spaces, vectors, config.threshold, config.crowd_size * sample_fraction
    )
    sample_matrix = as_matrix(vectors, dimension)

    probe_count = visits_for_recall(
        index, sample_matrix, config.threshold, config.target_recall, config.seed
    )
    while True:
        indexed = stored(
            _with_probe_cells(nodes, index, probe_count, clusters), "indexed-vectors"
        )
        recall, true_links = _measure_recall(
            indexed, _iter_query_blocks(holdout, holdout_count, config), config
        )
        if recall is None or recall >= config.target_recall:
            return indexed, recall, true_links
        probe_count *= 2


def _tiles(indexed: DataFrame, side: int) -> DataFrame:
    """Assign nodes to tiles (`cell`, `line`, `column`), as indexed (`resident`) or probing nodes.

    Within a cell, each dense cluster's indexed nodes are hash-partitioned into lines and its
    probing nodes into columns, as are the unclustered nodes. Tiles that would compare a dense
    cluster with itself are skipped.
    """
    probes = indexed.select(
        "node", "space", "crowd", F.posexplode("cells").alias("step", "cell")
    )
    is_primary_cell = F.col("step") == 0
    is_indexed = F.col("resident")
    cluster_id = F.col("crowd")
    grid_by_cluster = F.collect_list(F.struct("crowd", F.struct("lines", "columns")))
    cell_grids = (
        probes.groupBy("space", "cell", "crowd")
        .agg(
            F.ceil(F.count_if(is_primary_cell) / side).alias("lines"),
            F.ceil(F.count("*") / side).alias("columns"),
        )
        .groupBy("space", "cell")
        .agg(
            F.map_from_entries(grid_by_cluster).alias("grids"),
            F.sum("lines").alias("all_lines"),
        )
    )
    own_grid = F.col("grids")[cluster_id]
    own_block_count = F.when(is_indexed, own_grid["lines"]).otherwise(
        own_grid["columns"]
    )
    other_block_count = F.when(is_indexed, F.col("grid.columns")).otherwise(
        F.col("grid.lines")
    )
    own_block = F.struct(
        "crowd", F.pmod(F.xxhash64("node"), own_block_count).alias("part")
    )
    other_block = F.struct(F.col("other").alias("crowd"), "part")
    return (
        lookup_join(probes, cell_grids.filter("all_lines > 0"), ["space", "cell"])
        .withColumn(
            "resident",
            F.explode(F.array_distinct(F.array(F.lit(False), is_primary_cell))),
        )
        .select("*", F.explode("grids").alias("other", "grid"))
        .filter(
            (other_block_count > 0)
            & ((cluster_id != F.col("other")) | (cluster_id == NO_CLUSTER))
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), other_block_count - 1)))
        .select(
            "node",
            "cell",
            "resident",
            F.when(is_indexed, own_block).otherwise(other_block).alias("line"),
            F.when(is_indexed, other_block).otherwise(own_block).alias("column"),
        )
    )


def _find_tile_links(tile: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return linked (probing, indexed) row pairs, deduplicating pairs that probe each other."""
    vectors = _extract_vectors(tile)
    cells = _extract_cells(tile)
    nodes = tile["node"].to_numpy()
    is_indexed = tile["resident"].to_numpy()
    probe_rows = np.flatnonzero(~is_indexed)
    indexed_rows = np.flatnonzero(is_indexed)
    left, right = np.nonzero(
        cosine_similarities(vectors[probe_rows], vectors[indexed_rows]) >= threshold
    )
    left = probe_rows[left]
    right = indexed_rows[right]
    is_mutual = (cells[right] == cells[left, :1]).any(axis=1)
    should_emit = (nodes[left] < nodes[right]) | ~is_mutual
    return left[should_emit], right[should_emit]


def cluster_similar_vectors(
    df: DataFrame,
    config: CosineJoin = CosineJoin(),
    *,
    id_column: str = "vec_id",
    vector: ColumnOrName = "embedding",
    label: ColumnOrName = "label",
) -> DataFrame:
    """Return only each row's id, `n_links`, `component_id`, `kept`, `recall` and `recall_links`.

    Vectors with the same label and dimension are linked if the index yields them as a candidate
    pair and their double-precision cosine similarity meets the threshold. Identical vectors are
    always linked, including duplicate rows. Rows with a null label, or a vector that is null, empty
    or zero or has a null or non-finite element, are never linked.

    `component_id` is the smallest id in the connected component, and `kept` flags the rows with
    that id. `recall` is the same in every row and is measured against brute force on links outside
    dense clusters; links inside them are always found. `recall_links` is the number of true links
    it is based on, counted from each query vector. If there were none, `recall` is null.
    """
    vectors = df.select(
        F.col(id_column).alias("id"),
        as_column(label).alias("label"),
        as_column(vector).alias("vector"),
    ).withColumn("digest", _vector_digest())
    distinct_vectors = (
        vectors.filter("digest is not null")
        .groupBy(
            "digest", F.xxhash64("label", F.size("vector")).alias("space"), "vector"
        )
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    )
    nodes = stored(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    indexed, recall, recall_links = _index_nodes(nodes, config)
    threshold = config.threshold

    def summarize(tile: pa.Table) -> pa.Table:
        return summarize_tile(tile, *_find_tile_links(tile, threshold))

    summaries = (
        indexed.join(_tiles(indexed, config.tile_side), "node")
        .groupBy("space", "cell", "line", "column")
        .applyInArrow(summarize, TILE_SUMMARY_SCHEMA)
        .union(summarize_cluster_links(indexed))
    )
    component_id = F.coalesce("leader", "id")
    return vectors.join(resolve_clusters(nodes, summaries), "digest", "left").select(
        F.col("id").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
        F.lit(recall).cast("double").alias("recall"),
        F.lit(recall_links).cast("long").alias("recall_links"),
    )

"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

1. Deduplicate identical shingle sets into one node, so exact duplicates add no further work.
2. Prune nodes with too many shingles unique to them. In most corpora this removes most nodes.
3. Only the count of unique shingles matters. Nodes of equal size with the same shared shingles,
   such as a template with serial numbers, are `variants` of one `core` with one representative.
4. Sort shared shingles by ascending frequency for prefix filtering. The prefixes of similar sets
   must overlap, and boilerplate only appears in a prefix if the text contains little else.
5. Group nodes by `anchor`, their prefix shingle that occurs in the most prefixes. Near-duplicates
   usually share an anchor. Split the groups into blocks of bounded size.
6. Each pair of blocks with overlapping prefixes forms a tile, which `set_index` joins. A node is
   only sent to tiles where it has a candidate, and each node pair belongs to one tile.

There is no capping or sampling: every link is found, barring 64-bit hash collisions. Counting
links in a large group of near-duplicates requires a tile for every pair of blocks. Clustering
alone needs far fewer: adjacent blocks are compared first, and connected nodes are not recompared.
"""

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytally.functions import ColumnOrName
from citytally.llm.links import (
    TILE_SUMMARY_SCHEMA,
    find_summary_components,
    resolve_clusters,
    summarize_tile,
)
from citytally.llm.set_index import find_tile_links
from citytally.llm.shingles import compute_signatures, build_shingle_sets
from citytally.llm.tasks import (
    apply_arrow_udf,
    stored,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from citytally.operators.joins import lookup_join


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity and blocking settings for the Jaccard self-join.

    A block holds about `block_sets` sets or `block_shingles` shingles, whichever limit is reached
    first, which bounds task memory. When links are not counted, a group with more than
    `crowded_blocks` blocks triggers an initial pass over adjacent blocks. The blocking settings
    do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_sets: int = 256
    block_shingles: int = 500_000
    crowded_blocks: int = 16

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so comparisons can use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)


def _row_key(id_column: str, text: ColumnOrName) -> Column:
    """Build a key that sorts by id, nulls last, and disambiguates duplicate ids by text hash."""
    id_ = F.col(id_column)
    return F.struct(
        id_.isNull().alias("no_id"), id_.alias("id"), F.xxhash64(text).alias("text")
    )


def _serialize_row_key(row: Column) -> Column:
    """Serialize a row key to a string. Joins cast struct keys, which prevents shuffle reuse."""
    return F.concat_ws(":", row["text"], row["id"].cast("string"))


def _compute_set_signatures(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Compute the `digest`, `size` and `watched` shingles of each row's shingle set."""
    # Sample twice the maximum Jaccard distance: enough to prune sets that are half unique shingles.
    sample_fraction = 2 * (1 - join.threshold)
    width = join.shingle_words
    signature = apply_arrow_udf(
        texts.sparkSession,
        lambda batch: compute_signatures(
            build_shingle_sets(batch, width), sample_fraction
        ),
        "digest binary, size long, watched array<long>",
        "text",
    )
    return with_struct_fields(texts, signature).drop("text")


def _build_nodes(signatures: DataFrame, ratio: Fraction) -> DataFrame:
    """Build one node per distinct non-empty shingle set.

    `may_link` is false if the node has too many unique shingles to reach the threshold.
    """
    owner = F.xxhash64("digest").alias("owner")
    unique_counts = (
        signatures.select(owner, F.explode("watched").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("private"))
    )
    max_overlap = F.col("size") - F.zeroifnull("private")
    return (
        signatures.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("row").alias("first"), F.count("*").alias("copies"))
        .select("*", owner)
        .join(unique_counts, "owner", "left")
        .withColumn(
            "may_link",
            max_overlap * ratio.denominator >= F.col("size") * ratio.numerator,
        )
        .select(F.monotonically_increasing_id().alias("node"), "*")
        .drop("owner", "private")
    )


def _build_candidate_shingle_sets(
    texts: DataFrame, nodes: DataFrame, width: int
) -> DataFrame:
    """Build the full shingle set of each `may_link` node from its first text."""
    shingles = apply_arrow_udf(
        texts.sparkSession,
        lambda batch: build_shingle_sets(batch, width),
        "array<long>",
        "text",
    )
    candidates = nodes.filter("may_link").select(
        F.col("first").alias("row"), "node", "copies", "size"
    )
    deduplicated = texts.join(candidates, "row").dropDuplicates(["row"])
    return deduplicated.select("node", "copies", "size", shingles.alias("shingles"))


def _extract_shared_shingles(shingle_sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each node's shared shingles, rarest first, dropping nodes with too few to link.

    `core` is a 128-bit hash of the shared shingles and the full set's `size`.
    """
    exploded = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
    shared = stored(
        exploded.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ]
    core_hash = F.struct(F.xxhash64("size", "shingles"), F.xxhash64("shingles", "size"))
    return (
        exploded.join(shared, "shingle")
        .groupBy("node")
        .agg(sorted_shingles.alias("shingles"), F.count("*").alias("shared"))
        .join(shingle_sets.drop("shingles"), "node")
        .filter(F.col("shared") * ratio.denominator >= F.col("size") * ratio.numerator)
        .withColumn("core", core_hash)
    )


def _deduplicate_cores(shared_sets: DataFrame) -> DataFrame:
    """Keep one representative node per core, with its `variants` count and total `copies`."""
    return shared_sets.groupBy("core", "size", "shared", "shingles").agg(
        F.min("node").alias("node"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
    )


def _build_prefix_entries(cores: DataFrame, ratio: Fraction) -> DataFrame:
    """Return one row per shared prefix shingle, with the count `remaining` from its position."""
    num, denom = ratio.as_integer_ratio()
    # Unique shingles sort first. The prefix ends once too few remain to reach the threshold.
    prefix = F.slice(
        "shingles", 1, F.expr(f"int(shared - (size * {num} - 1) div {denom})")
    )
    entries = cores.select(
        "node", "size", "shared", F.posexplode(prefix).alias("place", "shingle")
    )
    return entries.selectExpr("node", "size", "shingle", "shared - place AS remaining")


def _max_candidate_size(ratio: Fraction) -> Column:
    """Return the maximum size of a matching set if this entry is the first common shingle."""
    num, denom = ratio.as_integer_ratio()
    return F.expr(f"remaining * {num + denom} div {num} - size")


def _assign_anchors(entries: DataFrame, ratio: Fraction) -> DataFrame:
    """Assign each node an `anchor` and a `prefix` of entries whose posting lists can yield a pair.

    `settled` starts as false. It is set once all nodes with that anchor are known to be in the
    same cluster.
    """
    candidate_shingles = (
        entries.groupBy("shingle")
        .agg(
            F.count("*").alias("length"),
            F.bool_or(_max_candidate_size(ratio) >= F.col("size")).alias("early"),
        )
        .filter("length > 1 and early")
    )
    return (
        lookup_join(entries, candidate_shingles, ["shingle"])
        .groupBy("node", "size")
        .agg(
            F.max(F.struct("length", "shingle"))["shingle"].alias("anchor"),
            F.collect_list(F.struct("shingle", "remaining")).alias("prefix"),
        )
        .withColumn("settled", F.lit(False))
    )


def _find_candidate_anchors(anchored: DataFrame, ratio: Fraction) -> DataFrame:
    """Pair each node and its `anchor` with every `other` anchor whose group has a candidate."""
    entries = anchored.select("node", "size", "anchor", "settled", F.inline("prefix"))
    size_bounds = entries.groupBy("shingle", F.col("anchor").alias("other")).agg(
        F.min("size").alias("smallest"),
        F.max(_max_candidate_size(ratio)).alias("largest_partner"),
    )
    return (
        lookup_join(entries, size_bounds, ["shingle"])
        .filter(_max_candidate_size(ratio) >= F.col("smallest"))
        .filter("largest_partner >= size and not (settled and other = anchor)")
        .select("node", "anchor", "other")
        .distinct()
    )


def _find_oversized_groups(anchored: DataFrame, join: JaccardJoin) -> DataFrame:
    """Find anchor groups that exceed one block, with the required block count as `parts`."""
    n_blocks = F.greatest(
        F.count("*") / join.block_sets, F.sum("size") / join.block_shingles
    )
    groups = anchored.groupBy("anchor").agg(
        F.least(F.ceil(n_blocks), F.count("*")).alias("parts")
    )
    return stored(groups.filter("parts > 1"), "large-groups")


def _tiles(
    anchored: DataFrame,
    large: DataFrame,
    ratio: Fraction,
    neighbours_only: bool = False,
) -> DataFrame:
    """Assign nodes to tiles, keyed by `low` and `high` block, and flag the index and probe sides.

    With `neighbours_only`, keep only tiles of large groups whose block numbers differ by at most 1.
    """
    own_salt = F.pmod(F.xxhash64("node"), F.col("parts"))
    own_block = F.struct("anchor", own_salt.alias("part"))
    other_block = F.struct(F.col("other").alias("anchor"), "part")
    candidates = (
        _find_candidate_anchors(anchored, ratio)
        .join(large, "anchor", "left")
        .join(large.toDF("other", "other_parts"), "other", "left")
        .fillna(1, ["parts", "other_parts"])
    )
    first, last = F.lit(0), F.col("other_parts") - 1
    if neighbours_only:
        first = F.greatest(first, own_salt - 1)
        last = F.least(last, own_salt + 1)
        candidates = candidates.filter("parts > 1 or other_parts > 1").filter(
            first <= last
        )
    return candidates.withColumn("part", F.explode(F.sequence(first, last))).select(
        "node",
        F.least(own_block, other_block).alias("low"),
        F.greatest(own_block, other_block).alias("high"),
        (own_block <= other_block).alias("indexed"),
        (own_block >= other_block).alias("probes"),
    )


def _tile_summaries(
    cores: DataFrame, anchored: DataFrame, tiles: DataFrame, ratio: Fraction
) -> DataFrame:
    """Shuffle cores to their tiles, run the similarity join per tile and summarize the links."""

    def summarize(tile: pa.Table) -> pa.Table:
        return summarize_tile(tile, *find_tile_links(tile, ratio))

    summaries = (
        cores.select("node", "copies", "size", "shingles")
        .join(anchored.select("node", "prefix"), "node")
        .join(tiles, "node")
        .groupBy("low", "high")
        .applyInArrow(summarize, TILE_SUMMARY_SCHEMA)
    )
    return stored(summaries, "core-summaries")


def _settled(anchored: DataFrame, summaries: DataFrame, join: JaccardJoin) -> DataFrame:
    """Assign a dedicated anchor to each known cluster larger than a block and mark it `settled`."""
    clusters = find_summary_components(summaries).select(
        "node", F.xxhash64("component").alias("anchor")
    )
    members = anchored.select("node", "size").join(clusters, "node")
    reassigned = members.join(
        _find_oversized_groups(members, join), "anchor", "left_semi"
    )
    reassigned = reassigned.select("node", F.col("anchor").alias("new"))
    return (
        anchored.join(reassigned, "node", "left")
        .withColumns(
            {"anchor": F.coalesce("new", "anchor"), "settled": F.col("new").isNotNull()}
        )
        .drop("new")
    )


def _summarize_core_links(
    cores: DataFrame, join: JaccardJoin, count_links: bool
) -> DataFrame:
    """Summarize links between cores: all of them with `count_links`, else enough for clustering."""
    ratio = join.ratio
    anchored = stored(
        _assign_anchors(_build_prefix_entries(cores, ratio), ratio), "anchored-sets"
    )
    large = _find_oversized_groups(anchored, join)
    if count_links or large.filter(F.col("parts") > join.crowded_blocks).isEmpty():
        return _tile_summaries(cores, anchored, _tiles(anchored, large, ratio), ratio)

    adjacent_tiles = _tiles(anchored, large, ratio, neighbours_only=True)
    adjacent_summaries = _tile_summaries(cores, anchored, adjacent_tiles, ratio)
    regrouped = stored(_settled(anchored, adjacent_summaries, join), "regrouped-sets")
    remaining_tiles = _tiles(regrouped, _find_oversized_groups(regrouped, join), ratio)
    return adjacent_summaries.union(
        _tile_summaries(cores, regrouped, remaining_tiles, ratio)
    )


def _summarize_variant_links(
    summaries: DataFrame, shared_sets: DataFrame, cores: DataFrame, ratio: Fraction
) -> DataFrame:
    """Summarize links not covered by tiles: among a core's variants and to that core's matches."""
    union_size = 2 * F.col("size") - F.col("shared")
    variants_match = F.col("shared") * ratio.denominator >= union_size * ratio.numerator
    linked_cores = (
        cores.filter("variants > 1")
        .select("core", "node", F.when(variants_match, F.col("copies")).alias("inside"))
        .join(
            summaries.groupBy("node").agg(F.sum("links").alias("outside")),
            "node",
            "left",
        )
        .dropna("all", subset=["inside", "outside"])
        .withColumnRenamed("node", "root")
    )
    internal_links = F.col("inside") - F.col("copies")
    external_links = F.when(F.col("node") != F.col("root"), F.col("outside"))
    return lookup_join(shared_sets, linked_cores, ["core"]).select(
        "node",
        "root",
        (F.zeroifnull(internal_links) + F.zeroifnull(external_links)).alias("links"),
    )


def _assign_clusters(
    docs: DataFrame,
    join: JaccardJoin,
    id_column: str,
    text: ColumnOrName,
    count_links: bool,
) -> DataFrame:
    """Return each `row` key with its set `size`, cluster `leader` and optionally `n_links`.

    The leader is the smallest row key in the cluster.
    """
    ratio = join.ratio
    texts = docs.select(
        _row_key(id_column, text).alias("row"), sanitize_text(text).alias("text")
    )
    signatures = stored(_compute_set_signatures(texts, join), "set-outlines")
    nodes = stored(_build_nodes(signatures, ratio), "distinct-sets")
    shingle_sets = stored(
        _build_candidate_shingle_sets(texts, nodes, join.shingle_words), "whole-sets"
    )
    shared_sets = stored(_extract_shared_shingles(shingle_sets, ratio), "shared-parts")
    cores = stored(_deduplicate_cores(shared_sets), "cores")
    core_links = _summarize_core_links(cores, join, count_links)
    summaries = core_links.union(
        _summarize_variant_links(core_links, shared_sets, cores, ratio)
    )
    clustered = signatures.join(
        resolve_clusters(nodes, summaries), "digest", "left"
    ).select(
        "row",
        "size",
        F.coalesce("leader", "row").alias("leader"),
        F.zeroifnull("n_links").alias("n_links"),
    )
    return clustered if count_links else clustered.drop("n_links")


def cluster_similar_texts(
    docs: DataFrame,
    join: JaccardJoin = JaccardJoin(),
    *,
    id_column: str = "doc_id",
    text: ColumnOrName = "text",
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates, returning only the id, `n_shingles`, `component_id` and `n_links`.

    Two documents are linked if their similarity is at least the threshold. `n_links` counts the
    other directly linked rows, including exact duplicates and repeated rows. `component_id` is the
    smallest id in the connected component, and is null only if all its ids are null. Null texts
    and texts without words have no shingles and no links.

    With `count_links=False`, `n_links` is omitted. The clusters are the same, but the cost of a
    near-duplicate group is linear rather than quadratic in its size.
    """
    return _assign_clusters(docs, join, id_column, text, count_links).select(
        F.col("row.id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.col("leader.id").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_similar_texts(
    docs: DataFrame,
    join: JaccardJoin = JaccardJoin(),
    *,
    id_column: str = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Drop near-duplicates, keeping the full row with the smallest id in each cluster.

    Clusters are those of `cluster_similar_texts`. Null ids sort last, and rows with the same id
    and text are deduplicated to one.
    """
    key = unique_column_name(docs, "_row")
    clustered = _assign_clusters(docs, join, id_column, text, count_links=False)
    duplicates = clustered.filter("row != leader").select(
        _serialize_row_key(F.col("row")).alias(key)
    )
    return (
        docs.withColumn(key, _serialize_row_key(_row_key(id_column, text)))
        .dropDuplicates([key])
        .join(stored(duplicates.distinct(), "followers"), key, "left_anti")
        .drop(key)
    )

"""Weighted PageRank, iterated to a guaranteed error bound."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.operators.joins import sized_lookup_join
from citytally.sources.scratch import checkpoint, checkpoint_with_metrics


def _sum_outgoing_weights(edges: DataFrame) -> DataFrame:
    """Return every source or target `node` with its total outgoing weight as `outflow`."""
    endpoints = F.array(
        F.struct(F.col("source").alias("node"), F.col("weight")),
        F.struct(F.col("target").alias("node"), F.lit(0).alias("weight")),
    )
    return (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow"))
    )


def page_rank(
    edges: DataFrame, *, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute a `score` per `node` from edges with `source`, `target` and a positive `weight`.

    Scores sum to 1 and form the stationary distribution of a random walk that follows an edge with
    probability `damping`. Otherwise, or at a dangling node, the walk teleports to a random node.

    Iteration stops on an error bound rather than after a fixed count. Once no score changes by
    more than `tolerance` times the minimum possible score, every score has a relative error of at
    most `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    score = F.col("score")
    is_dangling = F.col("outflow") == 0
    edges = checkpoint(edges)
    nodes = checkpoint_with_metrics(
        _sum_outgoing_weights(edges), dead_ends=F.count_if(is_dangling)
    )
    node_count = max(nodes.row_count, 1)
    min_score = (1 - damping) / node_count

    out_edges = edges.withColumnRenamed("source", "node")
    contribution = (damping * score * F.col("weight") / F.col("outflow")).alias(
        "inflow"
    )
    scores = nodes.rows.withColumn("score", F.lit(1 / node_count))
    dangling_mass = nodes.figures["dead_ends"] / node_count
    # The L1 norm of the score changes is at most 2 and shrinks by `damping` each iteration.
    max_delta = delta_bound = 2.0
    while min(max_delta, delta_bound) > tolerance * min_score:
        teleport_score = min_score + damping * dangling_mass / node_count
        result = checkpoint_with_metrics(
            sized_lookup_join(out_edges, scores, "node", nodes.size_bytes)
            .select(F.col("target").alias("node"), contribution)
            .unionByName(scores, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("outflow").alias("outflow"),
                (teleport_score + F.zeroifnull(F.sum("inflow"))).alias("score"),
                F.max(score).alias("earlier"),
            ),
            stranded=F.sum(F.when(is_dangling, score)),
            change=F.max(F.abs(score - F.col("earlier"))),
        )
        scores = result.rows.drop("earlier")
        dangling_mass, max_delta = (
            result.figures[name] or 0.0 for name in ("stranded", "change")
        )
        delta_bound *= damping
    return scores.select("node", "score")

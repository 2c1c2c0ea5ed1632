"""Iterative algorithms on a directed graph, given as an edge list of ``source``, ``target`` and ``weight``.

Both expect one row per pair of nodes, so their cost scales with the graph and not the underlying events.
State is checkpointed to shared storage every few iterations, so losing an executor only recomputes those.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, least, lit

from farehouse.session import checkpoint_result, materialize

STEPS_PER_CHECKPOINT = 10

# Floating-point error from summing the same weights in a different order must not count as a shorter path.
MIN_IMPROVEMENT = 1e-13


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths: the minimum total ``weight`` from each node to every other reachable node.

    Weights must not be negative. Each iteration self-joins the paths found so far, which doubles
    the number of edges covered: a path of n edges needs about log2(n) iterations.
    """
    paths = materialize(
        edges.filter("source <> target").withColumn("is_new", lit(True)), "paths"
    )
    while not paths.filter("is_new").isEmpty():
        paths = materialize(_extend_paths(paths), "paths")
    return paths.drop("is_new")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, following edges in proportion to their ``weight``.

    With probability ``1 - damping``, and always from a dangling node, the random walk teleports to any
    node. The scores sum to 1, with a total error of at most ``tolerance``.

    Redistributing the teleported rank would need a global sum in every iteration. Instead, it is
    dropped, and every iteration adds one unit of rank to each node. A node's final unnormalised
    rank (``walkers``) is proportional to its score.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1, got {damping}")
    transitions = materialize(_transition_probabilities(nodes, edges, damping), "moves")
    teleport_probs = transitions.groupBy(col("source").alias("node")).agg(
        (1 - F.sum("weight")).alias("jump_share")
    )
    state = checkpoint_result(
        teleport_probs.withColumns({"walkers": lit(1.0), "change": lit(math.inf)})
    )

    rank = col("walkers")
    contraction = damping**STEPS_PER_CHECKPOINT
    metrics = F.sum(rank), F.sum("change"), avg(rank * col("jump_share"))
    while True:
        total_rank, delta, mean_teleport = state.agg(*metrics).first()
        # Each batch of iterations scales the delta by at most ``contraction``, which bounds the remaining error.
        if (
            total_rank is None
            or 2 * delta * contraction / (1 - contraction) <= tolerance * total_rank
        ):
            return state.select("node", (rank / total_rank).alias("score"))
        # Rescale so that teleported rank equals added rank, to avoid iterations that only build up the total.
        state = checkpoint_result(
            _iterate_page_rank(
                state.withColumn("walkers", rank / mean_teleport), transitions
            )
        )


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Concatenate pairs of paths and keep the shortest. Pairs of old paths were already evaluated and are skipped."""
    num_partitions = paths.sparkSession.sparkContext.defaultParallelism
    first = paths.toDF("source", "via", "first", "first_is_new").repartition(
        num_partitions, "source"
    )
    second = paths.toDF("via", "target", "second", "second_is_new")
    candidates = (
        first.join(second, "via")
        .filter("(first_is_new OR second_is_new) AND source <> target")
        .selectExpr("source", "target", "first + second AS chained")
    )
    current_weight = F.min("weight")
    candidate_weight = F.min("chained")
    is_new = current_weight.isNull() | (
        candidate_weight < current_weight * (1 - MIN_IMPROVEMENT)
    ).eqNullSafe(True)
    return (
        paths.unionByName(candidates, allowMissingColumns=True)
        .groupBy("source", "target")
        .agg(
            least(current_weight, candidate_weight).alias("weight"),
            is_new.alias("is_new"),
        )
    )


def _transition_probabilities(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Replace each edge's ``weight`` with its damped transition probability."""
    weight = col("weight")
    transitions = edges.withColumn(
        "weight", damping * weight / F.sum(weight).over(Window.partitionBy("source"))
    )
    # Zero-weight self-loops keep nodes without incoming edges in the result.
    return transitions.unionByName(
        nodes.selectExpr("node AS source", "node AS target", "0D AS weight")
    )


def _iterate_page_rank(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run ``STEPS_PER_CHECKPOINT`` iterations and record the absolute ``change`` in each node's rank."""
    ranks = state.selectExpr("node AS source", "walkers")
    for _ in range(STEPS_PER_CHECKPOINT):
        next_ranks = (
            transitions.join(ranks, "source")
            .groupBy("target")
            .agg(expr("sum(weight * walkers) + 1"))
        )
        ranks = next_ranks.toDF("source", "walkers")
    joined = state.join(ranks.toDF("node", "after"), "node")
    return joined.selectExpr(
        "node", "jump_share", "after AS walkers", "abs(after - walkers) AS change"
    )

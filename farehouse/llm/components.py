"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from farehouse.llm.rows import join_summary
from farehouse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``(node, other)`` edge list with its ``root``, the smallest node in its component.

    The edge count never grows, and no step collects a node's neighbours: their minimum is aggregated and
    joined back. Each iteration is checkpointed to shared storage, so losing an executor only reruns its tasks.
    """
    node = col("node")
    other = col("other")
    root = col("root")
    while True:
        edges = materialize(edges.filter(node != other).distinct(), "edges")
        symmetric_edges = edges.unionByName(
            edges.select(other.alias("node"), node.alias("other"))
        )
        is_converged = (F.min(other) > node) | (F.min(other) == F.max(other))
        roots = symmetric_edges.groupBy("node").agg(
            least(node, F.min(other)).alias("root"), is_converged.alias("settled")
        )
        roots = materialize(roots, "roots")
        if roots.filter("NOT settled").isEmpty():
            return roots.select("node", "root")

        large_star = (
            symmetric_edges.filter(other > node)
            .join(roots, "node")
            .select(other.alias("node"), root.alias("other"))
        )
        large_star = join_summary(
            large_star,
            large_star.groupBy("node").agg(F.min(other).alias("root")),
            ["node"],
        )
        edges = large_star.select(
            when(other == root, node).otherwise(other).alias("node"),
            root.alias("other"),
        )


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Find the component roots of nodes 0 to ``num_nodes - 1`` within one task, to reduce the edges it emits."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        crosses_components = roots[left] != roots[right]
        left = roots[left[crosses_components]]
        right = roots[right[crosses_components]]
    return roots

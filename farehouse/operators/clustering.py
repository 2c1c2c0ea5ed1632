"""Weighted k-means.

MLlib's k-means ignores weights when initialising its centres and runs only once, so low-weight, noisy
points tend to get clusters of their own. This implementation executes many weighted runs together:
they share each pass over the points, and only their centres are collected to the driver.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    log,
    min_by,
    posexplode,
    reduce,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from farehouse.session import checkpoint_result

Centres = list[list[float]]


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


def k_means(
    points: DataFrame,
    vector_col: str,
    weight_col: str,
    clusters: int,
    num_runs: int = 40,
    max_steps: int = 300,
) -> DataFrame:
    """Add each point's zero-based ``cluster`` and its ``squared_distance`` to that cluster's weighted mean.

    Every run iterates to convergence. The best run has the fewest empty clusters, then the lowest
    weighted sum of squared distances.
    """
    points = checkpoint_result(points)
    active = _init_centres(points, vector_col, weight_col, clusters, num_runs)
    if not active[0]:
        return points.selectExpr("*", "0 AS cluster", "0D AS squared_distance")

    dims = range(len(active[0][0]))
    mean = array(
        [
            expr(f"sum({vector_col}[{dim}] * {weight_col}) / sum({weight_col})")
            for dim in dims
        ]
    )
    results = []
    for _ in range(max_steps):
        updated, costs, num_empty = (
            [list(centres) for centres in active],
            [0.0] * len(active),
            list(map(len, active)),
        )
        groups = _assign_clusters(points, vector_col, active).groupBy("_try", "cluster")
        for run, cluster, centre, cost in groups.agg(
            mean, expr(f"sum({weight_col} * squared_distance)")
        ).collect():
            updated[run][cluster] = centre
            costs[run] += cost
            num_empty[run] -= 1
        converged = [
            np.allclose(old, new, rtol=1e-12, atol=1e-15)
            for old, new in zip(active, updated, strict=True)
        ]
        results += [
            result
            for done, *result in zip(converged, num_empty, costs, updated, strict=True)
            if done
        ]
        active = [
            centres
            for done, centres in zip(converged, updated, strict=True)
            if not done
        ]
        if not active:
            *_, best_centres = min(results)
            return _assign_clusters(points, vector_col, [best_centres]).drop("_try")
    raise ConvergenceError(
        f"{len(active)} of {num_runs} tries have not settled after {max_steps} steps"
    )


def _assign_clusters(
    points: DataFrame, vector_col: str, centres_by_run: list[Centres]
) -> DataFrame:
    """Return one row per point and run (``_try``), with the nearest centre's index and squared distance."""

    def distance_to_centre(centre: Column, index: Column) -> Column:
        squared_diffs = zip_with(vector_col, centre, lambda x, y: (x - y) * (x - y))
        distance = reduce(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(distance.alias("squared_distance"), index.alias("cluster"))

    centres_array = from_json(
        lit(json.dumps(centres_by_run)), "array<array<array<double>>>"
    )
    exploded = points.select("*", posexplode(centres_array).alias("_try", "_centres"))
    nearest = exploded.withColumn(
        "_nearest", array_min(transform("_centres", distance_to_centre))
    )
    return nearest.select(
        *points.columns, "_try", "_nearest.cluster", "_nearest.squared_distance"
    )


def _init_centres(
    points: DataFrame, vector_col: str, weight_col: str, clusters: int, num_runs: int
) -> list[Centres]:
    """Initialise centres with k-means++, sampling by weight times squared distance to the nearest chosen centre.

    Each point gets an exponentially distributed sample key with its sampling weight as the rate. Taking
    the smallest key selects a point with probability proportional to that weight.
    """
    distinct_points = points.groupBy(vector_col).agg(
        F.sum(weight_col).alias(weight_col)
    )
    sampling_weight = col(weight_col) * coalesce("squared_distance", lit(1.0))
    centres_by_run = [[] for _ in range(num_runs)]
    for cluster in range(clusters):
        sample_key = (
            -log(xxhash64(lit(cluster), "_try", vector_col) / 2.0**64 + 0.5)
            / sampling_weight
        )
        candidates = _assign_clusters(
            distinct_points, vector_col, centres_by_run
        ).filter(sampling_weight > 0)
        for run, centre in (
            candidates.groupBy("_try").agg(min_by(vector_col, sample_key)).collect()
        ):
            centres_by_run[run].append(centre)
    return centres_by_run

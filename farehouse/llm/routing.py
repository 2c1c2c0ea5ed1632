"""Learn a partitioning of the unit sphere from a bounded sample (Dong et al., 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A softmax classifier is
then trained to predict which partitions are likely to contain a vector's neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

GRAPH_DEGREE = 10
GRAPH_ROWS_PER_BATCH = 128
MAX_IMBALANCE = 1.05
SEEDING_PASSES, REFINING_PASSES = 10, 20
TRAINING_STEPS = 150
LEARNING_RATE = 1.0
MOMENTUM = 0.9


@dataclass(frozen=True)
class Router:
    """A linear classifier that maps unit vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Return the partitions for each unit vector in descending order of probability."""
        return np.argsort(
            -(vectors @ self.weights + self.bias), axis=1, kind="stable"
        ).astype(np.int32)


def build_knn_graph(spark: SparkSession, vectors: np.ndarray) -> np.ndarray:
    """Return each unit vector's nearest neighbour indices. Tasks score blocks of vectors against the full sample."""
    degree = min(GRAPH_DEGREE, len(vectors) - 1)
    vectors_bc = spark.sparkContext.broadcast(vectors)

    def find_knn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            scores = (
                vectors_bc.value[start : start + GRAPH_ROWS_PER_BATCH]
                @ vectors_bc.value.T
            )
            np.fill_diagonal(scores[:, start:], -np.inf)
            neighbours = np.argpartition(scores, -degree, axis=1)[:, -degree:]
            yield pa.record_batch({"start": [start], "others": [neighbours.ravel()]})

    blocks = spark.range(0, len(vectors), GRAPH_ROWS_PER_BATCH).mapInArrow(
        find_knn, "start long, others array<long>"
    )
    return np.concatenate(
        [neighbours for _, neighbours in sorted(blocks.collect())]
    ).reshape(len(vectors), degree)


def partition_graph(
    vectors: np.ndarray, graph: np.ndarray, n_parts: int, seed: int
) -> np.ndarray:
    """Assign each node a partition by size-constrained label propagation, initialised with balanced k-means."""
    rng = np.random.default_rng(seed)
    capacity = math.ceil(MAX_IMBALANCE * len(vectors) / n_parts)
    centroids = vectors[rng.choice(len(vectors), n_parts, replace=False)]
    for _ in range(SEEDING_PASSES):
        labels = _assign_with_capacity(vectors @ centroids.T, capacity)
        centroids = np.zeros_like(centroids)
        np.add.at(centroids, labels, vectors)
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)

    src = np.repeat(np.arange(len(vectors)), graph.shape[1])
    dst = graph.ravel()
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    for _ in range(REFINING_PASSES):
        votes = _count_labels(src, labels[dst], len(vectors), n_parts)
        # Pin a random half of the nodes on each pass so neighbours do not oscillate between partitions.
        votes[np.arange(len(vectors)), labels] += np.where(
            rng.random(len(vectors)) < 0.5, len(dst), 0.5
        )
        labels = _assign_with_capacity(votes, capacity)
    return labels


def fit_router(
    vectors: np.ndarray, graph: np.ndarray, labels: np.ndarray, n_parts: int
) -> Router:
    """Fit softmax regression by gradient descent to the label distribution of each node and its neighbours."""
    knn_labels = np.column_stack([labels, labels[graph]])
    targets = _count_labels(
        np.repeat(np.arange(len(vectors)), knn_labels.shape[1]),
        knn_labels.ravel(),
        len(vectors),
        n_parts,
    )
    targets /= knn_labels.shape[1]

    # Whiten the features so the same learning rate works for any dataset.
    mean = vectors.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        (vectors - mean).T @ (vectors - mean) / len(vectors)
    )
    whitening = eigenvectors / np.sqrt(np.abs(eigenvalues) + 0.01 / vectors.shape[1])
    features = np.column_stack(
        [(vectors - mean) @ whitening, np.ones(len(vectors), np.float32)]
    )

    weights = np.zeros((features.shape[1], n_parts), np.float32)
    velocity = np.zeros_like(weights)
    for _ in range(TRAINING_STEPS):
        scores = features @ weights
        np.exp(scores - scores.max(axis=1, keepdims=True), out=scores)
        errors = scores / scores.sum(axis=1, keepdims=True) - targets
        velocity = MOMENTUM * velocity - LEARNING_RATE * (features.T @ errors) / len(
            vectors
        )
        weights += velocity
    coefficients = whitening @ weights[:-1]
    return Router(coefficients, weights[-1] - mean @ coefficients)


def _count_labels(
    nodes: np.ndarray, labels: np.ndarray, size: int, n_parts: int
) -> np.ndarray:
    return (
        np.bincount(nodes * n_parts + labels, minlength=size * n_parts)
        .reshape(size, n_parts)
        .astype(np.float32)
    )


def _assign_with_capacity(scores: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each node to its highest-scoring partition with spare capacity, giving priority to higher scores."""
    labels = np.full(len(scores), -1)
    free_slots = np.full(scores.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        choices = np.where(free_slots > 0, scores[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort((-scores[unassigned, choices], choices))
        unassigned = unassigned[order]
        choices = choices[order]
        accepted = (
            np.arange(len(choices)) - np.searchsorted(choices, choices)
            < free_slots[choices]
        )
        labels[unassigned[accepted]] = choices[accepted]
        free_slots -= np.bincount(choices[accepted], minlength=len(free_slots))
    return labels

"""Test nearest-neighbour search: balance of the learned partitions, recall and exact reranking."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm.neighbours import PartitionIndex
from farehouse.llm.routing import partition_graph, build_knn_graph
from tests.llm import brute_force
from tests.llm.corpora import create_df, with_conflicting_columns

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def clustered(n_vectors, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(40, 16))
    return dict(
        enumerate(
            (
                centroids[rng.integers(40, size=n_vectors)]
                + 0.4 * rng.normal(size=(n_vectors, 16))
            ).astype("f4")
        )
    )


def collect_neighbours(result_df):
    neighbours = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def test_graph_partitions_are_balanced_with_low_edge_cut(spark):
    matrix = np.array(list(clustered(1500).values()))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    graph = build_knn_graph(spark, unit_vectors)
    assert set(graph[7]) == {
        vec_id
        for vec_id, _ in brute_force.find_nearest_neighbours(
            dict(enumerate(unit_vectors)), [7], 10
        )[7]
    }
    labels = partition_graph(unit_vectors, graph, 10, seed=0)
    assert np.bincount(labels).max() <= 158
    assert (labels[graph] != labels[:, None]).mean() < 0.1


def test_few_probes_achieve_high_recall_on_out_of_sample_rows(spark):
    vectors = clustered(6000)
    vectors_df = create_df(spark, vectors.items(), VECTOR_SCHEMA)
    index = PartitionIndex.build(vectors_df, sample_rows=1500)
    n_probes = index.probes_for(0.98, 5)
    assert index.rows.count() == 6000 and n_probes <= index.partitions / 4

    neighbours = collect_neighbours(
        index.search(vectors_df.filter("vec_id % 20 = 0"), 5, n_probes)
    )
    ground_truth = brute_force.find_nearest_neighbours(vectors, range(0, 6000, 20), 5)
    assert (
        np.mean(
            [
                pair in neighbours[query_id]
                for query_id, pairs in ground_truth.items()
                for pair in pairs
            ]
        )
        >= 0.95
    )


def test_probing_all_partitions_is_exact_with_skewed_vectors_and_small_blocks(spark):
    vectors = clustered(600)
    vectors |= {i: vectors[0] * (1 + i % 2) for i in range(0, 600, 3)}
    vectors_df = create_df(spark, vectors.items(), VECTOR_SCHEMA)
    index = PartitionIndex.build(vectors_df)
    assert collect_neighbours(
        index.search(vectors_df, 5, index.partitions, block_rows=100)
    ) == brute_force.find_nearest_neighbours(vectors, vectors, 5)


def test_search_probes_more_partitions_when_candidates_are_fewer_than_k(spark):
    vectors_df = create_df(spark, clustered(600).items(), VECTOR_SCHEMA)
    index = PartitionIndex.build(vectors_df)
    assert index.sizes.sum() == 600 and index.sizes.max() < 200
    assert (
        list(
            map(
                len,
                collect_neighbours(
                    index.search(vectors_df.filter("vec_id < 10"), 200, 1)
                ).values(),
            )
        )
        == [200] * 10
    )


def test_save_and_load_preserves_search_results(spark, tmp_path):
    vectors_df = create_df(spark, clustered(600).items(), VECTOR_SCHEMA)
    index = PartitionIndex.build(vectors_df)
    index.save(str(tmp_path / "index"))
    loaded_index = PartitionIndex.load(spark, str(tmp_path / "index"))
    assert collect_neighbours(
        loaded_index.search(vectors_df, 5, 2)
    ) == collect_neighbours(index.search(vectors_df, 5, 2))


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [3.0]),
        (2, [1e-40, 1e-40]),
        (3, [-3e38, 0.0]),
    ]
    invalid_rows = [
        (None, [1.0, 0.0]),
        (4, None),
        (5, []),
        (6, [0.0, -0.0]),
        (7, [1.0, None]),
    ]
    invalid_rows += [(8, [math.nan, 1.0]), (9, [-math.inf, 1.0])]
    vectors_df = with_conflicting_columns(
        create_df(spark, valid_rows + invalid_rows, VECTOR_SCHEMA)
    ).selectExpr("*", "1 AS vector", "2 AS partition")
    neighbours = collect_neighbours(
        PartitionIndex.build(vectors_df).search(vectors_df, 5, 1)
    )
    assert set(neighbours) == {0, 1, 2, 3}
    assert neighbours[0] == [(1, 1.0), (2, pytest.approx(0.5**0.5)), (3, -1.0)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA)
    index = PartitionIndex.build(vectors_df)
    assert index.search(vectors_df, 5, index.probes_for(0.98, 5)).collect() == []

"""Tests comparing the iterative graph jobs with dense-matrix reference implementations."""

import random

import numpy as np
import pytest

from farehouse.operators.graphs import page_rank, shortest_paths
from farehouse.plans.analysis.network import zone_flow_rank
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import BIGINT, DOUBLE, build_schema
from tests.support import query_duckdb, assert_same_rows, collect_rows

LINK_SCHEMA = build_schema(source=BIGINT, target=BIGINT, weight=DOUBLE)


def solve_pagerank(nodes, edges, damping=0.85):
    """Compute the PageRank stationary distribution by solving a linear system."""
    num_nodes = len(nodes)
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions.T, np.ones(num_nodes)
    )
    return dict(zip(nodes, scores / scores.sum(), strict=True))


def floyd_warshall(num_nodes, edges):
    """Compute all-pairs shortest path distances with the Floyd-Warshall algorithm."""
    distances = np.full((num_nodes, num_nodes), np.inf)
    for source, target, weight in edges:
        distances[source, target] = weight
    for via in range(num_nodes):
        distances = np.minimum(distances, distances[:, [via]] + distances[via])
    np.fill_diagonal(distances, np.inf)
    return [
        (*pair, float(distances[pair]))
        for pair in np.ndindex(num_nodes, num_nodes)
        if distances[pair] < np.inf
    ]


def random_links(num_nodes, max_edges):
    rng = random.Random(max_edges)
    pairs = {
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(max_edges)
    }
    return [
        (*pair, rng.choice([0.0, 0.1, 0.2, 0.3, 7.5, 100.0])) for pair in sorted(pairs)
    ]


def test_shortest_paths_handles_long_chains(spark):
    edges = [(node, node + 1, 0.1) for node in range(69)] + [(0, 69, 50.0)]
    assert_same_rows(
        shortest_paths(create_literal_df(spark, LINK_SCHEMA, edges)),
        floyd_warshall(70, edges),
    )


@pytest.mark.parametrize("count", [0, 45, 400])
def test_shortest_paths_handles_cycles_zero_weights_and_disconnected_nodes(
    spark, count
):
    edges = random_links(30, count)
    assert_same_rows(
        shortest_paths(create_literal_df(spark, LINK_SCHEMA, edges)),
        floyd_warshall(30, edges),
    )


def test_pagerank_converges_with_two_node_cycle(spark):
    edges = [(0, 1, 1.0), (1, 0, 1.0), (2, 0, 9.0), (2, 2, 1.0), (2, 3, 1.0)]
    scores_df = page_rank(
        spark.range(5).toDF("node"),
        create_literal_df(spark, LINK_SCHEMA, edges),
        damping=0.6,
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        solve_pagerank(range(5), edges, damping=0.6), abs=1e-10
    )


def test_zone_flow_rank_matches_reference_pagerank(spark, data_dir):
    zones = [
        zone for (zone,) in query_duckdb(data_dir, "SELECT zone_id FROM zone_lookup")
    ]
    routes = query_duckdb(
        data_dir, "SELECT pulocationid, dolocationid, count(*) FROM clean GROUP BY ALL"
    )
    edges = [route for route in routes if route[0] in zones and route[1] in zones]
    ranked = collect_rows(zone_flow_rank(spark, data_dir))
    assert {zone: score for zone, _, score in ranked} == pytest.approx(
        solve_pagerank(zones, edges), abs=1e-10
    )
    assert all(
        count == sum(trips for source, _, trips in edges if source == zone)
        for zone, count, _ in ranked
    )

"""Test that the ring filter has no false negatives and that near-duplicate groups match the connected components."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm.components import connected_components, local_connected_components
from farehouse.llm.simhash import (
    SegmentScheme,
    drop_near_duplicates,
    build_similarity_edges,
    near_duplicate_groups,
    expand_pending_tiles,
    simhash,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    create_df,
    edge_case_rows,
    random_text,
    normalize_row_order,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (i, f"{random_text(i % 5, 400)} edit{i}", "a") for i in range(40)
    ]
    return [
        *near_duplicates,
        (50, "Two Words", "a"),
        (51, "two\twords", "a"),
        (52, "É", "a"),
        (53, "é", "a"),
        *edge_case_rows(70_000),
    ]


@settings(deadline=None, database=None)
@given(st.text("aB \n\x0b\x1c\x85É😀"), st.integers(1, 5))
def test_fingerprints_match_brute_force(text, shingle_size):
    assert simhash(text.encode(), shingle_size) % 2**64 == brute_force.simhash(
        text, shingle_size
    )


@pytest.mark.parametrize(
    "ring, block_rows",
    [
        (SegmentScheme(4, 1), 1024),
        (SegmentScheme(4, 1), 7),
        (SegmentScheme(4, 3), 7),
        (SegmentScheme(7, 2), 50),
    ],
)
def test_similarity_edges_yield_same_components_as_all_pairs_comparison(
    spark, ring, block_rows
):
    rng, fingerprints = random.Random(8), []
    for _ in range(700):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(
                range(64), ring.distance + rng.choice([-2, 0, 0, 0, 1])
            )
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if len(fingerprints) > 5
            else rng.getrandbits(64)
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()
    edges = build_similarity_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"), ring, block_rows
    ).collect()
    assert brute_force.components(
        fingerprints, edges
    ) == brute_force.hamming_components(fingerprints, ring.distance)


def test_dense_cluster_produces_few_edges(spark):
    fingerprints = [1 << i | 1 << j for i in range(63) for j in range(i)]
    edges_df = build_similarity_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"),
        SegmentScheme(4, 1),
        1024,
    )
    assert edges_df.count() < 10 * len(fingerprints)


@pytest.mark.parametrize(("loose", "entries"), [(0, 0), (3, 10_000 + 3 * 1001)])
def test_skips_comparisons_within_connected_component(spark, loose, entries):
    members_df = spark.range(-10_000, loose).selectExpr(
        "0 key", "0L bits", "id fingerprint", "greatest(id, -1) root"
    )
    assert expand_pending_tiles(members_df, block_rows=10).count() == entries


def test_segments_per_key_increase_with_corpus_size():
    assert [
        SegmentScheme.sized_for(corpus_size, 4).equal
        for corpus_size in (0, 10**5, 10**8, 10**10, 10**11)
    ] == [1, 1, 2, 3, 4]


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(9).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((300, leaf) for leaf in range(200, 400)),
    ]
    expected = brute_force.components(range(400), edges)
    assert (
        dict(
            connected_components(
                spark.createDataFrame(edges, "node long, other long")
            ).collect()
        )
        == expected
    )
    assert (
        dict(enumerate(local_connected_components(400, *np.array(edges).T))) == expected
    )


def test_groups_match_brute_force_on_near_duplicates_and_edge_case_rows(spark, rows):
    groups = near_duplicate_groups(
        with_conflicting_columns(create_df(spark, rows))
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert normalize_row_order(actual) == normalize_row_order(
        brute_force.simhash_groups(rows)
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs_df = with_conflicting_columns(create_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [0, 1, 2, 3, 4, 50, 52, 53, 900, None, None, 905, 906, 906, -908, 2**62]
    assert normalize_row_order(
        deduplicated_df.select("doc_id").collect()
    ) == normalize_row_order(zip(expected))


def test_empty_table(spark):
    assert (
        near_duplicate_groups(create_df(spark, [])).collect()
        == drop_near_duplicates(create_df(spark, [])).collect()
        == []
    )

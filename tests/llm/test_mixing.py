"""Test source mixing: weighted targets, min-cost flow optimality and sampling accuracy."""

from collections import Counter
from itertools import combinations, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm.flows import compute_capped_targets, min_cost_max_flow
from farehouse.llm.mixing import mix_sources
from farehouse.llm.queries import cycled_weights
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_df,
    edge_case_rows,
    normalize_row_order,
    with_conflicting_columns,
)

PATTERNS = [pattern for size in (1, 2, 3) for pattern in combinations("abc", size)]


def test_redistributes_excess_from_capped_sources():
    sizes = {"a": 10, "b": 150, "c": 840, "d": 0, "e": 7}
    targets = compute_capped_targets(sizes, {"a": 5, "b": 2, "c": 1, "d": 5}, 1000, 3)
    assert targets == {"a": 30, "b": 450, "c": 520, "d": 0, "e": 0}


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.sampled_from(PATTERNS), st.sampled_from([1, 2, 4]), max_size=4),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 9))),
)
def test_min_cost_max_flow_is_optimal(sizes, quotas):
    def score_allocation(allocation):
        cost = sum(
            i / sizes[pattern]
            for pattern, n_words in allocation.items()
            for i in range(1, n_words + 1)
        )
        return sum(allocation.values()), -cost

    def is_feasible(allocation):
        return all(
            sum(
                n_words
                for pattern, n_words in allocation.items()
                if set(pattern) <= set(subset)
            )
            <= sum(map(quotas.get, subset))
            for subset in PATTERNS
        )

    flow = min_cost_max_flow(sizes, quotas, 2)
    for source, arcs in flow.items():
        assert arcs.total() <= quotas[source]
        assert all(
            source in pattern and n_words >= 0 for pattern, n_words in arcs.items()
        )
    candidates = (
        dict(zip(sizes, word_counts))
        for word_counts in product(*(range(2 * size + 1) for size in sizes.values()))
    )
    assert score_allocation(sum(flow.values(), Counter())) == max(
        map(score_allocation, filter(is_feasible, candidates))
    )


def test_assigns_shared_documents_to_minimize_upsampling(spark):
    memberships = (
        [["web"]] * 300
        + [["web", "books"], ["books", "web", "web"]] * 50
        + [["books"]] * 100
        + [[], None]
    )
    schema = DOCUMENT_SCHEMA.set(2, pa.field("source", pa.list_(pa.string())))
    docs_df = create_df(
        spark,
        [(i, "word " * 10, sources) for i, sources in enumerate(memberships)],
        schema,
    )
    mixture = mix_sources(docs_df, {"web": 1, "books": 1}, share=4000 / 5020)
    copies = [row.copies for row in sorted(mixture.documents.collect())]
    assert Counter(copies[:300]) == {1: 200, 0: 100} and copies[300:] == [1] * 200 + [
        0,
        0,
    ]
    assert {row.source: row.routed for row in mixture.sources.collect()} == {
        "web": 2000,
        "books": 2000,
    }


def test_sampling_meets_targets_under_skew_and_depends_only_on_seed(spark):
    rows = [
        (i, "w " * (1 + i * 7 % 23), "hot" if i % 3 else f"s{i % 4}")
        for i in range(9000)
    ]

    def sample_mixture(partitions, seed):
        mixture = mix_sources(
            create_df(spark, rows, partitions=partitions), cycled_weights, seed=seed
        )
        return mixture, sorted(mixture.documents.collect())

    mixture, documents = sample_mixture(3, 0)
    for source_stats in mixture.sources.collect():
        source_rows = [row for row in documents if row.source == source_stats.source]
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            source_stats.target, abs=12
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )
    assert mixture.rows().count() == sum(row.copies for row in documents)
    assert sample_mixture(7, 0)[1] == documents != sample_mixture(3, 1)[1]


def test_handles_edge_case_rows(spark):
    mixture = mix_sources(
        with_conflicting_columns(create_df(spark, edge_case_rows())), cycled_weights
    )
    documents = mixture.documents.collect()
    expected = [(*row, len(brute_force.words(row[1]))) for row in edge_case_rows()]
    assert normalize_row_order(
        (*row[:3], row.size) for row in documents
    ) == normalize_row_order(expected)
    assert all(
        row.copies == (3 if row.size else 0) for row in documents if row.source != "c"
    )
    assert [row.source for row in mixture.sources.collect()] == ["a", "b", "c", None]


def test_empty_table(spark):
    mixture = mix_sources(create_df(spark, []), cycled_weights)
    assert mixture.rows().collect() == mixture.sources.collect() == []


def test_rejects_too_many_patterns(spark):
    with pytest.raises(ValueError, match="patterns"):
        mix_sources(
            create_df(spark, edge_case_rows(10)), cycled_weights, max_patterns=3
        )

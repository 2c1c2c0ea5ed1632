"""Test that winnowing removes all duplicate runs of lines after the first occurrence, with no false positives."""

import random

import pytest

from farehouse.llm.line_dedup import drop_repeated_runs
from tests.llm import brute_force
from tests.llm.corpora import (
    create_df,
    edge_case_rows,
    normalize_row_order,
    with_conflicting_columns,
)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_random_lines_match_brute_force(spark, width):
    rng = random.Random(width)
    line_choices = ["a", "b", " a\r", "c", "dé", "", " "]
    texts = [
        "\n".join(rng.choices(line_choices, k=rng.randrange(40))) for _ in range(80)
    ]
    result_df = drop_repeated_runs(
        create_df(spark, enumerate(texts)), min_lines=width
    ).orderBy("doc_id")
    actual = list(map(tuple, result_df.select("text", "n_removed_lines").collect()))
    assert actual == brute_force.remove_duplicate_lines(texts, width)


def test_extends_match_in_both_directions_and_keeps_first_occurrence(spark):
    rows = [
        (2, "new\n1\n2\n\n3\n4\n5\nend\n2\n3"),
        (1, "0\n1\n2\n3\n4\n5\n6"),
        (None, "5\nend\n2\nlast"),
    ]
    results_by_id = {
        row.doc_id: row for row in drop_repeated_runs(create_df(spark, rows)).collect()
    }
    assert results_by_id[1].text == rows[1][1]
    assert (results_by_id[2].text, list(map(tuple, results_by_id[2].removed_runs))) == (
        "new\nend\n2\n3",
        [(1, 6)],
    )
    assert results_by_id[None].text == "last"


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs_df = with_conflicting_columns(create_df(spark, edge_case_rows()))
    result_df = drop_repeated_runs(docs_df)
    passthrough_cols = [
        f"`{name}`" for name in docs_df.columns if name != "removed_runs"
    ]
    assert normalize_row_order(
        result_df.select(passthrough_cols).collect()
    ) == normalize_row_order(docs_df.select(passthrough_cols).collect())


def test_treats_texts_with_same_id_as_separate_documents(spark):
    result_df = drop_repeated_runs(
        create_df(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny"), (2, "z\n" * 50_000)])
    )
    assert sorted(row.n_removed_lines for row in result_df.collect()) == [0, 3, 49_999]


def test_empty_table(spark):
    assert drop_repeated_runs(create_df(spark, [])).collect() == []

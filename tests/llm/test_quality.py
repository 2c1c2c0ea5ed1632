"""Test that quality signals match the brute-force reference and that only per-host boilerplate is removed."""

import random
import re

from farehouse.llm.quality import SIGNALS, evaluate_quality
from tests.llm import brute_force
from tests.llm.corpora import (
    create_df,
    edge_case_rows,
    get_physical_plan,
    random_text,
    normalize_row_order,
    with_conflicting_columns,
)


def test_signals_match_brute_force_on_random_and_edge_case_rows(spark):
    rng = random.Random(7)
    fragments = ["a ", "b ", "A ", "c\t", "#", "<é>", "\n", "\r\n", " ", "😀 "]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(150))), f"host{i}")
        for i in range(150)
    ] + edge_case_rows()
    results = evaluate_quality(
        with_conflicting_columns(create_df(spark, rows))
    ).collect()
    actual = [(*row[:3], *(row[name] for name in SIGNALS)) for row in results]
    assert normalize_row_order(actual) == normalize_row_order(
        (*row, *brute_force.compute_quality_signals(row[1])) for row in rows
    )
    for row in results:
        assert (
            row.base_failed
            == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
            != row.kept
        )
        assert row["dotted.name"] == row.digest == "other"


def test_removes_boilerplate_and_rejects_documents_with_too_little_remaining_text(
    spark,
):
    footer = random_text(100, 40, 40)
    rows = [
        (i, f"Page {i} of  THE site\n{random_text(i)}\n\n{footer}", None)
        for i in range(5)
    ]
    rows += [
        (5, f"{footer}\n{random_text(5, 40)}", None),
        (6, f"{footer}\n{random_text(6, 39)}", None),
        (7, f"\tpage 0 of the site \n{random_text(7)}", None),
        (8, f"{random_text(8)}\n{footer}", "elsewhere"),
    ]
    results = sorted(evaluate_quality(create_df(spark, rows)).collect())
    assert [row.text for row in results[:5]] == [
        f"{random_text(i)}\n" for i in range(5)
    ]
    assert [row.removed_lines for row in results] == [[0, 7]] * 5 + [[0], [0], [0], []]
    assert [row.n_removed_words for row in results] == [45] * 5 + [40, 40, 5, 0]
    assert [row.doc_id for row in results if not row.kept] == [6]


def test_line_frequency_counts_each_distinct_document_once(spark):
    rows = [(i, random_text(1), "a") for i in range(10)] + [
        (20, "again\n" * 9 + random_text(2), "a")
    ] * 6
    assert (
        evaluate_quality(create_df(spark, rows))
        .where("kept AND n_removed_words = 0")
        .count()
        == 16
    )


def test_removes_only_lines_exceeding_max_line_share_per_host(spark):
    rows = [
        (i, random_text(i) + "\nrare" * (i < 10) + "\ncommon" * (i < 11), "a")
        for i in range(100)
    ]
    result_df = evaluate_quality(create_df(spark, rows), max_line_share=0.1).orderBy(
        "doc_id"
    )
    assert result_df.first().text == random_text(0) + "\nrare"


def test_plan_avoids_python_udfs_signal_recomputation_and_text_shuffle(spark, tmp_path):
    create_df(spark, edge_case_rows(10)).write.parquet(str(tmp_path / "docs"))
    plan = get_physical_plan(
        evaluate_quality(spark.read.parquet(str(tmp_path / "docs")))
        .where("kept")
        .select("doc_id")
    )
    assert not re.search("Python|Arrow|Pandas", plan)
    assert plan.count("Generate inline") == 1
    assert not re.search(r"Exchange hashpartitioning.*text#", plan)


def test_empty_table(spark):
    assert evaluate_quality(create_df(spark, [])).collect() == []

"""Test that each stage's output feeds the next and that an interrupted run resumes from its last checkpoint."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    create_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import Stopped


def write_documents(spark, data_dir, rows):
    docs_df = with_conflicting_columns(create_df(spark, rows)).selectExpr(
        "*", "CAST(length(text) AS long) AS n_chars"
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    return docs_df


def test_resumes_after_interruption_and_applies_all_stages(
    spark, tmp_path, monkeypatch
):
    rows = [
        (i, f"{random_text(i, 120)}\nfollow us", "a" if i < 8 else "b")
        for i in range(40)
    ]
    rows += [
        (40, "too short", "a"),
        (41, "buy it now " * 40, "a"),
        (42, f"{random_text(3, 36)}\n{random_text(42)}", "a"),
        (43, random_text(4, 120), "b"),
        (44, random_text(44, 600, 600), "b"),
        (45, random_text(44, 600, 600) + " more", "b"),
        *edge_case_rows(5000),
    ]
    docs_df = write_documents(spark, tmp_path, rows)

    def raise_stopped(spark, docs, data_dir):
        raise Stopped

    stages = corpus_pipeline.STAGES
    output_dir = str(tmp_path / "out")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], raise_stopped)]
    )
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, str(tmp_path), output_dir=output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, raise_stopped) for name, _ in stages[:2]), *stages[2:]],
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path), output_dir=output_dir).collect()

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}-1") for name, _ in stages[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, span_deduped, doc_deduped, mixed = (df.collect() for df in stage_dfs)

    def count_ids(stage_rows):
        return Counter(row[0] for row in stage_rows)

    assert count_ids(rows) - count_ids(filtered) == Counter(
        [40, 41, 900, 901, 902, -908, None]
    )
    assert count_ids(filtered) - count_ids(span_deduped) == Counter([43])
    assert count_ids(span_deduped) - count_ids(doc_deduped) == Counter([45, 905])
    assert {row.doc_id: row.text for row in doc_deduped if row.doc_id in (0, 42)} == {
        0: random_text(0, 120),
        42: random_text(42),
    }
    assert count_ids(mixed)[0] == 3 and count_ids(doc_deduped) - count_ids(mixed)
    assert all(
        row.n_chars == len(row.text) and row.kept == row.size == row.others == "other"
        for row in mixed
    )
    assert count_ids(piece for piece in pieces if piece.start == 0) == count_ids(mixed)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_edge_case_rows(spark, stage):
    assert (
        stage(
            spark, with_conflicting_columns(create_df(spark, edge_case_rows(5000))), ""
        ).count()
        >= 8
    )


def test_resume_fails_when_input_has_changed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, data_dir: docs)]
    )
    docs_df = write_documents(spark, tmp_path, [(1, random_text(1), "a")])
    output_dir = str(tmp_path / "out")
    corpus_pipeline.run(spark, str(tmp_path), output_dir=output_dir)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"), mode="append")
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run(spark, str(tmp_path), output_dir=output_dir)


def test_empty_table(spark, tmp_path):
    write_documents(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

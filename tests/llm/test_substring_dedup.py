"""Substring deduplication is exact regardless of batching or anchor skew."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm import substring_dedup
from farehouse.llm.batches import lengths_to_offsets
from farehouse.llm.substring_dedup import (
    remove_indexed_repeats,
    index_batch,
    remove_repeated_strings,
)
from farehouse.llm.suffix_index import SuffixIndex
from farehouse.llm.suffixes import find_anchors
from tests.llm import brute_force
from tests.llm.corpora import (
    create_df,
    edge_case_rows,
    random_text,
    normalize_row_order,
    with_conflicting_columns,
)


def assert_matches_brute_force(result_df, rows, length):
    expected = brute_force.remove_duplicate_substrings([row[1] for row in rows], length)
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert normalize_row_order(actual) == normalize_row_order(
        (row[0], *outcome) for row, outcome in zip(rows, expected)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=80), max_size=4),
    st.integers(8, 12),
    st.integers(0, 9),
)
def test_each_window_has_one_anchor_and_equal_windows_share_its_offset(
    texts, depth, slack
):
    length = depth + slack
    corpus = "".join(texts).encode()
    offsets = lengths_to_offsets(np.array(list(map(len, texts))))
    anchors = find_anchors(np.frombuffer(corpus, np.uint8), offsets, length, depth)
    anchor_offsets, starts = {}, []
    for anchor_pos, first_start, num_windows in zip(
        anchors.place, anchors.first, anchors.windows
    ):
        for start in range(first_start, first_start + num_windows):
            assert (
                0
                <= anchor_offsets.setdefault(
                    corpus[start : start + length], anchor_pos - start
                )
                == anchor_pos - start
                <= slack
            )
            starts.append(start)
    assert starts == [
        pos
        for begin, end in zip(offsets, offsets[1:])
        for pos in range(begin, end - length + 1)
    ]


def test_removes_known_duplicates_and_handles_edge_cases(spark):
    passage = "".join(random.Random(1).choices("abcdefgh ", k=700))
    rows = [
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"<{passage[200:399]}>"),
        (4, f"[{passage[200:399]}]"),
        (5, passage[400:550]),
        (6, passage[550:]),
        (7, passage[400:]),
        (8, "x" * 200),
        (9, "y" * 201),
        (10, "ab" * 40_000),
        (11, f"{random_text(1)}|{random_text(2)}|{random_text(1)}"),
        (12, "é" + random_text(3)),
        (13, "©" + random_text(3)),
        *edge_case_rows(),
    ]
    result_df = remove_repeated_strings(
        with_conflicting_columns(create_df(spark, rows))
    ).cache()
    assert_matches_brute_force(result_df, rows, 200)
    removed_bytes = dict(
        result_df.selectExpr("doc_id", "n_bytes - length(kept)").collect()
    )
    assert [removed_bytes[doc_id] for doc_id in range(1, 11)] == [
        200,
        200,
        0,
        0,
        0,
        0,
        0,
        0,
        201,
        80_000,
    ]
    result_df.unpersist()


def test_skewed_anchors_are_split_without_missing_duplicates(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "WINDOWS_IN_A_TURN", 100)
    rng = random.Random(2)

    def random_padding(size):
        return "".join(rng.choices("ab", k=size))

    line = random_text(4, 4)
    passage = random_text(5, 15)
    rows = [
        (doc_id, random_padding(40) + rng.choice([line, passage]) + random_padding(40))
        for doc_id in range(200)
    ]
    rows += [(500, rows[0][1])] * 100
    assert_matches_brute_force(
        remove_repeated_strings(
            create_df(spark, rows), length=60, depth=11, batches=2, crowd=8
        ),
        rows,
        60,
    )


def test_index_levels_merge_like_binary_counter_and_persist_across_reopens(
    spark, tmp_path
):
    index_dir = str(tmp_path / "the index")
    rows = []
    level_counts = []
    for batch in range(5):
        batch_rows = [
            (2 * batch, random_text(batch, 1500)),
            (
                2 * batch + 1,
                f"{batch}{random_text(batch // 2, 40)}{random_text(50 + batch)}",
            ),
        ]
        index = SuffixIndex(spark, index_dir, buckets=2 + batch)
        index_batch(create_df(spark, batch_rows), index)
        rows += batch_rows
        level_counts.append(len(index.level_sizes))
    assert level_counts == [1, 1, 2, 1, 2]
    assert_matches_brute_force(
        remove_indexed_repeats(create_df(spark, rows), SuffixIndex(spark, index_dir)),
        rows,
        200,
    )
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("level_")
    ]


def test_empty_table(spark):
    assert remove_repeated_strings(create_df(spark, []), batches=2).collect() == []


def test_rejects_depth_greater_than_length(spark):
    with pytest.raises(ValueError, match="depth"):
        remove_repeated_strings(create_df(spark, []), length=20)

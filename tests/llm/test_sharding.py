"""Test that shard assignments are balanced and stay stable when the set of shards changes."""

from collections import Counter

import pytest

from farehouse.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpora import (
    create_df,
    edge_case_rows,
    get_physical_plan,
    normalize_row_order,
    with_conflicting_columns,
)


@pytest.mark.parametrize(("shards", "size"), [(1, 2), (7, 7), (100, 65_537)])
def test_slot_counts_differ_by_at_most_one(shards, size):
    slot_counts = Counter(build_lookup_table(range(shards), size))
    assert set(slot_counts) == set(range(shards))
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_removing_shard_reassigns_few_slots_of_remaining_shards():
    before = build_lookup_table(range(50))
    after = build_lookup_table([shard for shard in range(49, -1, -1) if shard != 17])
    assert sum(old != new for old, new in zip(before, after) if old != 17) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "size"), [([0], 9), ([], 7), ([1, 1], 7), (range(8), 7)]
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_shard_assignment_uses_broadcast_join_without_shuffle(spark):
    sharded_df = assign_shards(spark.range(20_000).toDF("doc_id"), 10, table_size=1009)
    lookup_table = build_lookup_table(range(10), 1009)
    rows = sharded_df.collect()
    assert all(row.shard == lookup_table[row.slot] for row in rows)
    assert all(
        1800 < count < 2200 for count in Counter(row.shard for row in rows).values()
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        sharded_df
    ) and "hashpartitioning" not in get_physical_plan(sharded_df)


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    sharded_df = assign_shards(
        with_conflicting_columns(create_df(spark, edge_case_rows())),
        [3, 5, 8],
        table_size=307,
    )
    written_rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert normalize_row_order(row[:3] for row in written_rows) == normalize_row_order(
        edge_case_rows()
    )
    assert len({(row.doc_id, row.shard) for row in written_rows}) == len(
        {row[0] for row in edge_case_rows()}
    )
    assert {path.name for path in (tmp_path / "shards").glob("shard=*")} == {
        f"shard={row.shard}" for row in written_rows
    }


def test_empty_table(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(create_df(spark, []), 4), str(tmp_path / "shards")
        ).collect()
        == []
    )

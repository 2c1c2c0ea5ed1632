"""Streams end with the result of their SQL, however the rows are cut into batches and wherever they stop."""

import os
import random
import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farehouse.sources.tables import Table
from farehouse.streaming.changes import stream_trip_changes
from farehouse.streaming.credits import stream_credit_spend
from farehouse.streaming.trips import (
    stream_clean_trips,
    stream_distinct_trips,
    stream_trip_summary,
    stream_zone_hourly_demand,
)
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    parse_timestamp,
    list_parquet_files,
    get_query_plan,
)

# Each job with the input that it follows and the table that it keeps.
STREAM_CASES = [
    (stream_clean_trips, "raw_trips", "staging.live_trips_clean"),
    (stream_distinct_trips, "raw_trips", "staging.live_distinct_trips"),
    (stream_zone_hourly_demand, "raw_trips", "marts.live_zone_demand"),
    (stream_trip_summary, "raw_trips", "marts.live_trip_summary"),
    (stream_trip_changes, "trip_changes", "marts.live_trip_states"),
    (stream_credit_spend, "warehouse_metering", "marts.live_credit_spend"),
]
FILE_COUNT = 4


@pytest.fixture
def deliver(awkward, tmp_path):
    """Deal the shuffled rows of an input into files, let some of these arrive, and return their data folder."""
    folder = tmp_path / "arriving"

    def deliver(source, *numbers):
        rows = pq.read_table(Path(awkward) / f"{source}.parquet")
        order = random.Random(0).sample(range(len(rows)), len(rows))
        (folder / f"{source}.parquet").mkdir(parents=True, exist_ok=True)
        shutil.copy(Path(awkward) / "zone_lookup.parquet", folder)
        for number in numbers:
            pq.write_table(
                rows.take(order[number::FILE_COUNT]),
                folder / f"{source}.parquet" / f"{number}.parquet",
            )
        return str(folder)

    return deliver


@pytest.mark.parametrize(
    "job, source, table", STREAM_CASES, ids=[job.__name__ for job, *_ in STREAM_CASES]
)
def test_a_stream_survives_stops_around_its_commits(
    spark, warehouse, deliver, stop_at_commit, job, source, table
):
    def run(data_dir):
        return job(spark, data_dir, warehouse_dir=warehouse.root, files_per_batch=1)

    data_dir = deliver(source, 0)
    assert_matches_sql(run(data_dir), job, data_dir)

    deliver(source, 1, 2, 3)
    for when in ("before", "after"):
        stop_at_commit(table, warehouse.table(table).version().number + 1, when)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run(data_dir)
    assert_matches_sql(run(data_dir), job, data_dir)

    finished = warehouse.table(table).version()
    run(data_dir)
    assert warehouse.table(table).version() == finished
    assert finished.marks == {"batch": FILE_COUNT - 1}


@pytest.mark.parametrize(
    "job, source, table",
    [STREAM_CASES[1], STREAM_CASES[4]],
    ids=["distinct trips", "changes"],
)
def test_a_batch_of_one_row_neither_rewrites_nor_moves_the_table(
    spark, warehouse, deliver, monkeypatch, job, source, table
):
    data_dir = deliver(source, 0, 1, 2)
    plans = []
    append = Table.append
    job(spark, data_dir, warehouse_dir=warehouse.root)
    stored = set(warehouse.table(table).read().inputFiles())
    written = list_parquet_files(warehouse.root)

    folder = Path(data_dir) / f"{source}.parquet"
    row = pq.read_table(folder / "0.parquet").slice(0, 1)
    pq.write_table(
        row.set_column(0, row.column_names[0], [[10**9]]), folder / "late.parquet"
    )

    def note_and_append(target, df, **settings):
        plans.append(get_query_plan(df, "simple"))
        return append(target, df, **settings)

    monkeypatch.setattr(Table, "append", note_and_append)
    assert_matches_sql(
        job(spark, data_dir, warehouse_dir=warehouse.root), job, data_dir
    )

    assert stored < set(warehouse.table(table).read().inputFiles())
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(warehouse.root) - written
        )
        == 1
    )
    (plan,) = plans
    if job is stream_distinct_trips:
        assert re.search(
            r"BroadcastHashJoin \[_hash.*LeftSemi.*(\n(?!.*Exchange).*)*?FileScan.*\(1 paths\)",
            plan,
        )
    else:
        assert "Union" not in plan and "Join" not in plan


def test_the_versions_of_staging_add_up_to_the_dropped_rows(spark, warehouse, deliver):
    data_dir = deliver("raw_trips", 0, 1)
    stream_clean_trips(spark, data_dir, warehouse_dir=warehouse.root, files_per_batch=1)
    _, *batches = warehouse.table("staging.live_trips_clean").history()
    dropped = sum(version.metrics["dropped_rows"] for version in batches)
    assert [(dropped,)] == query_duckdb(
        data_dir, "SELECT (SELECT count(*) FROM raw_trips) - count(*) FROM clean"
    )


def test_a_file_that_arrives_with_an_old_time_stamp_still_counts(
    spark, warehouse, deliver
):
    data_dir = deliver("warehouse_metering", 0)
    stream_credit_spend(spark, data_dir, warehouse_dir=warehouse.root)
    deliver("warehouse_metering", 1)
    long_ago = parse_timestamp("2001-01-01").timestamp()
    os.utime(
        Path(data_dir) / "warehouse_metering.parquet" / "1.parquet",
        (long_ago, long_ago),
    )
    spend = stream_credit_spend(spark, data_dir, warehouse_dir=warehouse.root)
    assert_matches_sql(spend, stream_credit_spend, data_dir)

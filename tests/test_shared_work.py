"""Tests that warehouse jobs avoid redundant scans without losing edge-case rows. All trips are synthetic."""

import pytest

from farehouse.plans.ingest.staged_files import RAW_TABLE
from farehouse.plans.model.advance import refresh_warehouse, warehouse_incremental_build
from farehouse.plans.model.build import build_from_raw
from farehouse.plans.model.fact import FACT_TABLE
from farehouse.plans.model.intake import RebuildNeededError, read_processed_deliveries
from farehouse.plans.model.staging import STAGING_TABLE, stage_trips
from farehouse.plans.quality.staleness import compare_with_raw, reconcile_stored_staging
from farehouse.plans.reporting.tables import DAILY_TABLE
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import (
    DROPOFF_COLUMN,
    PICKUP_COLUMN,
    RAW_TRIP_SCHEMA,
    ZONE,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    trip,
    measure_stage_metrics,
    write_inputs,
)

LARGE_ROW_COUNT = 5_000


def create_raw_trips_df(spark, trips):
    return create_literal_df(
        spark,
        RAW_TRIP_SCHEMA,
        [[record.get(name) for name in RAW_TRIP_SCHEMA.names] for record in trips],
    )


def load(warehouse, trips):
    warehouse.table(RAW_TABLE).append(create_raw_trips_df(warehouse.spark, trips))


def test_incremental_refresh_scans_previous_loads_once(spark, empty, warehouse):
    # Cleaning drops these trips, so they only contribute to raw table scan counts.
    load(warehouse, [trip(minutes=0, file_name="first")] * LARGE_ROW_COUNT)
    assert (
        2 * LARGE_ROW_COUNT
        <= measure_stage_metrics(spark, lambda: refresh_warehouse(warehouse, empty))[
            "read"
        ]
        < 3 * LARGE_ROW_COUNT
    )
    load(warehouse, [trip(file_name="second", load_run=1)])
    assert (
        LARGE_ROW_COUNT
        <= measure_stage_metrics(spark, lambda: refresh_warehouse(warehouse, empty))[
            "read"
        ]
        < 2 * LARGE_ROW_COUNT
    )
    assert_same_rows(warehouse.table(FACT_TABLE).read().select("trip_id"), [(1,)])


def test_deliveries_with_null_metadata_are_processed_once(spark, empty, warehouse):
    load(warehouse, [trip(file_name="first", load_run=2)])
    refresh_warehouse(warehouse, empty)
    split_delivery = [trip(file_name="split", load_run=run) for run in (None, 1, 3)]
    load(warehouse, [*split_delivery, *[trip(staged_at=None, load_run=3)] * 2])
    refresh_warehouse(warehouse, empty)
    assert (
        warehouse.table(STAGING_TABLE).read().count()
        == warehouse.table(DAILY_TABLE).read().first().trips
        == 6
    )
    assert_same_rows(
        warehouse.table(FACT_TABLE).read().select("trip_id"), spark.range(1, 7)
    )

    warehouse.table(RAW_TABLE).delete("file_name IS NULL")
    with pytest.raises(RebuildNeededError, match="changed or gone"):
        refresh_warehouse(warehouse, empty)


def test_summary_of_all_runs_scans_each_stored_trip_once(spark, tmp_path):
    timestamps = {
        PICKUP_COLUMN: 1_710_000_000_000_000,
        DROPOFF_COLUMN: 1_710_000_600_000_000,
    }
    data_dir = write_inputs(
        tmp_path,
        raw_trips=[trip()] * LARGE_ROW_COUNT,
        staged_trips=[trip(file_name="late", **timestamps)],
    )
    summary_df = warehouse_incremental_build(spark, data_dir)
    assert (
        3 * LARGE_ROW_COUNT
        <= measure_stage_metrics(spark, summary_df.collect)["read"]
        < 4 * LARGE_ROW_COUNT
    )
    assert_matches_sql(summary_df, warehouse_incremental_build, data_dir)


def test_full_build_avoids_redundant_raw_scans(spark, warehouse):
    load(
        warehouse,
        [
            *[trip(minutes=0, file_name="first")] * LARGE_ROW_COUNT,
            *[trip(staged_at=None)] * 2,
        ],
    )
    zones_df = create_literal_df(spark, ZONE)
    table_stats = []
    metrics = measure_stage_metrics(
        spark, lambda: table_stats.extend(build_from_raw(warehouse, zones_df).collect())
    )
    # One scan each for listing deliveries, profiling, cleaning, and the row count and revenue totals.
    assert metrics["read"] < 5 * LARGE_ROW_COUNT
    assert_same_rows(
        table_stats[:2],
        [
            ("raw", "yellow_trips", LARGE_ROW_COUNT + 2, 60024.0),
            ("staging", "trips_clean", 2, 24.0),
        ],
    )
    assert_same_rows(
        warehouse.table("audit.reconciliation").read(),
        [(LARGE_ROW_COUNT + 2, 2, LARGE_ROW_COUNT, 99.96)],
    )
    deliveries_df = read_processed_deliveries(warehouse.table(FACT_TABLE)).select(
        "delivery.*", "count"
    )
    assert_same_rows(
        deliveries_df,
        [("first", parse_timestamp("2024-06-01"), LARGE_ROW_COUNT), (None, None, 2)],
    )


def test_row_level_comparison_runs_only_for_stale_staging(spark, tmp_path):
    late_trips = [
        trip(source_file=None, vendorid=None, staged_at=parse_timestamp("2024-08-01"))
    ] * 2
    trips = [
        *(trip(minutes=minutes) for minutes in range(LARGE_ROW_COUNT)),
        trip(None),
        trip(staged_at=None),
        *late_trips,
    ]
    data_dir = write_inputs(tmp_path, raw_trips=trips)
    initial_stats = (LARGE_ROW_COUNT + 2, LARGE_ROW_COUNT, 2, 0.04, 0, True)
    final_stats = (LARGE_ROW_COUNT + 4, LARGE_ROW_COUNT + 2, 2, 0.04, 0, True)
    expected = [
        ("built", "table", *initial_stats),
        ("built", "view", *initial_stats),
        ("loaded", "table", LARGE_ROW_COUNT + 4, LARGE_ROW_COUNT, 4, 0.08, 2, False),
        ("loaded", "view", *final_stats),
        ("refreshed", "table", *final_stats),
        ("refreshed", "view", *final_stats),
    ]
    metrics = measure_stage_metrics(
        spark,
        lambda: assert_same_rows(reconcile_stored_staging(spark, data_dir), expected),
    )
    assert metrics["read"] < 15 * LARGE_ROW_COUNT
    assert LARGE_ROW_COUNT < metrics["shuffled"] < 3 * LARGE_ROW_COUNT


PLAIN, OTHER = trip(), trip(vendorid=2)
COMPARISON_CASES = {
    "another order": (
        [PLAIN, PLAIN, OTHER],
        [OTHER, PLAIN, PLAIN],
        (3, 3, 0, 0.0, 0, True),
    ),
    "other numbers of copies": (
        [PLAIN] * 3 + [OTHER],
        [PLAIN] + [OTHER] * 3,
        (4, 4, 0, 0.0, 2, False),
    ),
    "a null in another column": (
        [trip(vendorid=None)],
        [trip(ratecodeid=None)],
        (1, 1, 0, 0.0, 1, False),
    ),
    "no raw trip": ([], [PLAIN], (0, 1, -1, None, 0, False)),
    "no clean trip": ([trip(None)], [], (1, 0, 1, 100.0, 0, True)),
}


@pytest.mark.parametrize(
    "raw, held, expected", COMPARISON_CASES.values(), ids=list(COMPARISON_CASES)
)
def test_staging_is_current_only_when_rows_and_duplicate_counts_match(
    spark, raw, held, expected
):
    assert_same_rows(
        compare_with_raw(
            create_raw_trips_df(spark, raw),
            stage_trips(create_raw_trips_df(spark, held)),
        ),
        [expected],
    )

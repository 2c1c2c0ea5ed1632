"""Tests that batch jobs writing tables are resumable and idempotent, and avoid unnecessary rewrites."""

from datetime import date

import pytest

from farehouse.plans.history.changes import (
    expire_trip_history,
    merge_trip_changes,
    trips_as_of,
)
from farehouse.plans.history.snapshots import clone_delete_isolated
from farehouse.plans.model.build import warehouse_full_build
from farehouse.plans.model.fact import FACT_TABLE, build_fact_trips
from farehouse.plans.model.incremental import (
    append_fact_incremental,
    append_new_trips,
    backfill_fact_month,
    refresh_daily_report,
)
from farehouse.plans.model.intake import RebuildNeededError
from farehouse.plans.quality.audits import report_totals_check
from farehouse.plans.reporting.tables import DAILY_TABLE, bi_daily_trips
from farehouse.sources.inputs import read_input
from tests.support import (
    Stopped,
    query_duckdb,
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    collect_rows,
    trip,
    write_inputs,
)

# (job, output table, table version at which the failure is injected)
FAILURE_POINTS = [
    (append_fact_incremental, FACT_TABLE, 2),
    (backfill_fact_month, "marts.trips_by_month", 2),
    (refresh_daily_report, DAILY_TABLE, 2),
    (merge_trip_changes, "marts.licensed_trips", 2),
    (expire_trip_history, "raw.trip_changes", 2),
    (warehouse_full_build, "marts.bi_zone_revenue", 1),
]


@pytest.mark.parametrize(
    "job, name, version",
    FAILURE_POINTS,
    ids=[job.__name__ for job, *_ in FAILURE_POINTS],
)
def test_job_resumes_after_failure_and_is_idempotent(
    spark, awkward, warehouse, stop_at_commit, job, name, version
):
    table = warehouse.table(name)
    stop_at_commit(name, version)
    with pytest.raises(Stopped):
        job(spark, awkward, warehouse_dir=warehouse.root)
    assert table.version().number == version - 1
    assert version == 1 or not table.read().isEmpty()

    assert_matches_sql(job(spark, awkward, warehouse_dir=warehouse.root), job, awkward)
    before_rerun_df = table.read()
    job(spark, awkward, warehouse_dir=warehouse.root)
    assert_same_rows(table.read(), before_rerun_df)


def test_late_arriving_trips_get_new_ids_without_rewriting_files(
    spark, tmp_path, warehouse
):
    fact_table = warehouse.table(FACT_TABLE)
    trips = []
    files = set()
    deliveries = {
        "2024-04-01": ["2024-03-09", "2024-03-02"],
        "2024-05-01": [],
        "2024-06-01": ["2024-05-05", "2024-01-01"],
    }
    for staged_at, pickups in deliveries.items():
        trips += [
            trip(pickup, staged_at=parse_timestamp(staged_at)) for pickup in pickups
        ]
        append_new_trips(
            fact_table,
            read_input(
                spark, write_inputs(tmp_path / staged_at, raw_trips=trips), "raw_trips"
            ),
        )
        assert files <= (files := set(fact_table.read().inputFiles()))
    expected = [
        (1, 1, "2024-03-02"),
        (2, 1, "2024-03-09"),
        (3, 2, "2024-01-01"),
        (4, 2, "2024-05-05"),
    ]
    assert_same_rows(
        fact_table.read().selectExpr("trip_id", "load_run", "string(date_key)"),
        expected,
    )


def test_refresh_after_full_build_preserves_daily_rows(spark, awkward, warehouse):
    full_build_df = bi_daily_trips(spark, awkward, warehouse_dir=warehouse.root)
    refresh_daily_report(spark, awkward, warehouse_dir=warehouse.root)
    assert_same_rows(warehouse.table(DAILY_TABLE).read(), full_build_df)


def test_append_fails_when_processed_delivery_changes(spark, tmp_path, warehouse):
    build_fact_trips(
        spark, write_inputs(tmp_path, raw_trips=[trip()]), warehouse_dir=warehouse.root
    )
    with pytest.raises(RebuildNeededError, match="first.parquet"):
        append_fact_incremental(
            spark,
            write_inputs(tmp_path, raw_trips=[trip()] * 2),
            warehouse_dir=warehouse.root,
        )


def change(change_id, trip_id, month_day, op, fare=None):
    """Build a synthetic change record on the main branch for the given day (MM-DD) in 2024."""
    return (
        change_id,
        trip_id,
        parse_timestamp(f"2024-{month_day}"),
        "main",
        op,
        None,
        None,
        fare,
        None,
        None,
    )


def test_late_arriving_change_does_not_overwrite_newer_change(
    spark, tmp_path, warehouse
):
    batches = [
        [
            change(5, 1, "06-01", "U", 6.0),
            change(6, 2, "06-01", "D"),
            change(7, 3, "06-01", "U", 6.0),
        ],
        [
            change(8, 1, "05-20", "U", 5.0),
            change(4, 2, "06-01", "U", 5.0),
            change(1, 3, "07-01", "U", 7.0),
        ],
    ]
    for batch in batches:
        merged_df = merge_trip_changes(
            spark,
            write_inputs(tmp_path, trip_changes=batch),
            warehouse_dir=warehouse.root,
        )
    assert_same_rows(merged_df.select("trip_id", "fare_amount"), [(1, 6.0), (3, 7.0)])


def test_history_expiry_preserves_appended_changes(spark, tmp_path, warehouse):
    initial_dir = write_inputs(
        tmp_path / "first", trip_changes=[change(1, 1, "01-01", "U")]
    )
    incremental_dir = write_inputs(
        tmp_path / "later",
        trip_changes=[change(2, 1, "02-01", "U"), change(3, 2, "09-01", "U")],
    )
    expire_trip_history(spark, initial_dir, warehouse_dir=warehouse.root)
    warehouse.table("raw.trip_changes").append(
        read_input(spark, incremental_dir, "trip_changes")
    )
    assert_same_rows(
        expire_trip_history(spark, initial_dir, warehouse_dir=warehouse.root).select(
            "change_id"
        ),
        [(2,), (3,)],
    )


def test_backfill_rewrites_only_target_month_partition(spark, awkward, warehouse):
    monthly_counts_df = backfill_fact_month(
        spark, awkward, warehouse_dir=warehouse.root, month=date(2024, 2, 29)
    )
    assert collect_rows(
        monthly_counts_df.filter("trips_before <> trips_after").select("month")
    ) == [(date(2024, 2, 1),)]
    table = warehouse.table("marts.trips_by_month")
    changed_files = set(table.read(1).inputFiles()) ^ set(table.read(2).inputFiles())
    assert changed_files and all("=2024-02-01/" in file for file in changed_files)


def test_history_expiry_preserves_snapshots_at_and_after_cutoff(
    spark, awkward, tmp_path
):
    retained_changes = collect_rows(
        expire_trip_history(spark, awkward, limit=parse_timestamp("2024-07-01 00:07"))
    )
    compacted_dir = write_inputs(
        tmp_path,
        licensed_trips=query_duckdb(awkward, "FROM licensed_trips"),
        trip_changes=retained_changes,
    )
    for as_of in (
        parse_timestamp("2024-07-01 00:07"),
        parse_timestamp("2024-07-01 05:00"),
        parse_timestamp("2030-01-01"),
    ):
        assert_same_rows(
            trips_as_of(spark, compacted_dir, moment=as_of),
            trips_as_of(spark, awkward, moment=as_of),
        )


def test_totals_check_detects_missing_report_rows(spark, awkward, warehouse):
    report_totals_check(spark, awkward, warehouse_dir=warehouse.root)
    warehouse.table(DAILY_TABLE).delete("trip_date = '2024-05-06'")
    totals_df = report_totals_check(spark, awkward, warehouse_dir=warehouse.root)
    assert collect_rows(totals_df.filter("NOT balanced").select("table_name")) == [
        ("bi_daily_trips",)
    ]


def test_totals_check_detects_missing_fact_rows(spark, awkward, warehouse):
    report_totals_check(spark, awkward, warehouse_dir=warehouse.root)
    warehouse.table(FACT_TABLE).delete("trip_id > 2")
    totals_df = report_totals_check(spark, awkward, warehouse_dir=warehouse.root)
    assert collect_rows(
        totals_df.filter("NOT balanced").select("table_name", "trips")
    ) == [("fct_trips", 2)]


def test_clone_delete_leaves_existing_fact_table_unchanged(spark, awkward, warehouse):
    for _ in range(2):
        stages_df = clone_delete_isolated(spark, awkward, warehouse_dir=warehouse.root)
    assert_matches_sql(stages_df, clone_delete_isolated, awkward)
    assert warehouse.table(FACT_TABLE).version().number == 1

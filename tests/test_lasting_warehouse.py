"""Tests for incremental loads and reports on a persistent warehouse. All trips are synthetic."""

import os

import pytest

from farehouse.commands import advance, refresh
from farehouse.jobs import all_jobs
from farehouse.plans.governance.access import build_secure_sample
from farehouse.plans.ingest.staged_files import RAW_TABLE, load_trips_incremental
from farehouse.plans.model.advance import warehouse_incremental_build
from farehouse.plans.model.build import build_models_and_test, warehouse_full_build
from farehouse.plans.model.fact import FACT_TABLE
from farehouse.plans.model.incremental import (
    append_fact_incremental,
    refresh_daily_report,
)
from farehouse.plans.model.staging import clean_trips
from farehouse.plans.quality.profiles import reconcile_clean_trips
from farehouse.plans.quality.staleness import (
    STAGING_VIEW,
    compare_with_raw,
    reconcile_stored_staging,
)
from farehouse.plans.reporting import dashboard, tables
from farehouse.plans.reporting.pages import dashboard_from_marts
from farehouse.sources.schemas import STAGED_TRIP_COLUMNS, TRIP_COLUMNS, build_schema
from farehouse.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    query_duckdb,
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    collect_rows,
    trip,
    write_inputs,
    write_rows,
)

COUNT_COLUMNS = ("passenger_count", "ratecodeid")
LANDING_SCHEMA = build_schema(
    **TRIP_COLUMNS | {name: STAGED_TRIP_COLUMNS[name] for name in COUNT_COLUMNS}
)
DASHBOARD_JOBS = [
    job for job in all_jobs().values() if job.__module__ == dashboard.__name__
]


@pytest.fixture(scope="module")
def built(spark, awkward, tmp_path_factory):
    """Build a warehouse containing only the edge-case raw trips and return its path."""
    base_dir = tmp_path_factory.mktemp("built")
    inputs = {
        name: query_duckdb(awkward, f"FROM {name}")
        for name in ("raw_trips", "zone_lookup")
    }
    warehouse_full_build(
        spark,
        write_inputs(base_dir / "inputs", **inputs),
        warehouse_dir=str(base_dir / "warehouse"),
    )
    return str(base_dir / "warehouse")


def test_appends_after_full_build_preserve_rows_and_trip_ids(
    spark, tmp_path, warehouse
):
    root = warehouse.root
    landing_dir = tmp_path / "landing"
    zones_csv = tmp_path / "zones.csv"
    fact = warehouse.table(FACT_TABLE)
    daily = warehouse.table(tables.DAILY_TABLE)
    zones_csv.write_text("LocationID,Borough,Zone,service_zone\n1,North,Quay,Inner\n")

    def write_landing_file(name, modified_at, *pickup_times):
        write_rows(landing_dir / name, LANDING_SCHEMA, map(trip, pickup_times))
        os.utime(landing_dir / name, (parse_timestamp(modified_at).timestamp(),) * 2)

    def run_incremental_load():
        load_trips_incremental(
            spark, root, warehouse_dir=root, landing_dir=str(landing_dir)
        )
        append_fact_incremental(spark, root, warehouse_dir=root)
        changed_days_df = refresh_daily_report(spark, root, warehouse_dir=root).filter(
            "action <> 'unchanged'"
        )
        return dict(
            collect_rows(changed_days_df.selectExpr("string(trip_date)", "action"))
        )

    write_landing_file("a/trips.parquet", "2024-03-01", "2024-02-02", "2024-10-10")
    write_landing_file("a/more.parquet", "2025-01-01", "2024-01-01")
    refresh(spark, root, str(landing_dir), str(zones_csv))
    assert run_incremental_load() == {}
    assert fact.version().number == daily.version().number == 1

    write_landing_file("b/trips.parquet", "2025-01-01", "2024-01-01 00:05")
    write_landing_file("old.parquet", "2001-01-01", "2024-01-05")
    assert run_incremental_load() == {"2024-01-01": "updated", "2024-01-05": "inserted"}
    assert run_incremental_load() == {}
    expected = [(1, "01-01"), (2, "02-02"), (3, "10-10"), (4, "01-01"), (5, "01-05")]
    assert_same_rows(
        fact.read().selectExpr("trip_id", "date_format(date_key, 'MM-dd')"), expected
    )
    assert (
        warehouse.table(RAW_TABLE).read().count()
        == sum(row.trips for row in daily.read().collect())
        == 5
    )

    assert dashboard.dashboard_kpis(spark, root).first().trips == 5
    assert reconcile_clean_trips(spark, root).first()[:3] == (5, 3, 2)

    write_landing_file("c/trips.parquet", "2024-02-01", "2024-01-02")
    assert advance(spark, root, str(landing_dir)).filter("NOT passed").isEmpty()
    assert reconcile_clean_trips(spark, root).first()[:3] == (6, 6, 0)
    assert warehouse.table(tables.ZONE_TABLE).read().first().trips == 6
    fact.delete("trip_id = 3")
    assert (
        tables.bi_zone_revenue(spark, root).first().trips
        == build_secure_sample(spark, root).count()
        == 5
    )


def test_incremental_build_recovers_from_failure_at_each_table(
    spark, awkward, warehouse, stop_at_commit, tmp_path
):
    failure_points = [
        (FACT_TABLE, 1),
        ("staging.trips_clean", 2),
        ("marts.trip_totals", 2),
        (tables.DAILY_TABLE, 3),
    ]
    for name, version in [*failure_points, (tables.SUMMARY_TABLE, 3)]:
        stop_at_commit(name, version)
        with pytest.raises(Stopped):
            warehouse_incremental_build(spark, awkward, warehouse_dir=warehouse.root)
    warehouse_incremental_build(spark, awkward, warehouse_dir=warehouse.root)

    rebuilt = Warehouse(spark, tmp_path / "rebuilt")
    fact = warehouse.table(FACT_TABLE)
    warehouse_full_build(spark, awkward, warehouse_dir=rebuilt.root)
    for name in ("staging.trips_clean", "audit.test_results", *tables.REPORT_TABLES):
        assert_same_rows(warehouse.table(name).read(), rebuilt.table(name).read())
    assert [version.action for version in fact.history()] == [
        "replace",
        "append",
        "append",
    ]
    assert_same_rows(
        fact.read().select("trip_id"),
        rebuilt.table(FACT_TABLE).read().select("trip_id"),
    )


def test_filtered_dashboard_reads_report_tables_without_rebuilding(
    spark, awkward, built
):
    versions_before = [
        table.version() for table in Warehouse(spark, built).all_tables()
    ]
    pages_df = dashboard_from_marts(
        spark, built, warehouse_dir=built, boroughs=(), months=[5], payment_types=[2]
    )
    assert all("/marts/bi_" in file for file in pages_df.inputFiles())
    assert [
        table.version() for table in Warehouse(spark, built).all_tables()
    ] == versions_before
    count_sql = "SELECT count(*) FROM clean JOIN zone_lookup ON zone_id = pulocationid"
    expected = query_duckdb(
        awkward, f"{count_sql} WHERE month(pickup_at) = 5 AND payment_type = 2"
    )
    assert (
        collect_rows(
            pages_df.filter("page = 'sliced' AND tile = 'total'").select("trips")
        )
        == expected
    )


def test_persistent_view_reflects_raw_changes_and_staging_table_is_stale(
    spark, tmp_path, warehouse
):
    input_dir = write_inputs(
        tmp_path / "inputs", raw_trips=[trip(), trip(), trip(vendorid=2)]
    )
    reconcile_stored_staging(spark, input_dir, warehouse_dir=warehouse.root)
    session = spark.newSession()
    for layer in ("staging", "audit"):
        session.sql(f"DROP SCHEMA {layer} CASCADE")
    Warehouse(session, warehouse.root).register()

    raw_table = warehouse.table(RAW_TABLE)
    staging_df = warehouse.table("staging.trips_clean").read()
    raw_table.append(raw_table.read().filter("vendorid = 2"))
    raw_table.delete("vendorid = 1")
    assert collect_rows(session.table(STAGING_VIEW).select("vendorid")) == [(2,), (2,)]
    assert collect_rows(compare_with_raw(raw_table.read(), staging_df)) == [
        (2, 3, -1, -50.0, 1, False)
    ]


@pytest.mark.parametrize("job", DASHBOARD_JOBS)
def test_dashboard_reads_only_totals_and_zones_and_matches_sql(
    spark, awkward, built, job
):
    result_df = job(spark, built)
    assert all(
        "/trip_totals/" in file or "/dim_zone/" in file
        for file in result_df.inputFiles()
    )
    assert_matches_sql(result_df, job, awkward)


@pytest.mark.parametrize(
    "job", [tables.bi_trip_summary, tables.bi_daily_trips, tables.bi_zone_revenue]
)
def test_reports_from_stored_fact_table_match_sql(spark, awkward, built, job):
    assert_matches_sql(job(spark, built), job, awkward)


def test_staging_view_persists_until_replaced_by_table(
    spark, awkward, empty, warehouse
):
    build_models_and_test(spark, awkward, warehouse_dir=warehouse.root)
    assert_matches_sql(spark.table("staging.trips_clean"), clean_trips, awkward)
    assert "staging.trips_clean" not in warehouse.table_names()

    session = spark.newSession()
    for layer in ("staging", "raw"):
        session.sql(f"DROP SCHEMA {layer} CASCADE")
    Warehouse(session, warehouse.root).register()
    assert_matches_sql(session.table("staging.trips_clean"), clean_trips, awkward)

    clean_trips(spark, empty, warehouse_dir=warehouse.root)
    warehouse.register()
    assert spark.table("staging.trips_clean").isEmpty()

"""End-to-end CLI tests from landing files to reports, using 16 synthetic trips and hand-calculated results."""

import pyarrow.parquet as pq
import pytest

from farehouse.cli import build_parser, main
from farehouse.commands import COMMANDS, history, sql
from farehouse.jobs import all_jobs
from farehouse.plans.reporting.dashboard import dashboard_kpis
from farehouse.plans.reporting.tables import top_pickup_zones
from farehouse.sources.schemas import TRIP_SCHEMA
from farehouse.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    collect_rows,
    trip,
    write_inputs,
    write_rows,
)

COLUMNS = "passenger_count trip_distance pulocationid payment_type fare_amount tip_amount total_amount".split()
CLEAN_TRIPS = [
    ("2024-01-01 00:00", 10, 2, 1.5, 161, 2, 9.3, 0.0, 13.3),  # start-of-year boundary
    ("2024-01-15 08:30", 15.5, 1, 3.2, 132, 1, 18.4, 3.68, 22.08),
    (
        "2024-03-10 02:30",
        10,
        1,
        1.0,
        None,
        1,
        8.0,
        2.0,
        10.0,
    ),  # null zone, pickup in the DST gap
    (
        "2024-03-10 03:30",
        10,
        1,
        1.0,
        999,
        1,
        8.0,
        2.0,
        10.0,
    ),  # zone missing from the lookup
    (
        "2024-06-08 14:00",
        20,
        0,
        4.0,
        132,
        1,
        20.0,
        5.0,
        27.5,
    ),  # unknown passenger count
    ("2024-06-08 14:01", 5, 1, 0.4, 161, 3, 0.0, 2.0, 2.0),  # tip on a zero fare
    (
        "2024-06-09 15:00",
        30,
        None,
        6.0,
        237,
        0,
        25.0,
        0.0,
        28.5,
    ),  # payment type missing from the lookup
    (
        "2024-12-31 10:00:00.9",
        0.02,
        1,
        0.1,
        238,
        2,
        3.0,
        0.0,
        3.0,
    ),  # 1.2-second duration counted as 2 seconds
    (
        "2024-12-31 23:59:59",
        15,
        3,
        2.5,
        7,
        1,
        12.0,
        3.0,
        19.0,
    ),  # dropoff in the next year
]
DROPPED_TRIPS = [
    ("2024-01-15 09:00", 10, 1, 0.0, 161, 1, 7.0, 1.0, 8.0),
    ("2024-01-15 09:00", 10, 1, None, 161, 1, 5.0, 1.0, 6.0),
    ("2024-01-15 09:00", 10, 1, 1.1, 161, 2, -7.0, 0.0, 8.0),
    ("2024-01-15 09:00", 10, 1, 1.1, 161, 4, 7.0, 0.0, -8.0),
    ("2024-02-01 10:00", 0, 1, 1.1, 161, 1, 7.0, 1.0, 8.0),
    ("2023-12-31 23:59:59", 10, 1, 1.1, 161, 1, 7.0, 1.0, 8.0),
    ("2025-01-01 00:00", 10, 1, 1.1, 161, 1, 7.0, 1.0, 8.0),
]
ZONE_CSV = """"LocationID","Borough","Zone","service_zone"
7,"East","Docks","Outer"
132,"East","Airfield","N/A"
161,"West","Centre","Inner"
237,"West","Hill","Inner"
238,"West","Hill","Inner"
"""


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Return the root of a warehouse built by two refreshes, each loading one new file."""
    base_dir = tmp_path_factory.mktemp("example")
    trips = [
        trip(*row[:2], **dict(zip(COLUMNS, row[2:], strict=True)))
        for row in CLEAN_TRIPS + DROPPED_TRIPS
    ]
    (base_dir / "zones.csv").write_text(ZONE_CSV)
    paths = [str(base_dir / name) for name in ("warehouse", "landing", "zones.csv")]
    for file_index in (0, 1):
        write_rows(
            base_dir / "landing" / f"{file_index}.parquet",
            TRIP_SCHEMA,
            trips[file_index::2],
        )
        main(
            [
                "refresh",
                *paths,
                "--column-types",
                "passenger_count bigint, ratecodeid bigint",
            ]
        )
    return paths[0]


def test_raw_profile_and_reconciliation_counts(spark, root):
    counts = ("count", 16, 1, 1, 1, 2, 1, 2)
    percentages = ("pct_of_total", 100, 6.25, 6.25, 6.25, 12.5, 6.25, 12.5)
    assert sorted(collect_rows(spark.table("audit.raw_profile"))) == [
        counts,
        percentages,
    ]
    assert collect_rows(spark.table("audit.reconciliation")) == [(16, 9, 7, 43.75)]


def test_fact_table_has_expected_values(spark, root):
    facts = (
        sql(spark, root, "SELECT * FROM marts.fct_trips ORDER BY trip_id")
        .toArrow()
        .to_pydict()
    )
    assert facts["trip_id"] == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert facts["pickup_at"] == [parse_timestamp(pickup) for pickup, *_ in CLEAN_TRIPS]
    assert facts["pickup_hour"] == [0, 8, 2, 3, 14, 14, 15, 10, 23]
    assert facts["passenger_count"] == [2, 1, 1, 1, None, 1, None, 1, 3]
    assert facts["trip_duration_min"] == [10, 15.5, 10, 10, 20, 5, 30, 2 / 60, 15]
    assert facts["tip_pct"] == [0, 20, 25, 25, 25, None, 0, 0, 25]


def test_daily_table_includes_every_clean_trip(spark, root):
    daily_df = spark.sql(
        "SELECT date_format(trip_date, 'MM-dd'), trips, revenue FROM marts.bi_daily_trips"
    )
    first_half = [
        ("01-01", 1, 13.3),
        ("01-15", 1, 22.08),
        ("03-10", 2, 20.0),
        ("06-08", 2, 29.5),
        ("06-09", 1, 28.5),
    ]
    assert collect_rows(daily_df) == [*first_half, ("12-31", 2, 22.0)]


def test_zone_revenue_groups_by_name_and_excludes_unmatched_zones(spark, root):
    east = [("East", "Airfield", 2, 49.58), ("East", "Docks", 1, 19.0)]
    west = [("West", "Centre", 2, 15.3), ("West", "Hill", 2, 31.5)]
    assert_same_rows(spark.table("marts.bi_zone_revenue"), east + west)


def test_trip_summary_excludes_unmatched_zones_and_payment_types(spark, root):
    expected = [
        (2024, 1, "Jan", "West", "Cash", 0, 1, 13.3, 0.0, 9.3, 1.5),
        (2024, 1, "Jan", "East", "Credit card", 8, 1, 22.08, 3.68, 18.4, 3.2),
        (2024, 6, "Jun", "West", "No charge", 14, 1, 2.0, 2.0, 0.0, 0.4),
        (2024, 6, "Jun", "East", "Credit card", 14, 1, 27.5, 5.0, 20.0, 4.0),
        (2024, 12, "Dec", "West", "Cash", 10, 1, 3.0, 0.0, 3.0, 0.1),
        (2024, 12, "Dec", "East", "Credit card", 23, 1, 19.0, 3.0, 12.0, 2.5),
    ]
    assert_same_rows(spark.table("marts.bi_trip_summary"), expected)


def test_key_checks_fail_only_for_null_and_unmatched_pickup_zones(spark, root):
    results_df = spark.table("audit.test_results")
    failed_df = results_df.filter("NOT passed").select(
        "column_name", "test", "failures"
    )
    assert results_df.count() == 12
    assert_same_rows(
        failed_df,
        [("pickup_zone_id", "not_null", 1), ("pickup_zone_id", "relationships", 1)],
    )


def test_date_dimension_handles_iso_week_rollover(spark, root):
    date_df = spark.sql(
        "SELECT * EXCEPT (full_date) FROM marts.dim_date WHERE full_date = '2024-12-30'"
    )
    assert collect_rows(date_df) == [(2024, 12, "Dec", 30, "Mon", False, 1, 4)]


def test_jobs_accept_warehouse_root_as_data_dir(spark, root):
    assert collect_rows(top_pickup_zones(spark, root, count=1)) == [
        (1, "East", "Airfield", 2, 49.58)
    ]
    kpis_df = dashboard_kpis(spark, root, where="borough = 'East' AND month > 1")
    assert_same_rows(kpis_df, [(2, 46.5, 32.0, 8.0, 16.0, 3.25, 25.0)])


def test_analyst_sees_masked_sample_for_granted_borough(spark, root):
    main(["build_secure_sample", root, "--warehouse-dir", root])
    main(["grant_borough_access", root, "--warehouse-dir", root, "--borough", "West"])
    visible_df = sql(
        spark,
        root,
        "SELECT trip_id, driver_license FROM marts_governed_trips",
        role="ANALYST",
    )
    assert_same_rows(visible_df, [(trip_id, "MASKED") for trip_id in (1, 6, 7, 8)])


def test_restore_command_rolls_back_delete(spark, root):
    table = Warehouse(spark, root).table("marts.dim_payment_type")
    table.delete("payment_type_id > 3")
    assert table.read().count() == 3
    main(["restore", root, "marts.dim_payment_type"])
    assert table.read().count() == 6
    history_df = history(spark, root, "marts.dim_payment_type").select(
        "version", "action"
    )
    assert collect_rows(history_df) == [
        (1, "replace"),
        (2, "replace"),
        (3, "delete"),
        (4, "restore"),
    ]


def test_cli_options_are_parsed_to_job_parameter_types(spark, tmp_path):
    metering = [
        (1, "BI_WH", parse_timestamp("2024-03-01 00:00"), 1.0),
        (1, "BI_WH", parse_timestamp("2024-02-29 23:59:59.999999"), 2.0),
    ]
    data_dir = write_inputs(tmp_path / "inputs", warehouse_metering=metering)
    output_dir = tmp_path / "output"
    main(
        [
            "warehouse_credits_7d",
            data_dir,
            "--now",
            "2024-03-03",
            "--days",
            "2",
            "--output",
            str(output_dir),
        ]
    )
    assert collect_rows(pq.read_table(output_dir)) == [("BI_WH", 1.0)]
    assert build_parser().parse_args(
        ["trip_point_lookup", data_dir, "--trip-ids", "4", "5"]
    ).trip_ids == [4, 5]


def test_help_lists_every_command_and_job():
    help_tokens = build_parser().format_help().split()
    assert all(
        function.__name__ in help_tokens
        for function in (*COMMANDS, *all_jobs().values())
    )

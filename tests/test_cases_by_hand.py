"""Tests for audits and sizing reports on small synthetic inputs with hand-computed results."""

from datetime import date, timedelta

import pytest

from farehouse.plans.governance.access import masked_trip_exposure
from farehouse.plans.history.changes import bulk_delete_commits
from farehouse.plans.quality.audits import net_daily_revenue
from farehouse.plans.quality.deliveries import daily_volume_check, delivery_lag
from farehouse.plans.usage.sizing import (
    auto_suspend_tradeoff,
    warehouse_peak_concurrency,
)
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    collect_rows,
    trip,
    write_inputs,
)


@pytest.fixture
def statements(tmp_path):
    """Write a query history: account 1 runs at 0-60 s, 30-90 s, 60-100 s and 200-260 s; account 2 at 0-120 s."""
    intervals = [(1, 0, 60), (1, 30, 90), (1, 60, 100), (1, 200, 260), (2, 0, 120)]
    rows = [
        (
            query_id,
            account_id,
            "",
            "BI_WH",
            "ANALYST",
            parse_timestamp("2024-10-01") + timedelta(seconds=start),
            1000 * (end - start),
            0,
        )
        for query_id, (account_id, start, end) in enumerate(intervals)
    ]
    return write_inputs(tmp_path, query_history=rows)


def test_volume_check_flags_low_until_recovery_and_covers_all_vendors(spark, tmp_path):
    mondays = [
        parse_timestamp("2024-01-01") + timedelta(weeks=week) for week in range(53)
    ]
    counts = [60, 62, 58, 64] + [0] * 20 + [3] * 20 + [61] * 8 + [122]
    trips = [
        trip(day, vendorid=6)
        for day, count in zip(mondays, counts, strict=True)
        for _ in range(count)
    ]
    trips += [trip(vendorid=7), trip(vendorid=None)]
    result_df = daily_volume_check(spark, write_inputs(tmp_path, raw_trips=trips))
    assert dict(collect_rows(result_df.groupBy("vendor_id").count())) == {
        6: 366,
        7: 366,
        None: 366,
    }
    expected = [(day.date(), 61.0, "LOW") for day in mondays[4:44]] + [
        (date(2024, 12, 30), 61.0, "HIGH")
    ]
    assert_same_rows(
        result_df.filter("status <> 'OK'").select("trip_date", "usual_trips", "status"),
        expected,
    )


def test_net_revenue_drops_only_exact_duplicates_and_cancels_one_trip_per_reversal(
    spark, tmp_path
):
    reversal = trip(fare_amount=-10.0, tip_amount=-2.0, total_amount=-12.0)
    trips = [
        trip(),
        trip(),
        trip(trip_distance=3.0),
        trip(payment_type=2),
        reversal,
        reversal,
    ]
    result_df = net_daily_revenue(spark, write_inputs(tmp_path, raw_trips=trips))
    assert collect_rows(result_df) == [(date(2024, 5, 6), 3, 48.0, 12.0, 12.0, 24.0)]


def test_late_arriving_trips_are_grouped_by_lag_in_months(spark, tmp_path):
    arrival_dates = ["2024-12-01", "2024-12-31", "2024-12-31", "2025-02-01"]
    input_dir = write_inputs(
        tmp_path,
        raw_trips=[
            trip("2024-11-30", staged_at=parse_timestamp(day)) for day in arrival_dates
        ],
    )
    november = date(2024, 11, 1)
    assert_same_rows(
        delivery_lag(spark, input_dir),
        [(november, 1, 3, 36.0, 0.75), (november, 3, 1, 12.0, 1.0)],
    )


def test_trips_in_small_anonymity_sets_count_as_exposed(spark, tmp_path):
    trips = [
        (trip_id, 1, 1, fare, fare, None)
        for trip_id, fare in enumerate([5.0] * 5 + [6.0] * 4 + [7.0])
    ]
    input_dir = write_inputs(
        tmp_path, licensed_trips=trips, zone_lookup=[(1, "North", "Quay", None)]
    )
    assert collect_rows(masked_trip_exposure(spark, input_dir)) == [("North", 10, 1, 5)]


def test_bulk_delete_counts_distinct_trips(spark, tmp_path):
    commits = [
        ("2024-03-01", "D", [1, 2, 3, 3]),
        ("2024-03-02", "D", [4, 4, 4]),
        ("2024-03-03", "U", [1, 2, 3]),
    ]
    changes = [
        {
            "trip_id": trip_id,
            "committed_at": parse_timestamp(day),
            "branch_name": "main",
            "op": op,
        }
        for day, op, trip_ids in commits
        for trip_id in trip_ids
    ]
    result_df = bulk_delete_commits(
        spark, write_inputs(tmp_path, trip_changes=changes), min_trips=3
    )
    assert collect_rows(result_df) == [
        (
            "main",
            parse_timestamp("2024-03-01"),
            3,
            parse_timestamp("2024-02-29 23:59:59.999999"),
        )
    ]


def test_longer_suspend_timeout_reduces_resumes_and_increases_uptime(spark, statements):
    result_df = auto_suspend_tradeoff(
        spark, statements, suspend_after_seconds=[30, 100]
    )
    expected = [
        (1, 30, 2, 220.0),
        (1, 100, 1, 360.0),
        (2, 30, 1, 150.0),
        (2, 100, 1, 220.0),
    ]
    assert_same_rows(
        result_df.selectExpr(
            "* EXCEPT (warehouse_name, awake_hours)", "awake_hours * 3600"
        ),
        expected,
    )


def test_back_to_back_queries_do_not_increase_peak_concurrency(spark, statements):
    expected = [
        (1, "BI_WH", 2, parse_timestamp("2024-10-01 00:00:30")),
        (2, "BI_WH", 1, parse_timestamp("2024-10-01")),
    ]
    assert_same_rows(warehouse_peak_concurrency(spark, statements), expected)

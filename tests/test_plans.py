"""Tests for the physical plan properties that determine job performance on large tables."""

import re

import pytest

from farehouse.plans.analysis.routes import top_routes_per_borough
from farehouse.plans.governance.access import governed_trips_analyst
from farehouse.plans.history.changes import trips_as_of
from farehouse.plans.model.dimensions import PAYMENT_TYPES, generate_calendar
from farehouse.plans.model.fact import assign_trip_ids, read_facts
from farehouse.plans.model.staging import read_clean_trips
from farehouse.plans.quality.profiles import approx_column_profile, raw_quality_profile
from farehouse.plans.reporting.tables import top_pickup_zones, aggregate_trip_summary
from farehouse.plans.reporting.totals import to_totals_rows
from farehouse.plans.usage.statements import slowest_queries
from farehouse.sources.inputs import read_input
from tests.support import get_query_plan


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that prints query plans without truncating scan metadata."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def steps(df, operator_name):
    """Return the physical plan lines that start with the given operator name."""
    return re.findall(
        rf"^[ :+*()\d-]*({operator_name}\b.*)",
        get_query_plan(df, "simple"),
        re.MULTILINE,
    )


def find_file_scans(df, table):
    return [scan for scan in steps(df, "FileScan") if f"{table}.parquet" in scan]


def test_cleaning_avoids_shuffle_and_pushes_down_filters(session, small):
    clean_df = read_clean_trips(session, small)
    (scan,) = find_file_scans(clean_df, "raw_trips")
    assert not steps(clean_df, "Exchange")
    assert (
        "GreaterThan(trip_distance,0.0)" in scan
        and "GreaterThanOrEqual(tpep_pickup_datetime" in scan
    )


def test_report_prunes_unused_columns(session, small):
    (scan,) = find_file_scans(top_pickup_zones(session, small), "raw_trips")
    assert scan.partition("ReadSchema: ")[2].count(":") == 6


@pytest.mark.parametrize(
    "job", [raw_quality_profile, approx_column_profile, top_routes_per_borough]
)
def test_trips_are_scanned_once(session, small, job):
    assert len(find_file_scans(job(session, small), "raw_trips")) == 1


def test_star_join_shuffles_only_partial_aggregates(session, small):
    zones_df = read_input(session, small, "zone_lookup")
    summary_df = aggregate_trip_summary(
        to_totals_rows(read_facts(session, small), generate_calendar(session)),
        zones_df,
        PAYMENT_TYPES.rows(session),
    )
    assert (
        len(steps(summary_df, "BroadcastHashJoin")),
        len(steps(summary_df, "Exchange")),
    ) == (3, 1)
    assert re.search(
        r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_sum",
        get_query_plan(summary_df, "simple"),
    )


def test_row_numbering_shuffles_only_block_counts_to_single_partition(session, small):
    plan = get_query_plan(assign_trip_ids(read_clean_trips(session, small)), "simple")
    (exchange_child,) = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert "HashAggregate(keys=[_block" in exchange_child


def test_top_n_avoids_global_sort(session, small):
    slowest_df = slowest_queries(session, small)
    assert steps(slowest_df, "TakeOrderedAndProject") and not steps(
        slowest_df, "Exchange"
    )


def test_as_of_query_filters_and_aggregates_changes_before_shuffle(session, small):
    snapshot_df = trips_as_of(session, small)
    assert all(
        "LessThanOrEqual(committed_at" in scan
        for scan in find_file_scans(snapshot_df, "trip_changes")
    )
    assert "partial_max_by" in get_query_plan(snapshot_df, "simple")


def test_restricted_read_does_not_scan_masked_column(session, small):
    (scan,) = find_file_scans(governed_trips_analyst(session, small), "licensed_trips")
    assert "driver_license" not in scan

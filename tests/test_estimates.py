"""Sketches and samples match the exact results within their stated error bounds."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from farehouse.operators.sampling import SAMPLE_KEY, sample_rows
from farehouse.plans.analysis.estimates import (
    approx_distinct_drivers,
    approx_fare_quantiles,
    stratified_zone_sample,
)
from farehouse.plans.analysis.routes import approx_frequent_routes
from farehouse.plans.governance.access import build_secure_sample
from farehouse.plans.model.fact import build_fact_trips
from farehouse.plans.quality.profiles import approx_column_profile
from farehouse.session import materialize
from tests.support import (
    query_duckdb,
    assert_sampled_from,
    assert_same_rows,
    collect_rows,
)


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    profile = collect_rows(approx_column_profile(spark, data_dir))
    assert len({column for column, *_ in profile}) == 16
    for column, *stats, approx_distinct in profile:
        exact_sql = f"SELECT count(*) - count({column}), min({column}), max({column}), count(DISTINCT {column}) FROM raw_trips"
        ((*exact_stats, exact_distinct),) = query_duckdb(data_dir, exact_sql)
        assert (stats, approx_distinct) == (exact_stats, about(exact_distinct))


def test_fare_quantiles_are_within_rank_error(spark, data_dir):
    fares_by_zone = dict(
        query_duckdb(
            data_dir,
            "SELECT pulocationid, list(fare_amount ORDER BY fare_amount) FROM clean GROUP BY ALL",
        )
    )
    estimates = collect_rows(approx_fare_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in estimates],
        [(zone, len(fares)) for zone, fares in fares_by_zone.items()],
    )
    for zone, trip_count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                bisect_left(fares_by_zone[zone], estimate)
                <= (probability + 0.005) * trip_count + 1
            )
            assert (
                bisect_right(fares_by_zone[zone], estimate)
                >= (probability - 0.005) * trip_count - 1
            )


def test_drivers_are_counted_once_at_each_rollup_level(spark, data_dir):
    exact_sql = """
        SELECT ['zone', 'borough', NULL, 'total'][grouping(borough, zone_id) + 1], borough, zone_id,
               count(*), count(DISTINCT driver_license)
        FROM licensed_trips JOIN zone_lookup ON zone_id = pickup_zone_id
        GROUP BY ROLLUP (borough, zone_id)
    """
    estimates = {
        row[:4]: row[4]
        for row in collect_rows(approx_distinct_drivers(spark, data_dir))
    }
    assert estimates == {
        row[:4]: about(row[4]) for row in query_duckdb(data_dir, exact_sql)
    }


def test_frequent_routes_match_exact_counts(spark, data_dir):
    exact_sql = """
        SELECT row_number() OVER (ORDER BY count(*) DESC, pulocationid, dolocationid) AS position,
               pulocationid, dolocationid, count(*), sum(count(*)) OVER ()
        FROM clean WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
        GROUP BY pulocationid, dolocationid
        QUALIFY position <= 50
    """
    assert_same_rows(
        approx_frequent_routes(spark, data_dir), query_duckdb(data_dir, exact_sql)
    )


def test_stratified_sample_returns_weighted_source_trips_for_every_zone(
    spark, data_dir
):
    sample_df = stratified_zone_sample(spark, data_dir)
    trips = query_duckdb(
        data_dir,
        "SELECT pulocationid, pickup_at, dolocationid, total_amount FROM clean",
    )
    assert_sampled_from(sample_df.drop("zone_trips", "weight"), trips)
    zone_sizes = Counter(zone for zone, *_ in trips)
    expected = [
        (zone, size, size / min(size, 100), min(size, 100))
        for zone, size in zone_sizes.items()
    ]
    assert_same_rows(
        sample_df.groupBy("pulocationid", "zone_trips", "weight").count(), expected
    )
    weighted_total = sum(
        weight * amount
        for weight, amount in collect_rows(sample_df.select("weight", "total_amount"))
    )
    assert weighted_total == pytest.approx(sum(amount for *_, amount in trips), rel=0.1)


def test_secure_sample_has_fact_rows_from_all_months_with_synthetic_licenses(
    spark, data_dir
):
    sample_df = build_secure_sample(spark, data_dir)
    fact_df = build_fact_trips(spark, data_dir)
    assert_sampled_from(
        sample_df.drop("driver_license"), fact_df.select(sample_df.columns[:-1])
    )
    month_by_trip = dict(collect_rows(fact_df.selectExpr("trip_id", "month(date_key)")))
    licenses = dict(collect_rows(sample_df.select("trip_id", "driver_license")))
    assert len(licenses) == min(5000, len(month_by_trip))
    assert all(
        re.fullmatch(r"DL-[1-9]\d{6}", driver_license)
        for driver_license in licenses.values()
    )
    assert list(Counter(licenses.values()).values()).count(1) >= 0.99 * len(licenses)
    sample_counts = Counter(month_by_trip[trip_id] for trip_id in licenses)
    for month, trip_count in Counter(month_by_trip.values()).items():
        assert sample_counts[month] / len(licenses) == pytest.approx(
            trip_count / len(month_by_trip), abs=0.03
        )


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS value")
    assert sample_rows(df, 3000).filter("value = -1").count() == pytest.approx(
        1000, abs=130
    )


def test_sample_is_reproducible_and_varies_by_seed(spark):
    df = materialize(spark.range(10_000), "numbers")
    baseline, same_seed_rows, other_seed_rows = (
        set(collect_rows(sample_rows(df, 100, seed).drop(SAMPLE_KEY)))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed_rows
    assert len(baseline & other_seed_rows) < 15

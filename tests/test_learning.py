"""Tests for forecasts and models: holdout accuracy, data leakage and edge-case inputs."""

import itertools
import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from farehouse.functions.times import timestamp_ntz_literal
from farehouse.operators.clustering import ConvergenceError, k_means
from farehouse.plans.learning.forecasts import daily_trips_forecast
from farehouse.plans.learning.models import (
    SCORED_FROM,
    predict_durations,
    predict_no_tip,
    trip_duration_model,
    untipped_trip_model,
)
from farehouse.plans.learning.patterns import (
    suspicious_trip_scores,
    zone_demand_clusters,
)
from farehouse.plans.model.staging import read_clean_trips
from farehouse.sources.inputs import read_input
from tests.support import (
    query_duckdb,
    assert_same_rows,
    parse_timestamp,
    collect_rows,
    trip,
    write_inputs,
)

SCORED_TRIPS_FILTER = f"pickup_at >= '{SCORED_FROM}'"
CARD_TRIPS_FILTER = "payment_type = 1 AND tip_amount IS NOT NULL"


@pytest.fixture(scope="module", params=[0, 15_000], ids=["ordinary", "flooded"])
def realistic(request, medium, tmp_path_factory):
    """Provide the medium dataset, both as is and with one trip duplicated to make up a third of all rows."""
    trips = (
        query_duckdb(medium, "FROM raw_trips")
        + [trip(pulocationid=132, minutes=3)] * request.param
    )
    input_dir = tmp_path_factory.mktemp("realistic")
    return write_inputs(
        input_dir, raw_trips=trips, zone_lookup=query_duckdb(medium, "FROM zone_lookup")
    )


def date_range(start, num_days):
    return [start + timedelta(days=offset) for offset in range(num_days)]


def area_under_curve(labels, scores):
    """Compute ROC AUC: the probability that a positive scores above a negative, counting ties as half."""
    differences = scores[labels][:, None] - scores[~labels]
    return (np.sign(differences).mean() + 1) / 2


def hourly_counts(data_dir):
    counts = {}
    query = "SELECT zone_id, pickup_hour, count(*) FROM clean JOIN zone_lookup ON zone_id = pulocationid GROUP BY ALL"
    for zone, hour, trip_count in query_duckdb(data_dir, query):
        counts.setdefault(zone, np.zeros(24))[hour] = trip_count
    return counts


def squared_distances_to_centroids(counts, clusters):
    """Return the squared distance from each zone's normalized hourly counts to its weighted cluster centroid."""
    counts, clusters = np.array(counts), np.array(clusters)
    totals = np.array([counts[clusters == cluster].sum(axis=0) for cluster in clusters])
    return (
        (
            counts / counts.sum(axis=1, keepdims=True)
            - totals / totals.sum(axis=1, keepdims=True)
        )
        ** 2
    ).sum(axis=1)


def test_daily_forecast_is_comparable_to_weekday_mean_baseline(spark, data_dir):
    actual = dict(
        query_duckdb(data_dir, "SELECT pickup_date, count(*) FROM clean GROUP BY ALL")
    )
    test_days = date_range(date(2024, 12, 2), 30)
    future_days = date_range(date(2025, 1, 1), 30)
    rows = sorted(collect_rows(daily_trips_forecast(spark, data_dir)))
    expected = [(day, "backtest", actual.get(day, 0)) for day in test_days] + [
        (day, "forecast", None) for day in future_days
    ]
    assert [row[:3] for row in rows] == expected

    def get_counts(days):
        return np.array([actual.get(day, 0) for day in days])

    predicted = np.array([row[3] for row in rows])
    weekday_means = (
        get_counts(date_range(test_days[0] - timedelta(weeks=8), 56))
        .reshape(8, 7)
        .mean(axis=0)
    )
    assert predicted.min() >= 0
    assert (
        abs(predicted[:30] - get_counts(test_days)).mean()
        <= 2 * abs(np.resize(weekday_means, 30) - get_counts(test_days)).mean()
    )
    assert predicted[30:].mean() == pytest.approx(
        get_counts(date_range(future_days[0] - timedelta(weeks=8), 56)).mean(), rel=0.25
    )


def test_backtest_excludes_holdout_days_from_training(spark, tmp_path):
    daily_trips = [trip(day) for day in date_range(parse_timestamp("2024-01-01"), 366)]
    input_dir = write_inputs(
        tmp_path, raw_trips=daily_trips + [trip("2024-12-02")] * 500
    )
    backtest_df = daily_trips_forecast(spark, input_dir).filter("kind = 'backtest'")
    assert collect_rows(backtest_df.select("predicted_trips").distinct()) == [(1.0,)]


def test_forecast_training_data_includes_january(spark, tmp_path):
    daily_trips = [trip(day) for day in date_range(parse_timestamp("2024-01-01"), 366)]
    input_dir = write_inputs(
        tmp_path, raw_trips=daily_trips + [trip("2024-01-01")] * 53
    )
    predicted = dict(
        collect_rows(
            daily_trips_forecast(spark, input_dir).select(
                "trip_date", "predicted_trips"
            )
        )
    )
    monday = date(2025, 1, 6)
    tuesday = date(2025, 1, 7)
    assert predicted[monday] == pytest.approx(2 * predicted[tuesday])


def test_duration_model_predicts_very_long_trips(spark, tmp_path):
    long_trips = [
        trip(day, minutes=600, trip_distance=400.0)
        for day in ("2024-05-06", "2024-12-02")
    ]
    input_dir = write_inputs(tmp_path, raw_trips=(long_trips + [trip()]) * 200)
    assert trip_duration_model(
        spark, input_dir
    ).first().predicted_minutes == pytest.approx(600, rel=0.05)


def test_every_holdout_trip_gets_valid_duration(spark, data_dir):
    scored = collect_rows(trip_duration_model(spark, data_dir))
    columns = "pickup_at, pulocationid, dolocationid, trip_distance, trip_duration_min"
    assert_same_rows(
        [row[:-1] for row in scored],
        query_duckdb(
            data_dir, f"SELECT {columns} FROM clean WHERE {SCORED_TRIPS_FILTER}"
        ),
    )
    assert all(0 <= minutes < math.inf for *_, minutes in scored)


def test_duration_model_beats_constant_pace_baseline_on_holdout(spark, realistic):
    scored_df = trip_duration_model(spark, realistic).select(
        "trip_distance", "actual_minutes", "predicted_minutes"
    )
    miles, actual, predicted = np.array(collect_rows(scored_df)).T
    ((pace,),) = query_duckdb(
        realistic,
        f"SELECT median(trip_duration_min / trip_distance) FROM clean WHERE NOT {SCORED_TRIPS_FILTER}",
    )
    assert np.median(abs(predicted - actual)) <= 0.7 * np.median(
        abs(miles * pace - actual)
    )


def test_every_holdout_card_trip_gets_valid_probability(spark, data_dir):
    scored = collect_rows(untipped_trip_model(spark, data_dir))
    columns = "pickup_at, pulocationid, dolocationid, fare_amount, tip_amount <= 0"
    expected = query_duckdb(
        data_dir,
        f"SELECT {columns} FROM clean WHERE {SCORED_TRIPS_FILTER} AND {CARD_TRIPS_FILTER}",
    )
    assert_same_rows([row[:-1] for row in scored], expected)
    assert all(0 <= probability <= 1 for *_, probability in scored)


def test_no_tip_model_meets_auc_and_brier_thresholds_on_holdout(spark, realistic):
    no_tip, probability = np.array(
        collect_rows(
            untipped_trip_model(spark, realistic).select("no_tip", "probability")
        )
    ).T
    ((base_rate,),) = query_duckdb(
        realistic,
        f"SELECT avg((tip_amount <= 0)::INT) FROM clean WHERE NOT {SCORED_TRIPS_FILTER} AND {CARD_TRIPS_FILTER}",
    )
    assert area_under_curve(no_tip == 1, probability) >= 0.7
    assert ((probability - no_tip) ** 2).mean() <= 0.93 * (
        (base_rate - no_tip) ** 2
    ).mean()


@pytest.mark.parametrize(
    "earlier",
    [[], [trip()], [trip(), trip(tip_amount=0.0, minutes=20, trip_distance=9.0)]],
)
def test_models_handle_little_or_no_training_data(spark, tmp_path, earlier):
    input_dir = write_inputs(
        tmp_path,
        raw_trips=[
            *earlier,
            trip("2024-12-01", pulocationid=None, trip_distance=90000.0),
        ],
    )
    assert (
        0 <= trip_duration_model(spark, input_dir).first().predicted_minutes < math.inf
    )
    assert 0 <= untipped_trip_model(spark, input_dir).first().probability <= 1


@pytest.mark.parametrize(
    "predict, answer",
    [(predict_durations, "predicted_minutes"), (predict_no_tip, "probability")],
)
def test_holdout_targets_do_not_leak_into_model(spark, small, predict, answer):
    trips_df = read_clean_trips(spark, small)
    zones_df = read_input(spark, small, "zone_lookup")
    train_mask = when(
        col("pickup_at") >= timestamp_ntz_literal(SCORED_FROM), 0
    ).otherwise(1)
    target_columns = "trip_duration_min", "tip_amount", "tip_pct", "total_amount"
    masked_df = trips_df.withColumns(
        {name: col(name) * train_mask for name in target_columns}
    )
    assert_same_rows(
        *(
            predict(df, zones_df, SCORED_FROM).select("pickup_at", answer)
            for df in (trips_df, masked_df)
        )
    )


def test_zone_distances_use_weighted_cluster_centroids(spark, data_dir):
    counts = hourly_counts(data_dir)
    clustered = collect_rows(zone_demand_clusters(spark, data_dir))
    assert {zone: trips for zone, trips, *_ in clustered} == {
        zone: hourly.sum() for zone, hourly in counts.items()
    }
    if clustered:
        zones, _, clusters, distances = zip(*clustered, strict=True)
        assert set(clusters) == {0, 1, 2, 3}
        assert distances == pytest.approx(
            squared_distances_to_centroids([counts[zone] for zone in zones], clusters)
        )


def test_zone_clustering_matches_brute_force_optimum(spark, awkward):
    counts = list(hourly_counts(awkward).values())
    assignments = itertools.product(range(4), repeat=len(counts) - 1)
    min_cost = min(
        np.sum(counts, axis=1) @ squared_distances_to_centroids(counts, (0, *labels))
        for labels in assignments
    )
    cost = sum(
        trips * distance
        for _, trips, _, distance in collect_rows(zone_demand_clusters(spark, awkward))
    )
    assert cost == pytest.approx(min_cost)


def test_k_means_uses_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    points_df = spark.range(6).selectExpr(
        "array(double(id % 2), 1D) AS place", "id + 1 AS weight"
    )
    clustered_df = k_means(points_df, "place", "weight", clusters=4)
    assert set(collect_rows(clustered_df.select("cluster", "squared_distance"))) == {
        (0, 0.0),
        (1, 0.0),
    }


def test_every_point_contributes_to_its_centroid(spark):
    points_df = spark.range(100).selectExpr(
        "array(id % 2 * 1000D + id div 2) AS place", "1 AS weight", "id div 2 AS rank"
    )
    clustered_df = k_means(points_df, "place", "weight", clusters=2)
    expected = [(rank, (rank - 24.5) ** 2) for rank in range(50)] * 2
    assert_same_rows(clustered_df.select("rank", "squared_distance"), expected)


def test_k_means_raises_if_not_converged(spark):
    points_df = spark.range(100).selectExpr(
        "array(double(id * id)) AS place", "1 AS weight"
    )
    with pytest.raises(ConvergenceError):
        k_means(points_df, "place", "weight", clusters=3, max_steps=1)


def test_every_clean_trip_gets_anomaly_score(spark, data_dir):
    scored_df = suspicious_trip_scores(spark, data_dir)
    trips = query_duckdb(data_dir, "SELECT pickup_at, fare_amount FROM clean")
    assert_same_rows(scored_df.select("pickup_at", "fare_amount"), trips)
    assert all(
        0 <= score < math.inf and cause
        for score, cause in collect_rows(scored_df.select("score", "main_cause"))
    )


def test_injected_anomalies_are_flagged_with_correct_cause(spark, tmp_path):
    rng = random.Random(7)

    def make_trip(miles, **overrides):
        fare = round((3 + 3 * miles) * rng.uniform(0.9, 1.1), 2)
        readings = {
            "trip_distance": miles,
            "fare_amount": fare,
            "tip_amount": round(fare * rng.uniform(0.1, 0.3), 2),
        }
        return trip(
            **{
                "minutes": (2 + 4 * miles) * rng.uniform(0.8, 1.2),
                **readings,
                **overrides,
            }
        )

    # Each injected value would be normal for a longer trip.
    anomalies = [
        make_trip(1.0, pulocationid=7, fare_amount=50.0),
        make_trip(1.0, pulocationid=8, trip_distance=18.0),
    ]
    anomalies.append(make_trip(1.0, pulocationid=9, minutes=70))
    input_dir = write_inputs(
        tmp_path,
        raw_trips=[make_trip(round(rng.uniform(0.5, 20), 2)) for _ in range(2000)]
        + anomalies,
    )
    flagged_df = (
        suspicious_trip_scores(spark, input_dir)
        .filter("is_suspicious")
        .select("pulocationid", "main_cause")
    )
    assert_same_rows(
        flagged_df, [(7, "fare_amount"), (8, "trip_distance"), (9, "trip_duration_min")]
    )

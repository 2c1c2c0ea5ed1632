"""Unsupervised learning: zone clustering and trip anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, expr

from farehouse.functions.numbers import coalesce_zero
from farehouse.operators.anomalies import score_anomalies
from farehouse.operators.clustering import k_means
from farehouse.plans import YEAR
from farehouse.plans.model.dimensions import join_zones
from farehouse.plans.model.staging import read_clean_trips
from farehouse.sources.inputs import read_input


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 4, year: int = YEAR
) -> DataFrame:
    """Cluster pickup zones by their hourly trip distribution, weighting each zone by its trip count.

    This separates residential, business and nightlife zones regardless of size. A large
    ``squared_distance`` indicates that a zone fits its cluster poorly.
    """
    hourly_counts = (
        read_clean_trips(spark, data_dir, year)
        .groupBy(col("pulocationid").alias("zone_id"), "pickup_hour")
        .count()
    )
    profiles = (
        join_zones(hourly_counts, read_input(spark, data_dir, "zone_lookup"), "zone_id")
        .groupBy("zone_id")
        .agg(
            F.sum("count").alias("trips"),
            expr("map_from_entries(collect_list((pickup_hour, count))) AS by_hour"),
        )
        .selectExpr(
            "zone_id",
            "trips",
            "transform(sequence(0, 23), h -> zeroifnull(by_hour[h]) / trips) AS profile",
        )
    )
    return k_means(profiles, "profile", "trips", clusters).drop("profile")


def suspicious_trip_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 6.0, year: int = YEAR
) -> DataFrame:
    """Compute a multivariate anomaly score for each clean trip from its fare, distance, duration and tip.

    A high fare is normal on a long trip but suspicious on a short one, which a single-column rule cannot
    detect. ``score`` is in standard deviations, ``main_cause`` names the feature least consistent with
    the other three, and ``is_suspicious`` flags scores above ``threshold``.
    """
    feature_cols = "fare_amount", "trip_distance", "trip_duration_min", "tip_amount"
    trips = read_clean_trips(spark, data_dir, year).select(
        "vendorid", "pickup_at", "pulocationid", "dolocationid", *feature_cols
    )
    # Like a log transform, asinh turns ratios into differences, but it also handles zero and negative values.
    scored = score_anomalies(
        trips, {name: asinh(coalesce_zero(name)) for name in feature_cols}, threshold
    )
    return scored.withColumn("is_suspicious", col("score") > threshold)

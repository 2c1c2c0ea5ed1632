"""Route analysis, where a route is an ordered pair of pickup and dropoff zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, month

from farehouse.operators.distributions import clip_outliers, exact_quantiles
from farehouse.operators.ranking import top_per_group, top_rows
from farehouse.plans import YEAR
from farehouse.plans.model.dimensions import join_zones
from farehouse.plans.model.staging import read_clean_trips
from farehouse.sources.inputs import read_input

ROUTE_KEY = ["pulocationid", "dolocationid"]


def filter_trips_with_route(staged_trips: DataFrame) -> DataFrame:
    """Return trips with non-null pickup and dropoff zone ids, whether or not they are in the zone lookup."""
    return staged_trips.filter("pulocationid IS NOT NULL AND dolocationid IS NOT NULL")


def filter_trips_in_known_zones(staged_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trips whose pickup and dropoff zones are both in the lookup, adding the pickup ``borough``."""
    return join_zones(
        join_zones(staged_trips, zones, "pulocationid", borough="borough"),
        zones,
        "dolocationid",
    )


def route_matrix(spark: SparkSession, data_dir: str, *, year: int = YEAR) -> DataFrame:
    """Build the origin-destination matrix: volume, revenue and exact travel time percentiles per route.

    Percentiles are computed from trip counts per route and duration, which avoids collecting a route's trips.
    """
    quantiles = {"median_minutes": 0.5, "p90_minutes": 0.9}
    trips = filter_trips_with_route(read_clean_trips(spark, data_dir, year))
    routes = exact_quantiles(
        trips,
        ROUTE_KEY,
        "trip_duration_min",
        quantiles,
        sums=["total_amount", "trip_distance"],
    )
    metrics = (
        "rows AS trips",
        "total_amount AS revenue",
        "trip_distance / rows AS avg_distance",
    )
    return routes.selectExpr(*ROUTE_KEY, *metrics, *quantiles)


def top_routes_per_borough(
    spark: SparkSession, data_dir: str, *, count: int = 5, year: int = YEAR
) -> DataFrame:
    """Rank the busiest routes per pickup borough and month, with their share of that group's trips.

    Only trips between known zones are counted. Ties are broken by ascending zone ids.
    """
    trips = filter_trips_in_known_zones(
        read_clean_trips(spark, data_dir, year),
        read_input(spark, data_dir, "zone_lookup"),
    )
    group_cols = ["borough", "month"]
    routes = (
        trips.withColumn("month", month("pickup_date"))
        .groupBy(*group_cols, *ROUTE_KEY)
        .agg(F.count("*").alias("trips"))
        .withColumn(
            "share", col("trips") / F.sum("trips").over(Window.partitionBy(group_cols))
        )
    )
    ranked = top_per_group(routes, group_cols, [desc("trips"), *ROUTE_KEY], count)
    return ranked.select(*group_cols, "position", *ROUTE_KEY, "trips", "share")


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, *, count: int = 50, year: int = YEAR
) -> DataFrame:
    """Return the busiest routes with their trip counts and the total across all routes.

    Route cardinality is low enough that counting each route is cheaper than a sketch, so the counts are exact.
    """
    routes = (
        filter_trips_with_route(read_clean_trips(spark, data_dir, year))
        .groupBy(ROUTE_KEY)
        .agg(F.count("*").alias("approx_trips"))
    )
    top_routes = top_rows(routes, [desc("approx_trips"), *ROUTE_KEY], count)
    return top_routes.withColumn(
        "all_trips", routes.agg(F.sum("approx_trips")).scalar()
    )


def route_fare_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    deviations: float = 3.0,
    passes: int = 10,
    year: int = YEAR,
) -> DataFrame:
    """Flag fare outliers per route by iterative sigma clipping, so that large outliers do not mask smaller ones.

    Each outlier includes the pass that flagged it and the mean fare of the route's trips that were
    still unflagged in that pass.
    """
    trips = filter_trips_with_route(read_clean_trips(spark, data_dir, year)).select(
        *ROUTE_KEY, "pickup_at", "fare_amount"
    )
    # A margin of a tenth of a cent prevents rounding error from flagging routes whose fares are all equal.
    outliers = clip_outliers(
        trips, ROUTE_KEY, "fare_amount", deviations, margin=0.001, passes=passes
    )
    return outliers.withColumnsRenamed(
        {"flagged_pass": "flagged_round", "group_mean": "route_mean"}
    )

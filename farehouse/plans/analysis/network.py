"""Graph analysis with zones as nodes and observed routes as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farehouse.operators.distributions import exact_quantiles
from farehouse.operators.graphs import page_rank, shortest_paths
from farehouse.plans import YEAR
from farehouse.plans.analysis.routes import ROUTE_KEY, filter_trips_in_known_zones
from farehouse.plans.model.staging import read_clean_trips
from farehouse.session import materialize
from farehouse.sources.inputs import read_input

EDGE_COLUMNS = ("source", "target", "weight")


def zone_flow_rank(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85, year: int = YEAR
) -> DataFrame:
    """Rank zones by PageRank, with routes weighted by trip count.

    The random walk follows an outgoing trip with probability ``damping``, and otherwise restarts in a
    random zone. Every known zone gets a ``score``, and the scores sum to 1.
    """
    zones = read_input(spark, data_dir, "zone_lookup")
    routes = (
        filter_trips_in_known_zones(read_clean_trips(spark, data_dir, year), zones)
        .groupBy(ROUTE_KEY)
        .count()
    )
    edges = materialize(routes.toDF(*EDGE_COLUMNS), "links")
    scores = page_rank(zones.select(col("zone_id").alias("node")), edges, damping)
    departures = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("departures")
    )
    return (
        scores.join(departures, "node", "left")
        .fillna(0)
        .selectExpr("node AS zone_id", "departures", "score")
    )


def zone_travel_times(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Estimate travel times between zones as all-pairs shortest paths over median route durations.

    Many zone pairs have few or no trips. ``minutes`` is the shortest-path duration, and ``direct_minutes``
    is the median of the direct route, or null if it has no trips. Unreachable pairs are omitted.
    """
    trips = filter_trips_in_known_zones(
        read_clean_trips(spark, data_dir, year),
        read_input(spark, data_dir, "zone_lookup"),
    )
    medians = exact_quantiles(
        trips.filter("pulocationid <> dolocationid"),
        ROUTE_KEY,
        "trip_duration_min",
        {"median": 0.5},
    )
    edges = materialize(
        medians.select(*ROUTE_KEY, "median").toDF(*EDGE_COLUMNS), "links"
    )
    join_keys = ["from_zone_id", "to_zone_id"]
    return (
        shortest_paths(edges)
        .toDF(*join_keys, "minutes")
        .join(edges.toDF(*join_keys, "direct_minutes"), join_keys, "left")
    )

"""Low-cost approximate analytics using sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from farehouse.functions.sketches import distinct_sketch, hash_or_null
from farehouse.operators.sampling import sample_per_group
from farehouse.operators.totals import rollup_hierarchy
from farehouse.plans import YEAR
from farehouse.plans.model.dimensions import join_zones
from farehouse.plans.model.staging import read_clean_trips
from farehouse.sources.inputs import read_input

FARE_QUANTILES = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}


def approx_fare_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 1000, year: int = YEAR
) -> DataFrame:
    """Estimate the median and upper fare percentiles per pickup zone, with a relative rank error of 1 / ``accuracy``.

    Each task emits one small sketch per zone, so skewed zones cost no more to merge than others.
    Unknown and null zone ids are included.
    """
    fare_quantiles = percentile_approx(
        "fare_amount", list(FARE_QUANTILES.values()), accuracy
    )
    estimates = [
        fare_quantiles[index].alias(name) for index, name in enumerate(FARE_QUANTILES)
    ]
    return (
        read_clean_trips(spark, data_dir, year)
        .groupBy("pulocationid")
        .agg(count("*").alias("trips"), *estimates)
    )


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct driver licenses per zone, per borough and citywide.

    One HyperLogLog sketch is built per zone. Higher levels merge those sketches, so a driver who
    works in several zones is counted once.
    """
    zone_sketches = (
        read_input(spark, data_dir, "licensed_trips")
        .groupBy(col("pickup_zone_id").alias("zone_id"))
        .agg(
            count("*").alias("trips"),
            distinct_sketch(hash_or_null("driver_license")).alias("licenses"),
        )
    )
    known_zone_sketches = join_zones(
        zone_sketches,
        read_input(spark, data_dir, "zone_lookup"),
        "zone_id",
        borough="borough",
    )
    estimate = hll_sketch_estimate(
        hll_union_agg("licenses", allowDifferentLgConfigK=True)
    )
    return rollup_hierarchy(
        known_zone_sketches,
        {"borough": "borough", "zone": "zone_id"},
        "trips",
        estimate.alias("approx_drivers"),
    )


def stratified_zone_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    rows_per_zone: int = 100,
    seed: int = 0,
    year: int = YEAR,
) -> DataFrame:
    """Sample the same number of trips from each pickup zone, with weights that scale back to the population.

    A simple random sample would be dominated by a few busy zones. Zones with too few trips are included in
    full. ``weight`` is the number of trips in the zone that each sampled row represents.
    """
    trips = read_clean_trips(spark, data_dir, year).select(
        "pulocationid", "pickup_at", "dolocationid", "total_amount"
    )
    sampled_trips = sample_per_group(
        trips, ["pulocationid"], rows_per_zone, seed
    ).withColumnRenamed("group_rows", "zone_trips")
    weight = col("zone_trips") / count("*").over(Window.partitionBy("pulocationid"))
    return sampled_trips.select(
        "pulocationid", "zone_trips", weight.alias("weight"), *trips.columns[1:]
    )

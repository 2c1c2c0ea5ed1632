"""Clustering by pickup zone, point lookups by trip id, and scan benchmarks for both."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, fields
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, xxhash64

from farehouse.functions.numbers import percentage, rounded_mean
from farehouse.functions.times import month_start
from farehouse.operators.joins import union_all
from farehouse.operators.layout import (
    SMALL_ROW_GROUPS,
    ScanCost,
    cluster_by,
    bloom_filter_options,
    measure_scan,
)
from farehouse.plans import AIRPORT_ZONE, YEAR
from farehouse.plans.model.fact import FACT_TABLE, get_or_build_fact
from farehouse.session import run_concurrently
from farehouse.sources.inputs import input_fingerprint, read_input
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import BIGINT, STRING, TIME, build_schema
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse

CLUSTERED_FACT = f"{FACT_TABLE}_clustered"
INDEXED_TRIPS = "marts.licensed_trips_indexed"


def publish_clustered(
    trips: DataFrame, table: Table, indexed: bool = False, source: int | None = None
) -> DataFrame:
    """Write a copy of the trips partitioned by pickup zone, with Bloom filters on ``trip_id`` if ``indexed``.

    ``source`` is the version or fingerprint of the input. The write is skipped if the copy was already built from it.
    The minimum and maximum trip ids are recorded in the version's metrics.
    """
    current_version = table.version()
    metadata = {} if source is None else {"source": source}
    if metadata and (current_version.action, current_version.marks) == (
        "replace",
        metadata,
    ):
        return table.read()
    options = SMALL_ROW_GROUPS | (bloom_filter_options("trip_id") if indexed else {})
    id_bounds = Observation()
    clustered = cluster_by(trips, "pickup_zone_id", "trip_id")
    clustered = clustered.observe(
        id_bounds, F.min("trip_id").alias("first_id"), F.max("trip_id").alias("last_id")
    )
    return table.replace(
        clustered,
        marks=metadata,
        options=options,
        folders_by="pickup_zone_id",
        observed=id_bounds,
    )


def get_or_build_fact_layouts(
    raw: DataFrame, warehouse: Warehouse, year: int = YEAR
) -> dict[str, DataFrame]:
    """Return the ``plain`` fact table and its ``clustered`` copy, writing each only if it is missing or stale."""
    plain = get_or_build_fact(raw, warehouse, year)
    version = warehouse.table(FACT_TABLE).version().number
    return {
        "plain": plain,
        "clustered": publish_clustered(
            plain, warehouse.table(CLUSTERED_FACT), source=version
        ),
    }


def aggregate_zone_by_month(facts: DataFrame, zone: int) -> DataFrame:
    """Compute the monthly trip count and average fare for one pickup zone."""
    return (
        facts.filter(col("pickup_zone_id") == zone)
        .groupBy(month_start("date_key").cast(TIME).alias("month"))
        .agg(count("*").alias("trips"), rounded_mean("fare_amount").alias("avg_fare"))
    )


def clustered_zone_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    zone: int = AIRPORT_ZONE,
    year: int = YEAR,
) -> DataFrame:
    """Store the fact table both unclustered and clustered by pickup zone, and run one zone's monthly report on each.

    Matching results show that the clustered copy is complete. ``layout_scan_benchmark`` measures the scan savings.
    The copy is rewritten only when the fact table has changed.
    """
    layouts = get_or_build_fact_layouts(
        read_input(spark, data_dir, "raw_trips"), Warehouse(spark, warehouse_dir), year
    )
    reports = {
        name: aggregate_zone_by_month(facts, zone) for name, facts in layouts.items()
    }
    return union_all(
        report.select(lit(name).alias("layout"), "*")
        for name, report in reports.items()
    )


def trip_point_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    trip_ids: Sequence[int] = (37083436,),
) -> DataFrame:
    """Look up licensed trips by id in a copy partitioned by zone, with Bloom filters on the id.

    The copy is written on the first lookup and rewritten only when the trips have changed. The minimum and
    maximum ids are always included in the lookup.
    """
    table = Warehouse(spark, warehouse_dir).table(INDEXED_TRIPS)
    fingerprint = input_fingerprint(spark, data_dir, "licensed_trips")
    indexed_trips = publish_clustered(
        read_input(spark, data_dir, "licensed_trips"),
        table,
        indexed=True,
        source=fingerprint,
    )
    return indexed_trips.filter(
        col("trip_id").isin(*trip_ids, *table.version().metrics.values())
    )


def layout_scan_benchmark(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    zone: int = AIRPORT_ZONE,
    year: int = YEAR,
) -> DataFrame:
    """Measure how many rows a single-zone report and a point lookup scan in each layout.

    ``rows_scanned`` is the number of rows the Parquet reader decoded after data skipping, taken from Spark's scan
    metrics. The closer it is to ``rows_matched``, the better the layout suits the query.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    trips = read_input(spark, data_dir, "licensed_trips")
    fact_layouts, clustered, indexed, (sample_trip_id,) = run_concurrently(
        spark,
        lambda: get_or_build_fact_layouts(
            read_input(spark, data_dir, "raw_trips"), warehouse, year
        ),
        lambda: publish_clustered(
            trips, warehouse.table("marts.licensed_trips_clustered")
        ),
        lambda: publish_clustered(trips, warehouse.table(INDEXED_TRIPS), indexed=True),
        lambda: trips.agg(min_by("trip_id", xxhash64("trip_id"))).first(),
    )
    zone_filter = col("pickup_zone_id") == zone
    id_filter = col("trip_id") == sample_trip_id
    benchmarks = {
        ("zone_report", "plain"): partial(
            measure_scan, fact_layouts["plain"], zone_filter
        ),
        ("zone_report", "clustered"): partial(
            measure_scan, fact_layouts["clustered"], zone_filter
        ),
        ("trip_lookup", "clustered"): partial(measure_scan, clustered, id_filter),
        ("trip_lookup", "indexed"): partial(measure_scan, indexed, id_filter),
    }
    costs = run_concurrently(spark, *benchmarks.values())
    schema = build_schema(
        query=STRING,
        layout=STRING,
        **{field.name: BIGINT for field in fields(ScanCost)},
    )
    results = create_literal_df(
        spark,
        schema,
        [key + astuple(cost) for key, cost in zip(benchmarks, costs, strict=True)],
    )
    return results.withColumn("pct_scanned", percentage("rows_scanned", "rows"))

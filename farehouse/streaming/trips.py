"""Streaming jobs that maintain tables derived from raw trips."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, dayofyear, window

from farehouse.functions.numbers import coalesce_zero
from farehouse.functions.times import month_start
from farehouse.plans import YEAR
from farehouse.plans.model.fact import to_fact_rows
from farehouse.plans.model.staging import is_valid, stage_trips
from farehouse.plans.reporting.dashboard import dashboard_trips, measure_aggregates
from farehouse.plans.reporting.totals import to_totals_rows
from farehouse.sources.inputs import read_input, stream_input
from farehouse.sources.schemas import PICKUP_COLUMN, TRIP_SCHEMA
from farehouse.sources.tables import CommitMetadata
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.sink import (
    append_unseen,
    process_available_batches,
    merge_batches,
    upsert_aggregate,
)


def stream_clean_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Clean trips as their files arrive and append them to staging. Each version records its dropped row count."""
    raw_trips = stream_input(spark, data_dir, "raw_trips", files_per_batch)
    table = Warehouse(spark, warehouse_dir).table("staging.live_trips_clean")
    table.create(stage_trips(raw_trips, year).schema)

    def append_clean_trips(batch: DataFrame, marks: CommitMetadata) -> None:
        observation = Observation()
        observed_df = batch.observe(
            observation, (count("*") - count_if(is_valid(year))).alias("dropped_rows")
        )
        table.append(stage_trips(observed_df, year), marks=marks, observed=observation)

    return process_available_batches(raw_trips, table, append_clean_trips)


def stream_distinct_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate trip records, regardless of how often or how late they are redelivered.

    Duplicates have the same pickup time, so a batch is compared only with the partitions for its pickup days.
    """
    records = stream_input(spark, data_dir, "raw_trips", files_per_batch).select(
        TRIP_SCHEMA.names
    )
    pickup_day = coalesce_zero(F.year(PICKUP_COLUMN) * 1000 + dayofyear(PICKUP_COLUMN))
    table = Warehouse(spark, warehouse_dir).table(
        "staging.live_distinct_trips", partition_by=pickup_day
    )
    table.create(TRIP_SCHEMA)
    return process_available_batches(records, table, partial(append_unseen, table))


def stream_zone_hourly_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Maintain pickup counts and revenue per zone, over one-hour windows that slide every 30 minutes.

    Counts and sums are additive, so each batch is merged into the affected monthly partitions, and no
    window state has to be retained for late-arriving trips.
    """
    trips = stage_trips(
        stream_input(spark, data_dir, "raw_trips", files_per_batch), year
    )
    windowed_df = trips.withColumn(
        "hour", window("pickup_at", "1 hour", "30 minutes")
    ).selectExpr(
        "pulocationid",
        "hour.start AS window_start",
        "hour.end AS window_end",
        "1L AS trips",
        "total_amount AS revenue",
    )

    def aggregate_demand(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("pulocationid", "window_start", "window_end")
        return grouped.agg(
            F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")
        )

    table = Warehouse(spark, warehouse_dir).table(
        "marts.live_zone_demand", partition_by=month_start("window_start")
    )
    return merge_batches(windowed_df, table, aggregate_demand)


def stream_trip_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Maintain the dashboard's totals by month, borough and payment type as trips arrive.

    There are only a few hundred groups, so they are kept in Spark's state store. The zone lookup is read as of
    the start of the run.
    """
    facts = to_fact_rows(
        stage_trips(stream_input(spark, data_dir, "raw_trips", files_per_batch), year)
    )
    keys = ["month", "borough", "payment_type_id"]
    dashboard_df = dashboard_trips(
        to_totals_rows(facts), read_input(spark, data_dir, "zone_lookup")
    )
    summary = dashboard_df.groupBy(keys).agg(
        *measure_aggregates("trips", "revenue", "fares", "tips", "avg_distance")
    )
    return upsert_aggregate(
        summary, Warehouse(spark, warehouse_dir).table("marts.live_trip_summary"), keys
    )

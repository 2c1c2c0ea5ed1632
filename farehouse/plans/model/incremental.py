"""Incremental loads that keep marts up to date without a full rebuild.

Each run loads the deliveries that a table has not processed yet (see :mod:`farehouse.plans.model.intake`), whether
the table was built by a full load or incrementally. Runs are idempotent and can be resumed at any point.

When updating several tables, callers can avoid recomputation by passing in the ``deliveries`` of the raw rows
and, for a table that needs an initial load, all their clean trips as ``staged``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from farehouse.functions.numbers import coalesce_zero, rounded_sum
from farehouse.functions.times import in_month, month_start
from farehouse.plans import MID_YEAR, YEAR
from farehouse.plans.model.fact import (
    FACT_TABLE,
    to_fact_rows,
    assign_trip_ids,
    publish_fact,
)
from farehouse.plans.model.intake import (
    summarise_deliveries,
    staged_before,
    prepare_incremental_batch,
)
from farehouse.plans.model.staging import publish_staging, stage_trips
from farehouse.plans.reporting.tables import (
    DAILY_TABLE,
    aggregate_daily_trips,
    publish_daily_trips,
)
from farehouse.session import materialize
from farehouse.sources.inputs import read_input
from farehouse.sources.schemas import PICKUP_COLUMN
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse


def append_new_staging(
    staging: Table,
    raw: DataFrame,
    year: int = YEAR,
    deliveries: DataFrame | None = None,
) -> DataFrame | None:
    """Append new clean trips to the staging table. Return its rows after an initial load, otherwise None."""
    if not staging.exists():
        return publish_staging(staging, raw, year, deliveries)
    if batch := prepare_incremental_batch(staging, raw, deliveries):
        new_rows, intake_metadata = batch
        staging.append(stage_trips(new_rows, year), marks=intake_metadata)
    return None


def append_new_trips(
    fact: Table,
    raw: DataFrame,
    year: int = YEAR,
    staged: DataFrame | None = None,
    deliveries: DataFrame | None = None,
) -> None:
    """Append new trips to the fact table, continuing the ID sequence from its last ``trip_id``."""
    if not fact.exists():
        publish_fact(fact, raw, year, staged, deliveries)
    elif batch := prepare_incremental_batch(fact, raw, deliveries):
        (new_rows, intake_metadata), prev_metadata = batch, fact.version().marks
        new_trips = materialize(stage_trips(new_rows, year), "new-trips")
        trip_count = new_trips.count()
        load_run = prev_metadata["load_run"] + 1
        new_facts = assign_trip_ids(
            new_trips, first=prev_metadata["last_id"] + 1, rows=trip_count
        ).withColumn("load_run", lit(load_run))
        fact.append(
            new_facts,
            marks={
                "load_run": load_run,
                "last_id": prev_metadata["last_id"] + trip_count,
                **intake_metadata,
            },
        )


def merge_new_trips(
    daily: Table,
    raw: DataFrame,
    year: int = YEAR,
    staged: DataFrame | None = None,
    deliveries: DataFrame | None = None,
) -> None:
    """Aggregate new trips by day and upsert them into the daily table, adding to any existing totals."""
    if not daily.exists():
        staged = stage_trips(raw, year) if staged is None else staged
        publish_daily_trips(
            daily,
            to_fact_rows(staged),
            summarise_deliveries(raw) if deliveries is None else deliveries,
            year,
        )
    elif batch := prepare_incremental_batch(daily, raw, deliveries):
        new_rows, intake_metadata = batch
        new_totals = aggregate_daily_trips(to_fact_rows(stage_trips(new_rows, year)))
        aggregates = F.sum("trips").alias("trips"), rounded_sum("revenue").alias(
            "revenue"
        )
        daily.upsert(
            new_totals,
            lambda combined: combined.groupBy("trip_date").agg(*aggregates),
            marks=intake_metadata,
        )


def rebuild_month(table: Table, raw: DataFrame, month: date) -> None:
    """Overwrite one partition of a trip table partitioned by pickup month. Only that month is read."""
    trips = to_fact_rows(
        stage_trips(raw.filter(in_month(PICKUP_COLUMN, month)), month.year)
    )
    table.replace_partitions(trips, [month.replace(day=1).isoformat()])


def append_fact_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    first_run_at: datetime = MID_YEAR,
    year: int = YEAR,
) -> DataFrame:
    """Load the fact table incrementally, keeping existing trip IDs stable.

    If the table does not exist, it is first built from the trips staged before ``first_run_at``.
    """
    raw = read_input(spark, data_dir, "raw_trips")
    fact = Warehouse(spark, warehouse_dir).table(FACT_TABLE)
    if not fact.exists():
        append_new_trips(fact, raw.filter(staged_before(first_run_at)), year)
    append_new_trips(fact, raw, year)
    return fact.read().select("trip_id", "load_run", "pickup_at", "date_key")


def refresh_daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    first_run_at: datetime = MID_YEAR,
    year: int = YEAR,
) -> DataFrame:
    """Merge new and late-arriving trips into the daily table, and label each day inserted, updated or unchanged.

    If the table does not exist, it is first built from the trips staged before ``first_run_at``.
    """
    raw = read_input(spark, data_dir, "raw_trips")
    daily = Warehouse(spark, warehouse_dir).table(DAILY_TABLE)
    if not daily.exists():
        merge_new_trips(daily, raw.filter(staged_before(first_run_at)), year)
    before = daily.read().select("trip_date", col("trips").alias("trips_before"))
    merge_new_trips(daily, raw, year)
    added = col("trips") - coalesce_zero("trips_before")
    action = (
        when(col("trips_before").isNull(), "inserted")
        .when(added > 0, "updated")
        .otherwise("unchanged")
    )
    comparison = daily.read().join(before, "trip_date", "left")
    return comparison.select(
        "trip_date",
        "trips",
        "revenue",
        added.alias("added_trips"),
        action.alias("action"),
    )


def backfill_fact_month(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    month: date = date(YEAR, 5, 1),
    first_run_at: datetime = MID_YEAR,
) -> DataFrame:
    """Backfill one month's partition to include late-arriving trips, and compare all months before and after.

    If the table does not exist, it is first built from the trips staged before ``first_run_at``.
    """
    raw = read_input(spark, data_dir, "raw_trips")
    pickup_month = month_start("date_key")
    table = Warehouse(spark, warehouse_dir).table(
        "marts.trips_by_month", partition_by=pickup_month
    )
    if not table.exists():
        table.replace(
            to_fact_rows(
                stage_trips(raw.filter(staged_before(first_run_at)), month.year)
            )
        )
    before = table.read().withColumn("is_after", lit(False))
    rebuild_month(table, raw, month)
    is_after = col("is_after")
    return (
        before.unionByName(table.read().withColumn("is_after", lit(True)))
        .groupBy(pickup_month.alias("month"))
        .agg(
            count_if(~is_after).alias("trips_before"),
            count_if(is_after).alias("trips_after"),
            F.sum(when(is_after, col("total_amount"))).alias("revenue_after"),
        )
        .filter("trips_after > 0")
    )

"""The three small aggregate tables that dashboards import instead of the fact table.

Dimensions are inner joined: a trip with an unknown zone or payment code counts in the daily
table, but is excluded from the tables that join that dimension.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, make_date, monthname

from farehouse.functions.numbers import round_half_away, rounded_sum
from farehouse.functions.times import days_in_year
from farehouse.operators.data_tests import expect_rows
from farehouse.operators.joins import lookup_join
from farehouse.operators.ranking import top_rows
from farehouse.plans import YEAR
from farehouse.plans.model.dimensions import (
    PAYMENT_TYPES,
    generate_calendar,
    join_zones,
)
from farehouse.plans.model.fact import FACT_TABLE, find_fact_table, read_facts
from farehouse.plans.model.intake import (
    summarise_deliveries,
    read_processed_deliveries,
    record_processed_deliveries,
)
from farehouse.plans.reporting.totals import to_totals_rows, read_totals, update_totals
from farehouse.session import run_concurrently
from farehouse.sources.inputs import read_input
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse

SUMMARY_TABLE = "marts.bi_trip_summary"
DAILY_TABLE = "marts.bi_daily_trips"
ZONE_TABLE = "marts.bi_zone_revenue"
REPORT_TABLES = (SUMMARY_TABLE, DAILY_TABLE, ZONE_TABLE)


def month_name(month: str = "month") -> Column:
    """Convert a month number column to its abbreviated name (Jan to Dec)."""
    return monthname(make_date(lit(YEAR), month, lit(1))).alias("month_name")


def aggregate_trip_summary(
    totals: DataFrame, zones: DataFrame, payment_types: DataFrame
) -> DataFrame:
    """Aggregate trip counts and amounts by month, pickup borough, payment type and hour."""
    measures = {
        "trips": F.sum("trips"),
        "revenue": _sum_cents_as_dollars("total_cents"),
        "tips": _sum_cents_as_dollars("tip_cents"),
        "fares": _sum_cents_as_dollars("fare_cents"),
        "avg_distance": round_half_away(F.sum("centimiles") / F.sum("trips")) / 100,
    }
    # Numeric keys are cheaper to group by than strings, so add month and payment type names after aggregating.
    aggregated = (
        join_zones(totals, zones, "pickup_zone_id", borough="borough")
        .groupBy("year", "month", "borough", PAYMENT_TYPES.key, "pickup_hour")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    payment_type = col(PAYMENT_TYPES.label).alias("payment_type")
    enriched = lookup_join(aggregated, payment_types, [PAYMENT_TYPES.key])
    return enriched.select(
        "year", "month", month_name(), "borough", payment_type, "pickup_hour", *measures
    )


def aggregate_daily_trips(facts: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by pickup date."""
    by_date = facts.groupBy(col("date_key").alias("trip_date"))
    return by_date.agg(
        F.count("*").alias("trips"), rounded_sum("total_amount").alias("revenue")
    )


def aggregate_zone_revenue(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by pickup borough and zone name, combining zones that share both."""
    by_zone_id = totals.groupBy("pickup_zone_id").agg(
        *(F.sum(name).alias(name) for name in ("trips", "total_cents"))
    )
    return (
        join_zones(
            by_zone_id,
            zones,
            "pickup_zone_id",
            borough="borough",
            zone_name="zone_name",
        )
        .groupBy("borough", "zone_name")
        .agg(
            F.sum("trips").alias("trips"),
            _sum_cents_as_dollars("total_cents").alias("revenue"),
        )
    )


def publish_daily_trips(
    table: Table, facts: DataFrame, deliveries: DataFrame, year: int = YEAR
) -> DataFrame:
    """Overwrite the daily table with one file sorted by date, provided it has no more rows than the year has days.

    The source ``deliveries`` of the facts are recorded so that a later refresh can identify new trips.
    """
    return table.replace(
        aggregate_daily_trips(facts).repartition(1).sortWithinPartitions("trip_date"),
        marks=record_processed_deliveries(table, deliveries),
        check=lambda df: expect_rows(df, DAILY_TABLE, at_most=days_in_year(year)),
    )


def publish_from_totals(
    star_schema: Mapping[str, DataFrame], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Refresh the totals from the fact table, then overwrite the zone and summary tables from them."""
    metadata = {"fact_version": warehouse.table(FACT_TABLE).version().number}
    zones = star_schema["dim_zone"]
    totals = update_totals(warehouse)
    summary = aggregate_trip_summary(totals, zones, star_schema[PAYMENT_TYPES.table])
    published = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(ZONE_TABLE).replace(
            aggregate_zone_revenue(totals, zones), marks=metadata
        ),
        lambda: warehouse.table(SUMMARY_TABLE).replace(summary, marks=metadata),
    )
    return dict(zip(("bi_zone_revenue", "bi_trip_summary"), published, strict=True))


def are_reports_stale(warehouse: Warehouse) -> bool:
    """Return True unless both the zone and summary tables are recorded as built from the latest fact table version."""
    expected_metadata = {"fact_version": warehouse.table(FACT_TABLE).version().number}
    return any(
        warehouse.table(name).version().marks != expected_metadata
        for name in (ZONE_TABLE, SUMMARY_TABLE)
    )


def publish_reports(
    star_schema: Mapping[str, DataFrame], warehouse: Warehouse, year: int = YEAR
) -> dict[str, DataFrame]:
    """Overwrite the three reporting tables from the warehouse's star schema, and return them keyed by name."""
    deliveries = read_processed_deliveries(warehouse.table(FACT_TABLE))
    daily, other_reports = run_concurrently(
        warehouse.spark,
        lambda: publish_daily_trips(
            warehouse.table(DAILY_TABLE), star_schema["fct_trips"], deliveries, year
        ),
        lambda: publish_from_totals(star_schema, warehouse),
    )
    return {"bi_daily_trips": daily, **other_reports}


def bi_trip_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Publish the main reporting table: trip counts and amounts by month, borough, payment type and hour.

    Dashboards read these few thousand rows instead of the full fact table. Amounts are rounded to the cent, and
    ``avg_distance`` to a hundredth of a mile.
    """
    facts = read_facts(spark, data_dir, year)
    zones = read_input(spark, data_dir, "zone_lookup")
    summary = aggregate_trip_summary(
        to_totals_rows(facts, generate_calendar(spark, year)),
        zones,
        PAYMENT_TYPES.rows(spark),
    )
    return Warehouse(spark, warehouse_dir).table(SUMMARY_TABLE).replace(summary)


def bi_daily_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Publish the reporting table of trips and revenue per day.

    Every clean trip is counted on its pickup date. Days without trips have no row.
    """
    fact_table = find_fact_table(spark, data_dir, year)
    daily_table = Warehouse(spark, warehouse_dir).table(DAILY_TABLE)
    deliveries = (
        read_processed_deliveries(fact_table)
        if fact_table
        else summarise_deliveries(read_input(spark, data_dir, "raw_trips"))
    )
    return publish_daily_trips(
        daily_table, read_facts(spark, data_dir, year), deliveries, year
    )


def bi_zone_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Publish the reporting table of trips and revenue per pickup zone.

    Rows are keyed by borough and zone name, so zone ids that share both are combined into one row.
    """
    by_zone = aggregate_zone_revenue(
        read_totals(spark, data_dir, year), read_input(spark, data_dir, "zone_lookup")
    )
    return Warehouse(spark, warehouse_dir).table(ZONE_TABLE).replace(by_zone)


def top_pickup_zones(
    spark: SparkSession, data_dir: str, *, count: int = 10, year: int = YEAR
) -> DataFrame:
    """Return the top pickup zones by trip count, with their revenue.

    Zones are grouped as in the zone revenue table. Ties are broken by borough and zone name.
    """
    by_zone = aggregate_zone_revenue(
        read_totals(spark, data_dir, year), read_input(spark, data_dir, "zone_lookup")
    )
    return top_rows(
        by_zone,
        [desc("trips"), asc_nulls_last("borough"), asc_nulls_last("zone_name")],
        count,
    )


def _sum_cents_as_dollars(cents_column: str) -> Column:
    return round_half_away(F.sum(cents_column)) / 100

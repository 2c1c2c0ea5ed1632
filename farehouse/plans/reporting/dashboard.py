"""Metrics for each dashboard visual.

Except for the drill-down, they cover the same trips as the summary table: those with a known pickup zone
and payment type. Once the warehouse is built, they read the pre-aggregated totals without scanning trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, grouping, when

from farehouse.functions.numbers import safe_divide
from farehouse.operators.joins import lookup_join
from farehouse.operators.totals import rollup_hierarchy
from farehouse.plans import YEAR
from farehouse.plans.model.dimensions import PAYMENT_TYPES, join_zones
from farehouse.plans.reporting.tables import month_name
from farehouse.plans.reporting.totals import read_totals
from farehouse.sources.inputs import read_input

# Dashboard measures, as SQL aggregates over the totals. The tip rate is a ratio of sums.
MEASURES = {
    "trips": "coalesce(sum(trips), 0)",
    "revenue": "sum(total_cents) / 100",
    "fares": "sum(fare_cents) / 100",
    "tips": "sum(tip_cents) / 100",
    "avg_fare": "try_divide(sum(fare_cents), 100 * sum(trips))",
    "avg_distance": "try_divide(sum(centimiles), 100 * sum(trips))",
    "tip_rate_pct": "try_divide(100 * sum(tip_cents), sum(fare_cents))",
}

# Maps each slicer's flag to the column it filters.
SLICERS = {
    "by_borough": "borough",
    "by_month": "month",
    "by_payment": PAYMENT_TYPES.key,
}


def measure_aggregates(*names: str) -> list[Column]:
    """Return the aggregate expressions for the named measures."""
    return [expr(f"{MEASURES[name]} AS {name}") for name in names]


def dashboard_trips(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Filter the totals to known payment types and pickup zones, and add the pickup ``borough``."""
    with_known_payment = totals.filter(
        col(PAYMENT_TYPES.key).isin(*PAYMENT_TYPES.codes)
    )
    return join_zones(with_known_payment, zones, "pickup_zone_id", borough="borough")


def dashboard_kpis(
    spark: SparkSession, data_dir: str, *, where: str = "true", year: int = YEAR
) -> DataFrame:
    """Compute the KPIs for the dashboard cards.

    Throughout this module, ``where`` is a SQL predicate for the slicers, e.g. ``borough = 'Corvenna' AND month IN (5, 6)``.
    It may also reference ``payment_type_id``, ``pickup_zone_id`` and ``pickup_hour``.
    """
    return _read_filtered_totals(spark, data_dir, where, year).agg(
        *measure_aggregates(*MEASURES)
    )


def dashboard_monthly_trend(
    spark: SparkSession, data_dir: str, *, where: str = "true", year: int = YEAR
) -> DataFrame:
    """Aggregate trips and revenue by month, with the ratio of revenue to that of the previous calendar month."""
    monthly = (
        _read_filtered_totals(spark, data_dir, where, year)
        .groupBy("month")
        .agg(month_name(), *measure_aggregates("trips", "revenue"))
    )
    previous_month_window = Window.orderBy("month").rangeBetween(-1, -1)
    return monthly.withColumn(
        "revenue_vs_previous",
        safe_divide("revenue", F.sum("revenue").over(previous_month_window)),
    )


def dashboard_tip_rate(
    spark: SparkSession, data_dir: str, *, where: str = "true", year: int = YEAR
) -> DataFrame:
    """Compute the tip rate for each payment type.

    The rate is total tips divided by total fares, so a large tip on a tiny fare does not distort it.
    """
    measures = "trips", "tips", "fares", "tip_rate_pct"
    by_payment_type = (
        _read_filtered_totals(spark, data_dir, where, year)
        .groupBy(PAYMENT_TYPES.key)
        .agg(*measure_aggregates(*measures))
    )
    enriched = lookup_join(
        by_payment_type, PAYMENT_TYPES.rows(spark), [PAYMENT_TYPES.key]
    )
    return enriched.select(col(PAYMENT_TYPES.label).alias("payment_type"), *measures)


def dashboard_trips_by_hour(
    spark: SparkSession, data_dir: str, *, where: str = "true", year: int = YEAR
) -> DataFrame:
    """Aggregate trips and revenue by pickup hour, with each hour's share of trips."""
    hourly = (
        _read_filtered_totals(spark, data_dir, where, year)
        .groupBy("pickup_hour")
        .agg(*measure_aggregates("trips", "revenue"))
    )
    return hourly.withColumn(
        "share_of_trips", col("trips") / F.sum("trips").over(Window.partitionBy())
    )


def dashboard_slicer_totals(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Precompute totals for every combination of the borough, month and payment slicers.

    The data is aggregated at the finest grain first, so the cube's eight grouping sets expand groups, not trips.
    """
    measures = ("trips", "revenue", "fares", "tips")
    dimensions = list(SLICERS.values())
    pre_aggregated = (
        _read_filtered_totals(spark, data_dir, "true", year)
        .groupBy(dimensions)
        .agg(*measure_aggregates(*measures))
    )
    flags = [(grouping(column) == 0).alias(flag) for flag, column in SLICERS.items()]
    cubed = pre_aggregated.cube(dimensions).agg(
        *flags, *[F.sum(name).alias(name) for name in measures]
    )
    return cubed.select(*SLICERS, *dimensions, *measures)


def dashboard_revenue_drilldown(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Roll up revenue to zone, borough and city level, regardless of payment type.

    ``level`` distinguishes a subtotal from a zone or borough with a null name. ``share_of_parent`` is a row's
    fraction of its parent's revenue.
    """
    by_zone_id = (
        read_totals(spark, data_dir, year)
        .groupBy("pickup_zone_id")
        .agg(*measure_aggregates("trips", "revenue"))
    )
    zones = read_input(spark, data_dir, "zone_lookup")
    enriched = join_zones(
        by_zone_id, zones, "pickup_zone_id", borough="borough", zone_name="zone_name"
    )
    rollup = rollup_hierarchy(
        enriched,
        {"borough": "borough", "zone": "zone_name"},
        "trips",
        F.sum("revenue").alias("revenue"),
    )
    level = col("level")
    parent_window = Window.partitionBy(level, when(level == "zone", col("borough")))
    share = safe_divide("revenue", F.sum("revenue").over(parent_window))
    return rollup.withColumn("share_of_parent", when(level != "total", share))


def _read_filtered_totals(
    spark: SparkSession, data_dir: str, where: str, year: int
) -> DataFrame:
    return dashboard_trips(
        read_totals(spark, data_dir, year), read_input(spark, data_dir, "zone_lookup")
    ).filter(where)

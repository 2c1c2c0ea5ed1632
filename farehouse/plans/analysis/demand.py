"""Trip demand by location and time.

Each job first aggregates trips by location and time. Gap filling and window functions run on those
aggregates, whose size depends on the number of zones and time periods rather than on trip volume.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    sequence,
    stack,
    to_date,
    weekday,
)

from farehouse.functions.numbers import coalesce_zero
from farehouse.functions.times import (
    HOUR,
    day_name,
    days_in_year,
    explode_year_dates,
    epoch_hour,
    from_epoch,
    is_weekend,
)
from farehouse.operators.intervals import sum_active_intervals
from farehouse.operators.joins import union_all
from farehouse.plans import YEAR
from farehouse.plans.model.dimensions import join_zones
from farehouse.plans.model.staging import read_clean_trips
from farehouse.sources.inputs import read_input


def aggregate_zone_days(
    staged_trips: DataFrame, zones: DataFrame, year: int = YEAR
) -> DataFrame:
    """Aggregate ``trips`` and ``revenue`` per known ``zone_id`` and ``trip_date`` of the year, filling gaps with 0."""
    spine = zones.select("zone_id", explode_year_dates(year).alias("trip_date"))
    daily_totals = staged_trips.groupBy(
        col("pulocationid").alias("zone_id"), col("pickup_date").alias("trip_date")
    ).agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    return spine.join(daily_totals, spine.columns, "left").fillna(0)


def zone_daily_trend(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Build a daily series per zone with a seven-day moving average, a seven-day lag and year-to-date revenue.

    Days without trips are zero-filled so that averages and lags count calendar days. In the first
    week the average covers a partial window and the lag is null.
    """
    daily_totals = aggregate_zone_days(
        read_clean_trips(spark, data_dir, year),
        read_input(spark, data_dir, "zone_lookup"),
        year,
    )
    zone_window = Window.partitionBy("zone_id").orderBy("trip_date")
    trends = {
        "trips_7d_avg": avg("trips").over(zone_window.rowsBetween(-6, 0)),
        "trips_week_before": lag("trips", 7).over(zone_window),
        "revenue_ytd": F.sum("revenue").over(zone_window),
    }
    return daily_totals.withColumns(trends).drop("revenue")


def weekday_hour_demand(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Compute average pickups per borough for each hour of the week.

    Every borough has all 168 hours, for use in shift planning. ``trips_per_day`` accounts for weekdays
    that occur 53 times in the year.
    """
    zones = read_input(spark, data_dir, "zone_lookup")
    trips = join_zones(
        read_clean_trips(spark, data_dir, year),
        zones,
        "pulocationid",
        borough="borough",
    )
    hourly_counts = trips.groupBy(
        "borough", weekday("pickup_date").alias("weekday"), "pickup_hour"
    ).count()
    spine = (
        zones.select("borough")
        .distinct()
        .withColumn("day", explode_year_dates(year))
        .groupBy("borough", weekday("day").alias("weekday"))
        .agg(count("*").alias("days"), F.min("day").alias("day"))
        .withColumn("pickup_hour", explode(sequence(lit(0), lit(23))))
    )
    return (
        union_all([spine, hourly_counts])
        .groupBy("borough", "weekday", "pickup_hour")
        .agg(
            F.min("day").alias("day"),
            F.sum("days").alias("days"),
            coalesce_zero(F.sum("count")).alias("trips"),
        )
        .select(
            "borough",
            day_name("day").alias("day_name"),
            "pickup_hour",
            is_weekend("day").alias("is_weekend"),
            "trips",
            expr("trips / days AS trips_per_day"),
        )
    )


def trips_in_progress(
    spark: SparkSession, data_dir: str, *, step_minutes: int = 15, year: int = YEAR
) -> DataFrame:
    """Count active trips and passengers at evenly spaced timestamps across the year, for fleet sizing.

    A trip is active from pickup (inclusive) to dropoff (exclusive), so a short trip can fall between two
    timestamps. Null passenger counts contribute zero.
    """
    intervals = read_clean_trips(spark, data_dir, year).withColumnsRenamed(
        {"pickup_at": "start", "dropoff_at": "end"}
    )
    step = timedelta(minutes=step_minutes)
    metrics = {"trips": lit(1), "passengers": col("passenger_count")}
    return sum_active_intervals(
        intervals,
        datetime(year, 1, 1),
        step,
        timedelta(days=days_in_year(year)) // step,
        metrics,
    )


def zone_hourly_net_flow(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Compute net vehicle inflow (dropoffs minus pickups) per zone and hour, with a daily running total.

    Pickups and dropoffs are counted independently, so a null zone on one does not exclude the other.
    Hours without activity are omitted.
    """
    trip_events = stack(
        lit(2),
        *(col("pulocationid"), epoch_hour("pickup_at"), lit(True)),
        *(col("dolocationid"), epoch_hour("dropoff_at"), lit(False)),
    )
    is_pickup = col("is_pickup")
    daily_window = Window.partitionBy("zone_id", to_date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        read_clean_trips(spark, data_dir, year)
        .select(trip_events.alias("zone_id", "hour", "is_pickup"))
        .filter(col("zone_id").isNotNull())
        .groupBy("zone_id", "hour")
        .agg(
            count_if(is_pickup).alias("pickups"), count_if(~is_pickup).alias("dropoffs")
        )
        .select(
            "zone_id",
            from_epoch("hour", HOUR).alias("hour_start"),
            "pickups",
            "dropoffs",
        )
        .withColumn("net_inflow", expr("dropoffs - pickups"))
        .withColumn("net_inflow_today", F.sum("net_inflow").over(daily_window))
    )

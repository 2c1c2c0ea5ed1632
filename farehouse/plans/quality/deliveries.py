"""Timeliness and completeness checks for trip deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    get,
    greatest,
    inline,
    lit,
    month,
    reduce,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    when,
)

from farehouse.functions.numbers import coalesce_zero, rounded_sum
from farehouse.functions.times import explode_date_range, month_start
from farehouse.plans import YEAR
from farehouse.plans.model.dimensions import VENDORS
from farehouse.plans.model.fact import read_facts
from farehouse.plans.model.staging import is_valid
from farehouse.sources.inputs import read_input
from farehouse.sources.schemas import PICKUP_COLUMN

# In standard deviations, about sqrt(n) for a Poisson count. Larger deviations are unlikely to be random noise.
NOISE_THRESHOLD = 4

DAILY_STATUS_SCHEMA = (
    "array<struct<trip_date: date, trips: bigint, usual_trips: double, status: string>>"
)


def delivery_lag(spark: SparkSession, data_dir: str, *, year: int = YEAR) -> DataFrame:
    """Report the distribution of arrival lag, in months, for each pickup month.

    ``share_arrived`` is the cumulative share of the month's trips received at each lag. It shows how long
    a month keeps receiving late data, and therefore the lookback window that a backfill needs.
    """
    months_later = (_month_number("staged_at") - _month_number(PICKUP_COLUMN)).alias(
        "months_later"
    )
    month_window = Window.partitionBy("month")
    share_arrived = F.sum("trips").over(month_window.orderBy("months_later")) / F.sum(
        "trips"
    ).over(month_window)
    return (
        read_input(spark, data_dir, "raw_trips")
        .filter(is_valid(year))
        .groupBy(month_start(PICKUP_COLUMN).alias("month"), months_later)
        .agg(count("*").alias("trips"), rounded_sum("total_amount").alias("revenue"))
        .withColumn("share_arrived", share_arrived)
    )


def daily_volume_check(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: int = 4,
    tolerance: float = 0.25,
    year: int = YEAR,
) -> DataFrame:
    """Compare each vendor's daily trip count with a rolling baseline to detect failed or duplicated feeds.

    ``status`` is LOW or HIGH if the deviation exceeds both the relative ``tolerance`` and the noise threshold.
    The baseline, ``usual_trips``, is the median of the last ``weeks`` non-LOW days on the same weekday,
    so a failed feed stays LOW until it recovers. Every vendor code in the trips is checked, including null.
    """
    counts = (
        read_facts(spark, data_dir, year)
        .groupBy(VENDORS.key, col("date_key").alias("trip_date"))
        .count()
    )
    # Each vendor's map is bounded: at most one entry per day of the year.
    vendors = counts.groupBy(VENDORS.key).agg(
        expr("map_from_entries(collect_list((trip_date, count))) AS by_day")
    )
    first_day = explode_date_range(date(year, 1, 1), date(year, 1, 7)).alias(
        "first_day"
    )
    same_weekday_dates = sequence(
        "first_day", lit(date(year, 12, 31)), expr("INTERVAL 7 DAYS")
    )

    def prepend_day_status(history: Column, day: Column) -> Column:
        trips = coalesce_zero(col("by_day")[day])
        non_low_days = F.filter(history, lambda entry: entry["status"] != "LOW")
        baseline = _median(F.slice(non_low_days["trips"], 1, weeks))
        margin = greatest(baseline * tolerance, sqrt(baseline + 1) * NOISE_THRESHOLD)
        status = (
            when(trips < baseline - margin, "LOW")
            .when(trips > baseline + margin, "HIGH")
            .otherwise("OK")
        )
        return concat(
            array(struct(day, trips, baseline, status)).cast(DAILY_STATUS_SCHEMA),
            history,
        )

    daily_statuses = reduce(
        same_weekday_dates, array().cast(DAILY_STATUS_SCHEMA), prepend_day_status
    )
    return vendors.select("*", first_day).select(VENDORS.key, inline(daily_statuses))


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def _month_number(timestamp_col: str) -> Column:
    return F.year(timestamp_col) * 12 + month(timestamp_col)

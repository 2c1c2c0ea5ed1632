"""Forecasting of daily time series in parallel."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_diff,
    lit,
    regr_slope,
    try_divide,
    unix_date,
    when,
)

from farehouse.functions.numbers import coalesce_zero
from farehouse.functions.times import explode_date_range

# Predictions below this are rounding noise or negative, and are set to zero.
MIN_PREDICTION = 1e-6


def weekly_forecast(
    df: DataFrame,
    keys: Sequence[str],
    day_col: str,
    value_col: str,
    start: date,
    days: int,
) -> DataFrame:
    """Forecast the ``predicted`` value of each series for ``days`` days from ``start``.

    A series has one row per day. The prediction is its least-squares linear trend plus the mean
    residual for the same weekday.
    """
    epoch_day = unix_date(day_col)
    weekday = F.weekday(day_col)
    slope = coalesce_zero(
        regr_slope(value_col, epoch_day).over(Window.partitionBy(*keys))
    )
    weekday_stats = (
        df.withColumn("_slope", slope)
        .groupBy(*keys, weekday.alias("_weekday"))
        .agg(
            avg(value_col).alias("_level"),
            avg(epoch_day).alias("_middle"),
            F.min("_slope").alias("_slope"),
        )
    )
    predicted = col("_level") + col("_slope") * (epoch_day - col("_middle"))
    return (
        weekday_stats.withColumn(
            day_col, explode_date_range(start, start + timedelta(days=days - 1))
        )
        .filter(weekday == col("_weekday"))
        .select(
            *keys,
            day_col,
            when(predicted >= MIN_PREDICTION, predicted)
            .otherwise(0.0)
            .alias("predicted"),
        )
    )


def level_forecast(
    df: DataFrame, day_col: str, value_col: str, start: date, days: int, decay_days: int
) -> DataFrame:
    """Forecast the ``predicted`` value of a single series for ``days`` days from ``start``, using all prior days.

    The prediction is the weekly seasonality scaled to the current level. The seasonality weights all days
    equally. For the level, a day that is ``decay_days`` old has half weight, and older ones decay quickly.
    """
    weekday = F.weekday(day_col)
    weight = 1 / (1 + (date_diff(lit(start), day_col) / decay_days) ** 6)
    history = df.filter(col(day_col) < start).groupBy(weekday.alias("_weekday"))
    weighted_sums = F.sum(weight).alias("_days"), F.sum(weight * col(value_col)).alias(
        "_seen"
    )
    weekday_stats = history.agg(avg(value_col).alias("_usual"), *weighted_sums)
    window = Window.partitionBy()
    level = try_divide(
        F.sum("_seen").over(window), F.sum(col("_days") * col("_usual")).over(window)
    )
    return (
        weekday_stats.withColumn("predicted", coalesce_zero(level * col("_usual")))
        .withColumn(
            day_col, explode_date_range(start, start + timedelta(days=days - 1))
        )
        .filter(weekday == col("_weekday"))
        .select(day_col, "predicted")
    )

"""Daily trip forecasts using weekly seasonality with a moving level or a linear trend."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farehouse.functions.numbers import coalesce_zero
from farehouse.functions.times import explode_year_dates
from farehouse.operators.forecasting import level_forecast, weekly_forecast
from farehouse.plans import YEAR
from farehouse.plans.analysis.demand import aggregate_zone_days
from farehouse.plans.model.staging import read_clean_trips
from farehouse.session import checkpoint_result
from farehouse.sources.inputs import read_input


def daily_trips_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    memory_days: int = 56,
    year: int = YEAR,
) -> DataFrame:
    """Forecast citywide daily trips beyond year end, and backtest on the last ``days`` days of the year.

    Both are fitted to every day of the year before their start date. Demand has seasonal level shifts rather than a
    linear trend, so weekly seasonality is scaled to a level weighted towards the last ``memory_days`` days.
    """
    daily_counts = (
        read_clean_trips(spark, data_dir, year)
        .groupBy(col("pickup_date").alias("trip_date"))
        .count()
    )
    date_spine = spark.range(1).select(explode_year_dates(year).alias("trip_date"))
    series = checkpoint_result(
        date_spine.join(daily_counts, "trip_date", "left").select(
            "trip_date", coalesce_zero("count").alias("trips")
        )
    )

    def predict(kind: str, start: date) -> DataFrame:
        return level_forecast(
            series, "trip_date", "trips", start, days, memory_days
        ).withColumn("kind", lit(kind))

    forecast_start = date(year + 1, 1, 1)
    predictions = predict(
        "backtest", forecast_start - timedelta(days=days)
    ).unionByName(predict("forecast", forecast_start))
    with_actuals = predictions.join(series, "trip_date", "left")
    return with_actuals.selectExpr(
        "trip_date", "kind", "trips AS actual_trips", "predicted AS predicted_trips"
    )


def zone_daily_forecast(
    spark: SparkSession, data_dir: str, *, days: int = 30, year: int = YEAR
) -> DataFrame:
    """Forecast each zone's daily trips beyond year end, using its own trend and weekly seasonality.

    Both are fitted to the full year, with days without trips zero-filled. Predictions are non-negative.
    """
    series = aggregate_zone_days(
        read_clean_trips(spark, data_dir, year),
        read_input(spark, data_dir, "zone_lookup"),
        year,
    )
    forecast = weekly_forecast(
        series, ["zone_id"], "trip_date", "trips", date(year + 1, 1, 1), days
    )
    return forecast.toDF("zone_id", "forecast_date", "predicted_trips")

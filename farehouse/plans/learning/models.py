"""Trip-level models that predict duration and the probability of no tip.

Both train on all trips before a cutoff date and score the rest. Training trips are pre-aggregated
into cells with the same binned features, so the solver processes a few thousand weighted rows
regardless of the number of trips.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    percentile,
    rint,
    when,
    xxhash64,
)

from farehouse.functions.times import timestamp_ntz_literal, is_weekend
from farehouse.operators.regression import fit_additive
from farehouse.plans import YEAR
from farehouse.plans.model.dimensions import (
    CARD_PAYMENT_TYPE,
    RATE_CODES,
    VENDORS,
    join_zones,
)
from farehouse.plans.model.staging import read_clean_trips
from farehouse.sources.inputs import read_input

SCORED_FROM = datetime(YEAR, 11, 1)

# Spline knots in miles, which let the slope change as speed rises with distance. The outer knots isolate
# faulty meter readings in their own segments so that they do not skew the rest of the fit.
DISTANCE_KNOTS = (0.1, 0.3, 1, 3, 8, 30, 100)

# Fallback predictions for an empty training set.
DEFAULT_MINUTES_PER_MILE = 5.0
DEFAULT_PROBABILITY = 0.5


def predict_durations(
    staged: DataFrame, zones: DataFrame, scored_from: datetime
) -> DataFrame:
    """Return the test trips with ``predicted_minutes``, based on distance, boroughs, hour and weekend flag.

    The model is linear in log duration, so each feature has a multiplicative effect. It is fitted to the
    median of each cell, which is robust to outliers such as a meter left running for days.
    """
    categorical_cols = [
        "pickup_hour",
        "is_weekend",
        "pickup_borough",
        "dropoff_borough",
    ]
    train_df, test_df = _train_test_split(
        _with_features(staged, zones, categorical_cols), scored_from
    )
    cells = _median_durations(train_df, categorical_cols)
    log_minutes = fit_additive(
        cells,
        categorical_cols,
        _distance_spline_features(DISTANCE_KNOTS),
        "gaussian",
        penalty=1,
    )
    minutes = (
        col("trip_distance") * DEFAULT_MINUTES_PER_MILE
        if log_minutes is None
        else exp(log_minutes)
    )
    return test_df.select(
        *staged.columns,
        least(minutes, lit(sys.float_info.max)).alias("predicted_minutes"),
    )


def predict_no_tip(
    staged: DataFrame, zones: DataFrame, scored_from: datetime
) -> DataFrame:
    """Return the card-paid test trips with the ``no_tip`` label and its logistic regression ``probability``.

    Tips are only recorded for card payments. Neither the tip nor the total is used as a feature.
    """
    categorical_cols = ["pickup_hour", "pickup_borough", VENDORS.name, RATE_CODES.name]
    tip = col("tip_amount")
    card_trips = staged.filter(
        (col("payment_type") == CARD_PAYMENT_TYPE) & tip.isNotNull()
    ).withColumn("no_tip", tip <= 0)
    train_df, test_df = _train_test_split(
        _with_features(card_trips, zones, categorical_cols), scored_from
    )
    label = avg(col("no_tip").cast("double")).alias("label")
    cells = train_df.groupBy("cell", *categorical_cols)
    cells = cells.agg(
        count("*").alias("weight"), avg("log_miles").alias("log_miles"), label
    )
    log_odds = fit_additive(
        cells,
        categorical_cols,
        _distance_spline_features([DISTANCE_KNOTS[0], DISTANCE_KNOTS[-1]]),
        "binomial",
        penalty=10,
    )
    probability = (
        lit(DEFAULT_PROBABILITY) if log_odds is None else 1 / (1 + exp(-log_odds))
    )
    return test_df.select(*card_trips.columns, probability.alias("probability"))


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    scored_from: datetime = SCORED_FROM,
    year: int = YEAR,
) -> DataFrame:
    """Train the trip duration model, and return actual and predicted minutes for each test trip.

    The model only uses features known at pickup, so it could quote a duration to a passenger. It is trained on
    the trips before ``scored_from``, so the predictions are out of sample.
    """
    zones = read_input(spark, data_dir, "zone_lookup")
    scored = predict_durations(
        read_clean_trips(spark, data_dir, year), zones, scored_from
    )
    duration_exprs = "trip_duration_min AS actual_minutes", "predicted_minutes"
    return scored.selectExpr(
        "pickup_at", "pulocationid", "dolocationid", "trip_distance", *duration_exprs
    )


def untipped_trip_model(
    spark: SparkSession,
    data_dir: str,
    *,
    scored_from: datetime = SCORED_FROM,
    year: int = YEAR,
) -> DataFrame:
    """Train a classifier on card-paid trips, and return the probability of no tip for each test trip.

    It is trained on the trips before ``scored_from``. The result has both the actual label and the ``probability``.
    """
    zones = read_input(spark, data_dir, "zone_lookup")
    scored = predict_no_tip(read_clean_trips(spark, data_dir, year), zones, scored_from)
    return scored.select(
        "pickup_at",
        "pulocationid",
        "dolocationid",
        "fare_amount",
        "no_tip",
        "probability",
    )


def _with_features(
    staged: DataFrame, zones: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Add feature columns to the trips. Unknown zones and codes map to null to keep cardinality low.

    A ``cell`` is one combination of categorical values and a narrow distance bin.
    """
    trips = join_zones(staged, zones, "pulocationid", "left", pickup_borough="borough")
    trips = join_zones(trips, zones, "dolocationid", "left", dropoff_borough="borough")
    features = {
        "log_miles": log("trip_distance"),
        "is_weekend": is_weekend("pickup_date"),
    }
    for dimension in (VENDORS, RATE_CODES):
        features[dimension.name] = when(
            col(dimension.source).isin(*dimension.codes), col(dimension.source)
        )
    cell_keys = [
        *categorical_cols,
        *map(isnull, categorical_cols),
        floor(col("log_miles") * 4),
    ]
    return trips.withColumns(features).withColumn("cell", xxhash64(*cell_keys))


def _train_test_split(
    trips: DataFrame, scored_from: datetime
) -> tuple[DataFrame, DataFrame]:
    is_train = col("pickup_at") < timestamp_ntz_literal(scored_from)
    return trips.filter(is_train), trips.filter(~is_train)


def _distance_spline_features(knots: Sequence[float]) -> list[Column]:
    """Return the basis features for a linear spline in log distance with the given knots."""
    return [
        col("log_miles"),
        *[greatest("log_miles", lit(math.log(miles))) for miles in knots],
    ]


def _median_durations(
    train_df: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Return each cell's weight and median log duration, using 1% histogram bins to avoid buffering trips."""
    # Treat zero-duration trips as lasting half a second.
    duration_bin = (
        rint(coalesce(log("trip_duration_min"), lit(math.log(0.5 / 60))) * 100) / 100
    )
    histogram = train_df.groupBy(
        "cell", *categorical_cols, duration_bin.alias("log_minutes")
    )
    histogram = histogram.agg(
        count("*").alias("trips"), F.sum("log_miles").alias("log_miles")
    )
    return histogram.groupBy("cell", *categorical_cols).agg(
        F.sum("trips").alias("weight"),
        (F.sum("log_miles") / F.sum("trips")).alias("log_miles"),
        percentile("log_minutes", 0.5, col("trips")).alias("label"),
    )

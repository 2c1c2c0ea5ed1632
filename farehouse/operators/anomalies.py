"""Multivariate anomaly detection: score each row by its Mahalanobis distance from the inliers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, sqrt, when

# Added to every variance to keep the covariance matrix invertible when a feature is constant.
VARIANCE_FLOOR = 1e-6


def score_anomalies(
    df: DataFrame, features: Mapping[str, Column], threshold: float, refits: int = 1
) -> DataFrame:
    """Add an anomaly ``score``, in standard deviations, and ``main_cause``, the feature with the largest residual.

    Extreme outliers inflate the covariance used to score them, so the means and covariances are re-estimated
    ``refits`` times using only rows that score at most ``threshold``. Each fit is a single global
    aggregation, and scoring needs no shuffle. Features must not be null.
    """
    feature_names = list(features)
    features_df = df.withColumns(
        {f"_value_{name}": value for name, value in features.items()}
    )
    scored = _score(features_df, feature_names, ordinary=features_df)
    for _ in range(refits):
        scored = _score(
            features_df,
            feature_names,
            ordinary=scored.filter(col("score") <= threshold),
        )
    return scored.select(*df.columns, "score", "main_cause")


def _score(
    df: DataFrame, feature_names: Sequence[str], ordinary: DataFrame
) -> DataFrame:
    columns = [f"_value_{name}" for name in feature_names]
    means, precision = _fit_gaussian(ordinary, columns)
    deviations = [
        col(column) - mean for column, mean in zip(columns, means.tolist(), strict=True)
    ]

    # A feature's standardized residual is its distance, in standard deviations, from the value the others predict.
    scales = np.sqrt(precision.diagonal())
    weights = (precision / scales[:, None]).tolist()
    residuals = {
        f"_misfit_{name}": _dot(deviations, coefficients)
        for name, coefficients in zip(feature_names, weights, strict=True)
    }
    scaled_deviations = [
        deviation * scale
        for deviation, scale in zip(deviations, scales.tolist(), strict=True)
    ]
    squared_distance = greatest(_dot(scaled_deviations, map(col, residuals)), lit(0.0))

    magnitudes = [F.abs(residual) for residual in residuals]
    max_magnitude = greatest(lit(0.0), *magnitudes)
    main_cause = coalesce(
        *[
            when(magnitude == max_magnitude, name)
            for name, magnitude in zip(feature_names, magnitudes, strict=True)
        ]
    )
    return df.withColumns(residuals).withColumns(
        {"score": sqrt(squared_distance), "main_cause": main_cause}
    )


def _fit_gaussian(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column means and the precision (inverse covariance) matrix."""
    products = [
        f"{min(col_a, col_b)} * {max(col_a, col_b)}"
        for col_a in columns
        for col_b in columns
    ]
    moments = np.array(
        df.selectExpr(
            [f"zeroifnull(avg({term}))" for term in [*columns, *products]]
        ).first()
    )
    num_features = len(columns)
    means = moments[:num_features]
    covariances = moments[num_features:].reshape(num_features, num_features) - np.outer(
        means, means
    )
    return means, np.linalg.inv(covariances + VARIANCE_FLOOR * np.eye(num_features))


def _dot(values: Iterable[Column], coefficients: Iterable[Column | float]) -> Column:
    return sum(
        value * coefficient
        for value, coefficient in zip(values, coefficients, strict=True)
    )

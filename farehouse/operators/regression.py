"""Linear models that are fitted by MLlib and scored as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    lit,
    map_from_arrays,
    sort_array,
    transform,
    when,
)

from farehouse.functions.numbers import coalesce_zero
from farehouse.session import checkpoint_result

# The solver stops once no coefficient changes by more than this. Convergence is quadratic, so the
# remaining error is far smaller.
STEP_TOLERANCE = 0.01

# A cell with more than this share of all rows gets its own coefficient. This absorbs heavily duplicated
# rows, which would otherwise bias every other coefficient. There are at most 200 such cells.
MIN_CATEGORY_SHARE = 0.005


def fit_additive(
    cells: DataFrame,
    categorical_cols: Sequence[str],
    numeric_features: Sequence[Column],
    family: str,
    penalty: float,
) -> Column | None:
    """Fit a GLM on numeric and categorical features, and return its linear predictor as a column.

    ``cells`` is pre-aggregated, with a ``cell`` key, a ``label`` and a row count in ``weight``. Empty input returns None.
    The result predicts the label for the ``gaussian`` family, and its log-odds for ``binomial``.
    Categorical columns are one-hot encoded, so they must have low cardinality. Null or unseen categories
    contribute zero. The ridge ``penalty`` is divided by the total weight, so it weakens as the data grows.
    """
    cells = checkpoint_result(cells)
    (total_weight,) = cells.agg(F.sum("weight")).first()
    if not total_weight:
        return None
    frequent_cell = when(col("weight") > MIN_CATEGORY_SHARE * total_weight, col("cell"))
    distinct_values = cells.agg(
        *[
            sort_array(collect_set(column))
            for column in (*categorical_cols, frequent_cell)
        ]
    ).first()
    levels = {
        name: values
        for name, values in zip(
            (*categorical_cols, "cell"), distinct_values, strict=True
        )
        if values
    }
    features = concat(
        array(*numeric_features),
        *[_one_hot(name, values) for name, values in levels.items()],
    )
    training_df = cells.select(
        "label", "weight", array_to_vector(features).alias("features")
    )
    regression = GeneralizedLinearRegression(
        family=family,
        weightCol="weight",
        regParam=penalty / total_weight,
        tol=STEP_TOLERANCE,
    )
    model = regression.fit(checkpoint_result(training_df))

    coefficients = iter(model.coefficients.toArray().tolist())
    terms = [feature * next(coefficients) for feature in numeric_features]
    for name, values in levels.items():
        effects = map_from_arrays(
            lit(values), lit([next(coefficients) for _ in values])
        )
        terms.append(coalesce_zero(effects[col(name)]))
    return sum(terms, lit(model.intercept))


def _one_hot(column: str, values: list) -> Column:
    return transform(
        lit(values), lambda value: value.eqNullSafe(col(column)).cast("double")
    )

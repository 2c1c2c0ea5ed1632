"""Exact per-group statistics computed from histograms.

A histogram has one row per distinct value in a group, with its row count, and benefits from map-side
aggregation. For values in whole seconds or cents, even a skewed group with a third of all rows shrinks
to a few thousand, and only those need sorting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, greatest, lit, sqrt, when

from farehouse.functions.numbers import safe_divide
from farehouse.operators.joins import lookup_join


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's row count (``rows``), totals of ``sums``, and named quantiles of ``value_col``.

    Quantile q of n sorted values is linearly interpolated at position q * (n - 1).
    ``value_col`` must not contain nulls.
    """
    totals = [F.sum(name).alias(name) for name in sums]
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    histogram = (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("rows"), *totals)
        .withColumns(
            {
                "_through": F.sum("rows").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "_all": F.sum("rows").over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
    )

    def quantile(q: float) -> Column:
        position = (col("_all") - 1) * q
        lower = F.min(when(col("_through") > floor(position), col(value_col)))
        upper = F.min(when(col("_through") > ceil(position), col(value_col)))
        return lower + (upper - lower) * (F.max(position) % 1)

    return histogram.groupBy(*group_cols).agg(
        F.sum("rows").alias("rows"),
        *totals,
        *[quantile(q).alias(name) for name, q in quantiles.items()],
    )


def clip_outliers(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    num_stddevs: float,
    margin: float,
    passes: int,
) -> DataFrame:
    """Return the outlier rows of each group, found by iterative sigma clipping.

    Each pass flags the values that are more than ``num_stddevs`` sample standard deviations plus
    ``margin`` from the mean of those not yet flagged. ``flagged_pass`` starts at 1, and
    ``group_mean`` is the mean in that pass. ``group_cols`` and ``value_col`` must not contain nulls.

    All passes share one shuffle of the histogram. A pass flags a contiguous range of values on each
    side of the mean, so the rows are then joined against at most two ranges per group and pass.
    """
    value = col(value_col)
    flagged_pass = col("flagged_pass")
    window = Window.partitionBy(*group_cols)
    inlier_count = when(flagged_pass.isNull(), col("count"))
    moments = {
        "_rows": F.sum(inlier_count).over(window),
        "_sum": F.sum(inlier_count * value).over(window),
        "_squares": F.sum(inlier_count * value * value).over(window),
    }
    mean = safe_divide("_sum", "_rows")
    variance = safe_divide(
        greatest(col("_squares") - col("_sum") * mean, lit(0.0)), col("_rows") - 1
    )
    is_outlier = flagged_pass.isNull() & (
        F.abs(value - mean) > num_stddevs * sqrt(variance) + margin
    )
    mean_when_flagged = when(is_outlier, mean).otherwise(col("group_mean"))

    histogram = df.groupBy(*group_cols, value_col).count()
    histogram = histogram.selectExpr(
        "*", "int(NULL) AS flagged_pass", "double(NULL) AS group_mean"
    )
    for pass_number in range(1, passes + 1):
        histogram = histogram.withColumns(moments).withColumns(
            {
                "flagged_pass": when(is_outlier, pass_number).otherwise(flagged_pass),
                "group_mean": mean_when_flagged,
            }
        )
    ranges = (
        histogram.filter(flagged_pass.isNotNull())
        .groupBy(
            *group_cols,
            "flagged_pass",
            "group_mean",
            (value > col("group_mean")).alias("_above"),
        )
        .agg(F.min(value).alias("_lowest"), F.max(value).alias("_highest"))
    )
    outliers = lookup_join(df, ranges.drop("_above"), group_cols).filter(
        value.between(col("_lowest"), col("_highest"))
    )
    return outliers.select(*df.columns, "flagged_pass", "group_mean")

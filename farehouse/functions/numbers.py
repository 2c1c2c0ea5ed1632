"""Rounding and aggregation expressions that match decimal arithmetic.

Monetary amounts and miles are stored as doubles with two decimal places. Summing them directly introduces
floating-point error that depends on row order and can shift a rounded total by a cent. Scaled to hundredths
they are integers, which doubles sum exactly and several times faster than Spark's decimal type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, rint, signum, try_divide, when

from farehouse.functions import ColumnOrName, as_column


def round_half_away(value: Column) -> Column:
    """Round to the nearest integer, with ties away from zero, and return a double.

    Equivalent to ``F.round(value)``, but avoids its per-row conversion to a decimal string.
    """
    nearest = rint(value)
    return when(F.abs(value - nearest) == 0.5, value + signum(value) * 0.5).otherwise(
        nearest
    )


def round_half_away_sql(value: str) -> str:
    """Build the equivalent of :func:`round_half_away` for a SQL expression string."""
    return f"if(abs({value} - rint({value})) = 0.5D, {value} + signum({value}) / 2, rint({value}))"


def to_hundredths(amount: ColumnOrName) -> Column:
    """Return ``amount * 100`` without floating-point noise. Amounts with two decimal places give exact integers."""
    return rint(as_column(amount) * 1e6) / 1e4


def rounded_sum(amount: ColumnOrName) -> Column:
    """Aggregate to a sum rounded to two decimal places, independent of row order."""
    return round_half_away(F.sum(to_hundredths(amount))) / 100


def rounded_mean(amount: ColumnOrName) -> Column:
    """Aggregate to a mean rounded to two decimal places, independent of row order."""
    return round_half_away(avg(to_hundredths(amount))) / 100


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null where the denominator is zero."""
    return try_divide(numerator, denominator)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Return the rounded ratio of two integers. Scaling before dividing keeps rounding ties exact."""
    scale = 10.0**decimals
    return (
        round_half_away(safe_divide(as_column(numerator) * scale, denominator)) / scale
    )


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return one integer as a percentage of another, to two decimal places, or null if ``total`` is zero."""
    return rounded_ratio(as_column(part) * 100.0, total, 2)


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))

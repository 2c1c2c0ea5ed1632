"""Determinism checks for SQL predicates."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# String literals that Spark resolves relative to the current time.
RELATIVE_TIME_PATTERN = re.compile(
    r"""['"]\s*(now|today|tomorrow|yesterday)\b""", re.IGNORECASE
)


def require_deterministic(df: DataFrame, condition: str) -> None:
    """Raise unless the condition resolves against ``df`` and depends only on its column values."""
    resolved = df.filter(condition)._jdf.queryExecution().analyzed().condition()
    patterns = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    uses_clock_or_subquery = any(
        map(
            resolved.containsPattern,
            (patterns.CURRENT_LIKE(), patterns.PLAN_EXPRESSION()),
        )
    )
    if (
        uses_clock_or_subquery
        or not resolved.deterministic()
        or RELATIVE_TIME_PATTERN.search(condition)
    ):
        raise ValueError(
            f"{condition!r} depends on the clock, on chance or on another table; state fixed values"
        )

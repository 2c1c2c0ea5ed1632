"""Cost and workload reports for compute warehouses."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from farehouse.functions.times import timestamp_ntz_literal
from farehouse.plans import YEAR

# Default reference time for the recent usage reports. Passing it as a parameter makes them reproducible.
YEAR_END = datetime(YEAR + 1, 1, 1)


def started_within(days: int, now: datetime) -> Column:
    """Return a predicate for rows whose ``start_time`` is at or after ``now`` minus ``days`` days."""
    return col("start_time") >= timestamp_ntz_literal(now - timedelta(days=days))

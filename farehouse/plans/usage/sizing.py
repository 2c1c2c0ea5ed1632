"""Uptime and concurrency reports for tuning compute warehouse size and auto-suspend settings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lead, least, lit

from farehouse.functions.times import MICROSECOND, time_bucket_index
from farehouse.operators.intervals import merge_into_periods, peak_overlap
from farehouse.plans.usage.statements import WAREHOUSE_KEY, get_statement_intervals
from farehouse.sources.inputs import read_input


def warehouse_busy_periods(
    spark: SparkSession, data_dir: str, *, suspend_after_seconds: int = 60
) -> DataFrame:
    """Merge statement intervals into periods in which a warehouse was never idle long enough to suspend.

    A period ends with its last statement and excludes the idle timeout. ``elapsed_ms`` is the sum of the statement
    durations, so it can exceed the period's length when statements run concurrently.
    """
    statements = get_statement_intervals(read_input(spark, data_dir, "query_history"))
    sums = {"statements": lit(1), "elapsed_ms": col("elapsed_ms")}
    return merge_into_periods(
        statements, WAREHOUSE_KEY, timedelta(seconds=suspend_after_seconds), sums
    )


def auto_suspend_tradeoff(
    spark: SparkSession,
    data_dir: str,
    *,
    suspend_after_seconds: Sequence[int] = (30, 60, 120, 300, 600),
) -> DataFrame:
    """Compute each warehouse's uptime in hours and resume count under each candidate idle timeout.

    A longer timeout can only merge periods that a shorter one keeps separate. Statements are therefore merged
    once, using the shortest timeout, and every timeout is evaluated against the remaining idle gaps.
    """
    statements = get_statement_intervals(read_input(spark, data_dir, "query_history"))
    periods = merge_into_periods(
        statements,
        WAREHOUSE_KEY,
        timedelta(seconds=min(suspend_after_seconds)),
        sums={},
    )
    start = time_bucket_index("period_start", MICROSECOND)
    end = time_bucket_index("period_end", MICROSECOND)
    next_start = lead(start).over(
        Window.partitionBy(*WAREHOUSE_KEY).orderBy("period_start")
    )
    duration = col("length")
    idle_gap = col("pause")
    timeout = col("suspend_after_seconds")
    return (
        periods.withColumns(
            {"length": (end - start) / 1e6, "pause": (next_start - end) / 1e6}
        )
        .withColumn(
            "suspend_after_seconds", explode(lit(sorted(set(suspend_after_seconds))))
        )
        .groupBy(*WAREHOUSE_KEY, timeout)
        .agg(
            count_if(idle_gap.isNull() | (idle_gap > timeout)).alias("resumes"),
            (F.sum(duration + least(idle_gap, timeout)) / 3600).alias("awake_hours"),
        )
    )


def warehouse_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each warehouse's peak number of concurrent statements, and when it was first reached.

    A high peak indicates that a larger warehouse is needed. A statement that starts exactly when another ends does
    not overlap it.
    """
    statements = get_statement_intervals(
        read_input(spark, data_dir, "query_history")
    ).filter("elapsed_ms > 0")
    return peak_overlap(statements, WAREHOUSE_KEY).withColumnRenamed(
        "peak", "peak_statements"
    )

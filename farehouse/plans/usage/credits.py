"""Credit usage reports, monthly quota alerts and cost attribution by role.

Credits are summed as decimals so that rounded totals and alerts do not depend on row order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    min_by,
    trunc,
)

from farehouse.functions.numbers import coalesce_zero
from farehouse.functions.times import HOUR, time_bucket_index
from farehouse.operators.intervals import duration_per_slot
from farehouse.plans.usage import YEAR_END, started_within
from farehouse.plans.usage.statements import WAREHOUSE_KEY, get_statement_intervals
from farehouse.sources.inputs import read_input

# Credit quota per account and calendar month, and the action triggered at each percentage threshold.
MONTHLY_QUOTA = 100
QUOTA_ACTIONS = {50: "NOTIFY", 80: "NOTIFY", 100: "SUSPEND", 105: "SUSPEND_IMMEDIATE"}


def sum_credits() -> Column:
    """Return the exact sum of ``credits_used``, which is metered to nine decimal places."""
    return F.sum(col("credits_used").cast("decimal(28,9)"))


def reaches_quota_percent(spend: Column, percent: Column | int, quota: int) -> Column:
    """Return whether ``spend`` is at least the given percentage of ``quota``."""
    return spend.cast("double") >= percent * quota / 100


def warehouse_credits_7d(
    spark: SparkSession, data_dir: str, *, now: datetime = YEAR_END, days: int = 7
) -> DataFrame:
    """Report recent credit usage by compute warehouse, highest first.

    Usage is summed across all accounts, starting ``days`` before ``now``. Negative credits (corrections) are included.
    """
    recent = read_input(spark, data_dir, "warehouse_metering").filter(
        started_within(days, now)
    )
    return _rank_by_credits(
        recent, "warehouse_name", _rounded_credits(2), "credits_used"
    )


def service_credits_14d(
    spark: SparkSession, data_dir: str, *, now: datetime = YEAR_END, days: int = 14
) -> DataFrame:
    """Report recent credit usage by service type, highest first."""
    recent = read_input(spark, data_dir, "service_metering").filter(
        started_within(days, now)
    )
    return _rank_by_credits(recent, "service_type", _rounded_credits(3), "credits")


def total_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all-time credit usage across all compute warehouses."""
    return read_input(spark, data_dir, "warehouse_metering").agg(
        _rounded_credits(2).alias("total_credits_used")
    )


def credit_quota_alerts(
    spark: SparkSession, data_dir: str, *, quota: int = MONTHLY_QUOTA
) -> DataFrame:
    """Find the hour in which each account first reached each threshold of its monthly quota.

    Each alert includes the threshold's action and the month-to-date spend at that hour. A threshold is reported
    once a month, even if corrections bring the spend back below it.
    """
    by_account_hour = read_input(spark, data_dir, "warehouse_metering").groupBy(
        "account_id", "start_time"
    )
    month_to_date_window = Window.partitionBy("account_id", "month").orderBy(
        "start_time"
    )
    thresholds = map_from_arrays(
        lit(list(QUOTA_ACTIONS)), lit(list(QUOTA_ACTIONS.values()))
    )
    return (
        by_account_hour.agg(
            coalesce_zero(sum_credits()).alias("credits"),
            trunc("start_time", "month").alias("month"),
        )
        .withColumn("spend", F.sum("credits").over(month_to_date_window).cast("double"))
        .select("*", explode(thresholds).alias("level_pct", "action"))
        .filter(reaches_quota_percent(col("spend"), col("level_pct"), quota))
        .groupBy("account_id", "month", "level_pct", "action")
        .agg(
            F.min("start_time").alias("reached_at"),
            min_by("spend", "start_time").alias("credits_so_far"),
        )
    )


def query_cost_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each hour's credits to roles in proportion to statement runtime, or to idle time if nothing ran.

    A warehouse is billed for uptime rather than per statement, so the cost of each role has to be derived.
    Every metered credit is allocated to exactly one row.
    """
    metering = read_input(spark, data_dir, "warehouse_metering").withColumn(
        "slot", time_bucket_index("start_time", HOUR)
    )
    hourly_credits = metering.groupBy(*WAREHOUSE_KEY, "slot").agg(
        coalesce_zero(F.sum("credits_used")).alias("credits")
    )
    first_slot, last_slot = metering.agg(
        coalesce_zero(F.min("slot")), coalesce_zero(F.max("slot"))
    ).first()
    statements = get_statement_intervals(read_input(spark, data_dir, "query_history"))
    runtime_by_role = duration_per_slot(
        statements, [*WAREHOUSE_KEY, "role_name"], HOUR, first_slot, last_slot
    )

    micros = col("micros")
    share = coalesce(
        micros / F.sum(micros).over(Window.partitionBy(*WAREHOUSE_KEY, "slot")), lit(1)
    )
    return (
        hourly_credits.join(runtime_by_role, [*WAREHOUSE_KEY, "slot"], "left")
        .withColumn("credits", col("credits") * share)
        .groupBy(*WAREHOUSE_KEY, "role_name", micros.isNull().alias("is_idle"))
        .agg(F.sum("credits").alias("credits"))
    )


def _rounded_credits(decimals: int) -> Column:
    return F.round(sum_credits(), decimals).cast("double")


def _rank_by_credits(
    metering: DataFrame, group_key: str, credits: Column, output_column: str
) -> DataFrame:
    return (
        metering.groupBy(group_key)
        .agg(credits.alias(output_column))
        .orderBy(desc(output_column), group_key)
    )

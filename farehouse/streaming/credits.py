"""Track each account's monthly spend against its quota from the metering stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from farehouse.functions.numbers import coalesce_zero
from farehouse.functions.times import month_start
from farehouse.plans.usage.credits import (
    MONTHLY_QUOTA,
    QUOTA_ACTIONS,
    sum_credits,
    reaches_quota_percent,
)
from farehouse.sources.inputs import stream_input
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.sink import upsert_aggregate


def stream_credit_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    quota: int = MONTHLY_QUOTA,
) -> DataFrame:
    """Maintain a table of monthly credits per account, with the highest quota threshold reached.

    ``status`` reflects the month-to-date spend, so a correction can lower it again.
    """
    status = lit("OK")
    for percent, action in sorted(QUOTA_ACTIONS.items()):
        label = f"{action}_{percent}" if action == "NOTIFY" else action
        status = when(
            reaches_quota_percent(col("credits"), percent, quota), label
        ).otherwise(status)
    spend = (
        stream_input(spark, data_dir, "warehouse_metering", files_per_batch)
        .groupBy("account_id", month_start("start_time").alias("month"))
        .agg(
            coalesce_zero(sum_credits()).cast("double").alias("credits"),
            F.max("start_time").alias("last_hour"),
        )
        .withColumn("status", status)
    )
    table = Warehouse(spark, warehouse_dir).table("marts.live_credit_spend")
    return upsert_aggregate(spend, table, ["account_id", "month"])

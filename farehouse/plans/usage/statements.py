"""Query history reports: slow queries, repeated queries and unauthorized warehouse access."""

from __future__ import annotations

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, greatest, lit, substring

from farehouse.functions.numbers import rounded_ratio
from farehouse.functions.text import ascii_lower, mask_sql_literals
from farehouse.functions.times import MILLISECOND, interval_literal
from farehouse.operators.ranking import top_rows
from farehouse.plans.usage import YEAR_END, started_within
from farehouse.sources.inputs import read_input

# The compute warehouses for loading, transforming and reporting, and the roles that may use them.
COMPUTE_WAREHOUSES = ("LOAD_WH", "TRANSFORM_WH", "BI_WH")
ADMIN_ROLE = "ACCOUNTADMIN"
WAREHOUSE_GRANTS = {"DATA_ENGINEER": ("TRANSFORM_WH",), "ANALYST": ("BI_WH",)}

# Composite key: warehouse names are only unique within an account.
WAREHOUSE_KEY = ("account_id", "warehouse_name")

SNIPPET_LENGTH = 60


def get_statement_intervals(history_df: DataFrame) -> DataFrame:
    """Return statements that used a warehouse, adding ``start``, ``end`` and a non-negative ``elapsed_ms``."""
    elapsed = greatest("total_elapsed_time", lit(0))
    start = col("start_time")
    interval_columns = {
        "start": start,
        "end": start + interval_literal(MILLISECOND) * elapsed,
        "elapsed_ms": elapsed,
    }
    return history_df.filter(col("warehouse_name").isNotNull()).withColumns(
        interval_columns
    )


def slowest_queries(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = YEAR_END,
    days: int = 7,
    count: int = 10,
) -> DataFrame:
    """List the slowest recent statements on the load, transform and reporting warehouses.

    Each row includes a query snippet, the elapsed seconds and the megabytes scanned. Ties are broken by
    ascending ``query_id``.
    """
    history_df = read_input(spark, data_dir, "query_history")
    recent_df = history_df.filter(
        started_within(days, now) & col("warehouse_name").isin(*COMPUTE_WAREHOUSES)
    ).select(
        "query_id",
        substring("query_text", 1, SNIPPET_LENGTH).alias("query_snippet"),
        "warehouse_name",
        rounded_ratio("total_elapsed_time", lit(1000), 1).alias("seconds"),
        rounded_ratio("bytes_scanned", lit(2**20), 1).alias("mb_scanned"),
        "total_elapsed_time",
    )
    return top_rows(recent_df, [desc("total_elapsed_time"), "query_id"], count).drop(
        "total_elapsed_time"
    )


def repeated_query_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate statements by normalized query text to identify tuning candidates.

    A fast but frequent query can cost more in total than any of the slowest. ``shape`` is the full query
    text in lowercase, with whitespace collapsed and literals replaced by ``?``.
    """
    return (
        read_input(spark, data_dir, "query_history")
        .filter(col("query_text").isNotNull())
        .groupBy(mask_sql_literals(ascii_lower("query_text")).alias("shape"))
        .agg(
            F.count("*").alias("runs"),
            count_distinct("account_id").alias("accounts"),
            F.sum("total_elapsed_time").alias("total_ms"),
            F.max("total_elapsed_time").alias("max_ms"),
            F.sum("bytes_scanned").alias("total_bytes"),
        )
    )


def warehouse_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements that ran on a warehouse not granted to their role.

    Returns the count and the first and last start time per account, role and warehouse. A non-admin role
    without grants may not use any warehouse. Statements that used no warehouse are always allowed.
    """
    role = col("role_name")
    warehouse = col("warehouse_name")
    grants = [
        role.eqNullSafe(name) & warehouse.isin(*warehouses)
        for name, warehouses in WAREHOUSE_GRANTS.items()
    ]
    is_allowed = reduce(
        operator.or_, grants, role.eqNullSafe(ADMIN_ROLE) | warehouse.isNull()
    )
    return (
        read_input(spark, data_dir, "query_history")
        .filter(~is_allowed)
        .groupBy("account_id", role, warehouse)
        .agg(
            F.count("*").alias("statements"),
            F.min("start_time").alias("first_at"),
            F.max("start_time").alias("last_at"),
        )
    )

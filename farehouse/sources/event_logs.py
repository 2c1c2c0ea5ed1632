"""Convert Spark event logs to the usage table schemas so that the usage jobs can report on a cluster.

The application name maps to the compute warehouse and its user to the role. A statement is one
SQL or DataFrame action, and a credit is one executor core-hour. Timestamps are in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_extract,
    sequence,
    when,
    xxhash64,
)

from farehouse.functions.numbers import coalesce_zero
from farehouse.functions.times import HOUR, MILLISECOND, from_epoch
from farehouse.operators.joins import lookup_join

# DDL schema of the event fields to read, named as they appear in the log.
EVENT_FIELDS = """
    Event string, `App Name` string, User string, Timestamp bigint, time bigint,
    executionId bigint, rootExecutionId bigint, description string,
    `Stage IDs` array<bigint>, Properties struct<`spark.sql.execution.root.id`: string>,
    `Stage ID` bigint, `Task Metrics` struct<`Input Metrics`: struct<`Bytes Read`: bigint>>,
    `Executor ID` string, `Executor Info` struct<`Total Cores`: int>
"""

# A log is either a single file named after its application or rolling files named events_<number>_<application>.
APPLICATION_ID_PATTERN = r"^(?:events_[0-9]+_)?([^.]+)"

HOUR_MS = HOUR // MILLISECOND


def read_events(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all event logs under a folder such as ``spark.eventLog.dir``, adding an ``application`` column."""
    events_df = spark.read.schema(EVENT_FIELDS).json(
        str(log_dir), recursiveFileLookup=True
    )
    return events_df.withColumn(
        "application", regexp_extract("_metadata.file_name", APPLICATION_ID_PATTERN, 1)
    )


def statements(events_df: DataFrame, account_id: int) -> DataFrame:
    """Build ``query_history`` rows from events. Unfinished statements have a null elapsed time."""
    is_start = _is_event_type("SQLExecutionStart")
    is_end = _is_event_type("SQLExecutionEnd")
    starts_df = events_df.filter(
        is_start & (col("executionId") == col("rootExecutionId"))
    )
    ends_df = events_df.filter(is_end).select(
        "application", "executionId", col("time").alias("ended")
    )
    executions_df = (
        starts_df.select("application", "executionId", "description", "time")
        .join(ends_df, ["application", "executionId"], "left")
        .join(
            _input_bytes_by_execution(events_df), ["application", "executionId"], "left"
        )
    )
    return lookup_join(
        executions_df, _summarise_applications(events_df), ["application"], "left"
    ).select(
        xxhash64("application", "executionId").alias("query_id"),
        lit(account_id).cast("bigint").alias("account_id"),
        col("description").alias("query_text"),
        "warehouse_name",
        "role_name",
        from_epoch("time", MILLISECOND).alias("start_time"),
        (col("ended") - col("time")).alias("total_elapsed_time"),
        coalesce_zero("bytes_read").alias("bytes_scanned"),
    )


def build_metering(events_df: DataFrame, account_id: int) -> DataFrame:
    """Build ``warehouse_metering`` rows. Executors with no removal event are metered until the log ends."""
    executors_df = (
        events_df.filter(
            _is_event_type("ExecutorAdded") | _is_event_type("ExecutorRemoved")
        )
        .groupBy("application", "Executor ID")
        .agg(
            F.max(col("Executor Info")["Total Cores"]).alias("cores"),
            F.min("Timestamp").alias("added"),
            F.max(when(_is_event_type("ExecutorRemoved"), col("Timestamp"))).alias(
                "removed"
            ),
        )
    )
    added_at = col("added")
    removed_at = coalesce("removed", "last_seen")
    hour = col("hour")
    uptime_ms = least(removed_at, (hour + 1) * HOUR_MS) - greatest(
        added_at, hour * HOUR_MS
    )
    return (
        lookup_join(executors_df, _summarise_applications(events_df), ["application"])
        .withColumn(
            "hour",
            explode(sequence(floor(added_at / HOUR_MS), floor(removed_at / HOUR_MS))),
        )
        .withColumns(
            {
                "account_id": lit(account_id).cast("bigint"),
                "start_time": from_epoch(hour, HOUR),
            }
        )
        .groupBy("account_id", "warehouse_name", "start_time")
        .agg(F.sum(col("cores") * uptime_ms / HOUR_MS).alias("credits_used"))
    )


def _is_event_type(event_type: str) -> Column:
    return col("Event").endswith(f"SparkListener{event_type}")


def _summarise_applications(events_df: DataFrame) -> DataFrame:
    """Return one row per application with its name, user and latest event timestamp."""
    timestamped_df = events_df.withColumn("seen", coalesce("Timestamp", "time")).filter(
        col("seen").isNotNull()
    )
    return timestamped_df.groupBy("application").agg(
        F.max("App Name").alias("warehouse_name"),
        F.max("User").alias("role_name"),
        F.max("seen").alias("last_seen"),
    )


def _input_bytes_by_execution(events_df: DataFrame) -> DataFrame:
    """Sum input bytes per execution, aggregating tasks by stage and mapping stages to executions via jobs."""
    keys = ["application", "Stage ID"]
    task_bytes = col("Task Metrics")["Input Metrics"]["Bytes Read"]
    stages = (
        events_df.filter(_is_event_type("TaskEnd"))
        .groupBy(keys)
        .agg(F.sum(task_bytes).alias("bytes_read"))
    )
    # Later jobs also list stages whose output they reuse, so attribute the bytes to the first execution.
    execution_id = col("Properties")["spark.sql.execution.root.id"].cast("bigint")
    job_stages = events_df.filter(_is_event_type("JobStart")).withColumn(
        "Stage ID", explode("Stage IDs")
    )
    lookup = job_stages.groupBy(keys).agg(F.min(execution_id).alias("executionId"))
    return (
        stages.join(lookup, keys)
        .groupBy("application", "executionId")
        .agg(F.sum("bytes_read").alias("bytes_read"))
    )

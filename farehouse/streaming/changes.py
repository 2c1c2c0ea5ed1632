"""Maintain the latest state of each trip from a CDC stream with out-of-order and duplicate events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from farehouse.operators.changelog import is_delete, latest_changes
from farehouse.sources.inputs import stream_input
from farehouse.sources.schemas import LICENSED_TRIP_VALUE_COLUMNS
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.sink import append_and_compact


def stream_trip_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest change for each trip on each branch.

    Deletes are kept as tombstones, so that an older, late-arriving change cannot restore a deleted trip.
    Between compactions the stored table may also contain superseded changes; the result excludes them.
    """
    keys = ["branch_name", "trip_id"]
    value_columns = [
        when(~is_delete(), col(name)).alias(name)
        for name in LICENSED_TRIP_VALUE_COLUMNS
    ]
    changes = stream_input(spark, data_dir, "trip_changes", files_per_batch)
    states = changes.select(
        *keys,
        "change_id",
        "committed_at",
        is_delete().alias("is_deleted"),
        *value_columns,
    )
    table = Warehouse(spark, warehouse_dir).table("marts.live_trip_states")
    return append_and_compact(states, table, lambda df: latest_changes(df, keys[::-1]))

"""Change data capture (CDC) and time travel for the licensed trips.

See :mod:`farehouse.operators.changelog` for the log format. Each change belongs either to the ``main``
branch or to a clone that was forked from it and has changed independently since.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, when

from farehouse.functions.times import (
    MICROSECOND,
    timestamp_ntz_literal,
    interval_literal,
)
from farehouse.operators.changelog import (
    apply_changes,
    apply_latest_changes,
    compare_branches,
    deleted_rows,
    expire_changes,
    is_delete,
    latest_changes,
    version_history,
)
from farehouse.plans import MID_YEAR
from farehouse.sources.inputs import input_path, read_input
from farehouse.sources.warehouse import Warehouse

KEY = "trip_id"
MAIN_BRANCH = "main"
LOG_TABLE = "raw.trip_changes"


def trips_as_of(
    spark: SparkSession, data_dir: str, *, moment: datetime = MID_YEAR
) -> DataFrame:
    """Return a point-in-time snapshot of the trips.

    Changes committed exactly at ``moment`` are included. ``changed_at`` is the time of the trip's latest
    change as of that point, or null if it had not changed.
    """
    trips, changes = _read_trips_and_changes(spark, data_dir)
    return apply_changes(trips, changes.filter(_is_on_main_as_of(moment)), KEY)


def merge_trip_changes(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the log of inserts, updates and deletes into the stored trips, as a new table version.

    A missing target table is initialized from the input trips. The latest change per trip, including deletes,
    is kept in ``audit.merged_changes``, so the log can arrive incrementally and out of order: a late-arriving
    change never overwrites a newer one.
    """
    trips, changes = _read_trips_and_changes(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    target_table = warehouse.table("marts.licensed_trips")
    audit_table = warehouse.table("audit.merged_changes")
    current_trips = (
        target_table.read() if target_table.exists() else target_table.replace(trips)
    )
    audit_table.create(changes.schema)
    latest_changes_df = audit_table.replace(
        latest_changes(
            audit_table.read().unionByName(changes.filter(_is_on_main_as_of())), [KEY]
        )
    )
    return target_table.replace(
        apply_latest_changes(current_trips, latest_changes_df, KEY)
    )


def bulk_delete_commits(
    spark: SparkSession, data_dir: str, *, min_trips: int = 10
) -> DataFrame:
    """Find commits that deleted at least ``min_trips`` trips, each with the last as-of timestamp before the delete."""
    return (
        read_input(spark, data_dir, "trip_changes")
        .filter(is_delete())
        .groupBy("branch_name", "committed_at")
        .agg(count_distinct(KEY).alias("deleted_trips"))
        .filter(col("deleted_trips") >= min_trips)
        .withColumn("read_as_of", col("committed_at") - interval_literal(MICROSECOND))
    )


def restore_deleted_trips(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write deleted trips to a recovery table, with their last values before deletion.

    This covers trips that once existed but are absent at the end of the log. The log and the live table
    are not modified, so the trips can be reviewed before any are reinserted.
    """
    trips, changes = _read_trips_and_changes(spark, data_dir)
    recovered = deleted_rows(trips, changes.filter(_is_on_main_as_of()), KEY)
    return (
        Warehouse(spark, warehouse_dir)
        .table("marts.recovered_trips")
        .replace(recovered)
    )


def trip_version_history(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 table with every version of each trip and its validity period.

    A point-in-time query on this table is a plain filter on ``valid_from`` and ``valid_to``. No version
    covers the periods in which a trip was deleted.
    """
    trips, changes = _read_trips_and_changes(spark, data_dir)
    versions = version_history(trips, changes.filter(_is_on_main_as_of()), KEY)
    return Warehouse(spark, warehouse_dir).table("marts.trip_history").replace(versions)


def branch_divergence(
    spark: SparkSession,
    data_dir: str,
    *,
    branch: str = "sandbox",
    forked_at: datetime = MID_YEAR,
) -> DataFrame:
    """List the trips that differ between a clone and the main branch.

    Run this before merging or discarding a clone. ``difference`` indicates whether the trip exists on only
    one branch, or on both with different values in ``changed_columns``.
    """
    differences = compare_branches(
        *_read_trips_and_changes(spark, data_dir), KEY, MAIN_BRANCH, branch, forked_at
    )
    main_row = col("trunk_row")
    branch_row = col("branch_row")
    diff_type = (
        when(branch_row.isNull(), f"only_{MAIN_BRANCH}")
        .when(main_row.isNull(), f"only_{branch}")
        .otherwise("changed")
    )
    return differences.select(
        KEY,
        diff_type.alias("difference"),
        "changed_columns",
        main_row["total_amount"].alias(f"{MAIN_BRANCH}_total"),
        branch_row["total_amount"].alias(f"{branch}_total"),
    )


def expire_trip_history(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    limit: datetime = MID_YEAR,
) -> DataFrame:
    """Compact the log up to the retention cutoff ``limit``, preserving reads as of the cutoff or later.

    The stored log's first version references the input files in place, and the compacted log is the next version.
    Later runs compact the stored log, including any changes appended since.
    """
    trips, changes = _read_trips_and_changes(spark, data_dir)
    log_table = Warehouse(spark, warehouse_dir).table(LOG_TABLE)
    log_table.create(changes.schema, files=input_path(data_dir, "trip_changes"))
    return log_table.replace(
        expire_changes(trips, log_table.read(), KEY, _is_on_main_as_of(limit))
    )


def _read_trips_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "licensed_trips"), read_input(
        spark, data_dir, "trip_changes"
    )


def _is_on_main_as_of(as_of: datetime = datetime.max) -> Column:
    return (col("branch_name") == MAIN_BRANCH) & (
        col("committed_at") <= timestamp_ntz_literal(as_of)
    )

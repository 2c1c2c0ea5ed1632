"""Change data capture (CDC) operators over a base table and its changelog.

A change has the table's key and value columns, ``committed_at``, ``change_id`` and ``op``. Changes
apply in order of ``committed_at``, then ``change_id``; op ``D`` is a delete and any other op is an
upsert. A change may be delivered more than once.

No step shuffles all changes of a key to one task. Changes are pre-aggregated map-side, and
order-dependent logic runs per hour before the hourly results are merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    first,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from farehouse.functions.text import matching_condition_names
from farehouse.functions.times import timestamp_ntz_literal, epoch_hour

DELETE = "D"


def is_delete() -> Column:
    """Return whether a change is a delete."""
    return col("op") == DELETE


def latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each key."""
    non_keys = [name for name in changes.columns if name not in keys]
    latest = changes.groupBy(*keys).agg(
        max_by(struct(*non_keys), _change_order()).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(changes.columns)


def apply_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge the changes into the table, recording each row's last change time in ``changed_at``."""
    return apply_latest_changes(table, latest_changes(changes, [key]), key)


def apply_latest_changes(table: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """Merge one change per key into ``table``, which may already include these or earlier changes."""
    if "changed_at" not in table.columns:
        table = table.withColumn("changed_at", lit(None).cast("timestamp_ntz"))
    unchanged = table.join(latest.select(key), key, "left_anti")
    upserts = latest.filter(~is_delete()).withColumnRenamed(
        "committed_at", "changed_at"
    )
    return unchanged.unionByName(upserts.select(table.columns))


def compare_branches(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    trunk: str,
    branch: str,
    forked_at: datetime,
) -> DataFrame:
    """Return the keys whose final rows differ between two branches, identified by ``branch_name``.

    The branch inherits the trunk's changes up to ``forked_at``, then applies all of its own. The
    structs ``trunk_row`` and ``branch_row`` hold each side's values, null where the row is absent;
    ``changed_columns`` lists the columns that differ when both rows are present.
    """
    value_cols = _value_columns(table, key)
    on_trunk = col("branch_name") == trunk
    on_branch = col("branch_name") == branch
    inherited = on_trunk & (col("committed_at") <= timestamp_ntz_literal(forked_at))
    new_state = struct(_row_after_change(value_cols).alias("row"))
    final_states = (
        changes.filter(on_trunk | on_branch)
        .groupBy(key)
        .agg(
            max_by(new_state, when(on_trunk, _change_order())).alias("_trunk"),
            max_by(
                new_state,
                when(inherited | on_branch, struct(on_branch, _change_order())),
            ).alias("_branch"),
        )
        .filter(~col("_trunk").eqNullSafe(col("_branch")))
    )
    base_rows = table.select(
        key, struct(struct(*value_cols).alias("row")).alias("_start")
    )
    row_pairs = final_states.join(base_rows, key, "left").select(
        key,
        coalesce("_trunk", "_start")["row"].alias("trunk_row"),
        coalesce("_branch", "_start")["row"].alias("branch_row"),
    )
    left = col("trunk_row")
    right = col("branch_row")
    changed_cols = matching_condition_names(
        {name: ~left[name].eqNullSafe(right[name]) for name in value_cols}
    )
    return row_pairs.filter(~left.eqNullSafe(right)).withColumn(
        "changed_columns", when(left.isNotNull() & right.isNotNull(), changed_cols)
    )


def deleted_rows(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the last known values of rows that were deleted and not reinserted.

    ``deleted_at`` is the time of the delete that removed the row; later redundant deletes are ignored.
    """
    value_cols = _value_columns(table, key)
    events = changes.select(
        key, "committed_at", "change_id", is_delete().alias("_deletes"), *value_cols
    )
    events = latest_changes(events, [key, "committed_at", "_deletes"]).withColumn(
        "_hour", epoch_hour("committed_at")
    )
    final_events = _last_write_and_next_delete(
        _last_write_and_next_delete(events, [key, "_hour"]), [key]
    )
    final_states = final_events.groupBy(key).agg(
        first(when(~col("_deletes"), struct(*value_cols)), ignorenulls=True).alias(
            "_written"
        ),
        F.min(when(col("_deletes"), col("committed_at"))).alias("deleted_at"),
    )
    base_rows = table.select(key, struct(*value_cols).alias("_start"))
    return (
        final_states.filter(col("deleted_at").isNotNull())
        .join(base_rows, key, "left")
        .withColumn("_row", coalesce("_written", "_start"))
        .filter(col("_row").isNotNull())
        .select(key, "_row.*", "deleted_at")
    )


def version_history(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history: one row per version of each key, valid over [``valid_from``, ``valid_to``).

    Base rows have a null ``valid_from`` and current rows a null ``valid_to``. Only a key's last change
    in each commit counts, and no-op changes do not create a version.
    """
    value_cols = _value_columns(table, key)
    commits = latest_changes(
        changes.select(key, "committed_at", "change_id", "op", *value_cols),
        [key, "committed_at"],
    )
    states = commits.select(
        key,
        col("committed_at").alias("valid_from"),
        _row_after_change(value_cols).alias("_row"),
    )
    states = states.unionByName(
        table.select(key, struct(*value_cols).alias("_row")), allowMissingColumns=True
    )
    row, valid_to = col("_row"), col("valid_to")

    # Within each hour: drop consecutive duplicate states and close each version at the start of the next.
    hour_window = Window.partitionBy(key, "_hour").orderBy("valid_from")
    hourly = (
        states.withColumn("_hour", epoch_hour("valid_from"))
        .withColumns(
            {
                "_opens_hour": row_number().over(hour_window) == 1,
                "_before": lag(row).over(hour_window),
            }
        )
        .filter(col("_opens_hour") | ~row.eqNullSafe(col("_before")))
        .withColumn("valid_to", lead("valid_from").over(hour_window))
    )

    # Across hours: an hour's first state may still duplicate the previous one, and its last is still open.
    # Only those two go to the key's null ``_lane`` partition. The rest are final and stay partitioned by hour.
    merge_window = Window.partitionBy(key, "_lane").orderBy("valid_from")
    is_duplicate = col("_repeats")
    next_change = lead(when(is_duplicate, valid_to).otherwise(col("valid_from"))).over(
        merge_window
    )
    return (
        hourly.withColumn(
            "_lane", when(~col("_opens_hour") & valid_to.isNotNull(), col("_hour"))
        )
        .withColumn(
            "_repeats", col("_opens_hour") & row.eqNullSafe(lag(row).over(merge_window))
        )
        .filter(~is_duplicate | valid_to.isNotNull())
        .withColumn("valid_to", coalesce(valid_to, next_change))
        .filter(~is_duplicate & row.isNotNull())
        .select(key, "valid_from", "valid_to", "_row.*")
    )


def expire_changes(
    table: DataFrame, changes: DataFrame, key: str, is_expired: Column
) -> DataFrame:
    """Deduplicate the changelog and compact the changes matching ``is_expired`` to their net effect.

    Each key's latest expired change is kept, unless it deletes a row that is not in the base table.
    """
    base_keys = table.select(key, lit(True).alias("_known"))
    latest_expired = latest_changes(changes.filter(is_expired), [key]).join(
        base_keys, key, "left"
    )
    compacted = latest_expired.filter(~is_delete() | col("_known")).select(
        changes.columns
    )
    return changes.filter(~is_expired).distinct().unionByName(compacted)


def _change_order() -> Column:
    return struct("committed_at", "change_id")


def _value_columns(table: DataFrame, key: str) -> list[str]:
    return [name for name in table.columns if name != key]


def _row_after_change(value_cols: Sequence[str]) -> Column:
    return when(~is_delete(), struct(*value_cols))


def _last_write_and_next_delete(
    events: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Keep at most two events per group: the last write, and the first delete with no later write."""
    desc_window = Window.partitionBy(*group_cols).orderBy(
        desc("committed_at"), desc("change_id")
    )
    later_writes = count_if(~col("_deletes")).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_delete = lead("_deletes", default=False).over(desc_window)
    return (
        events.withColumns(
            {"_later_writes": later_writes, "_follows_delete": follows_delete}
        )
        .filter(
            (col("_later_writes") == 0) & ~(col("_deletes") & col("_follows_delete"))
        )
        .select(events.columns)
    )

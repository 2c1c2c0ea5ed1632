"""Track which deliveries of raw trips each mart has processed.

A delivery is identified by its source file and arrival timestamp. Neither works as a watermark, because a file
may arrive with an old timestamp, so each mart keeps a manifest of its processed deliveries. The manifest is
written first and the data commit references its version, so both take effect atomically.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from farehouse.functions.numbers import coalesce_zero
from farehouse.functions.times import timestamp_ntz_literal
from farehouse.operators.joins import lookup_join, union_all
from farehouse.session import materialize
from farehouse.sources.tables import CommitMetadata, Table


class RebuildNeededError(RuntimeError):
    """Raised when a mart cannot be updated incrementally and needs a full rebuild."""


def staged_before(cutoff: datetime) -> Column:
    """Return a predicate for raw rows staged before ``cutoff``. Rows with a null ``staged_at`` always match."""
    return isnull("staged_at") | (col("staged_at") < timestamp_ntz_literal(cutoff))


def summarise_deliveries(raw: DataFrame) -> DataFrame:
    """Return one row per ``delivery`` with its record ``count``. Only metadata columns are read.

    ``first_run`` is the earliest load run among the delivery's records, or 0 if unknown.
    """
    load_run = coalesce_zero("load_run") if "load_run" in raw.columns else lit(0)
    files = raw.withColumnRenamed("file_name", "source_file").groupBy(
        "source_file", "staged_at"
    )
    files = files.agg(count("*").alias("count"), F.min(load_run).alias("first_run"))
    return files.select(
        struct("source_file", "staged_at").alias("delivery"), "count", "first_run"
    )


def record_processed_deliveries(mart: Table, deliveries: DataFrame) -> CommitMetadata:
    """Write a new delivery manifest, and return the metadata that links the mart's next commit to it."""
    manifest = _intake_table(mart)
    manifest.replace(deliveries.select("delivery", "count"))
    return {"intake": manifest.version().number}


def read_processed_deliveries(mart: Table) -> DataFrame:
    """Read the delivery manifest referenced by the mart's latest version."""
    metadata = mart.version().marks
    if "intake" not in metadata:
        raise RebuildNeededError(
            f"{mart.path} does not say which deliveries it holds; build it in full once"
        )
    return _intake_table(mart).read(metadata["intake"])


def prepare_incremental_batch(
    mart: Table, raw: DataFrame, deliveries: DataFrame | None = None
) -> tuple[DataFrame, CommitMetadata] | None:
    """Return an existing mart's unprocessed raw rows and their commit metadata, or None if it is up to date.

    Pass the ``deliveries`` of ``raw``, if available, to avoid recomputing them.
    """
    current = (
        materialize(summarise_deliveries(raw), "deliveries")
        if deliveries is None
        else deliveries
    )
    processed = read_processed_deliveries(mart)
    changed, pending_count, earliest, latest, first_run = _diff_deliveries(
        current, processed
    )
    if changed:
        raise RebuildNeededError(
            f"{changed.source_file} has changed or gone since {mart.path} took it in"
        )
    if not pending_count:
        return None
    in_range = (
        col("staged_at").between(
            timestamp_ntz_literal(earliest), timestamp_ntz_literal(latest)
        )
        if earliest
        else lit(False)
    )
    candidates = raw.filter(isnull("staged_at") | in_range).withColumn(
        "delivery", struct("source_file", "staged_at")
    )
    if first_run > 0:
        # Lets the scan skip files from earlier load runs, regardless of their arrival timestamps.
        candidates = candidates.filter(col("load_run") >= first_run)
    pending = current.join(processed, "delivery", "left_anti")
    return lookup_join(candidates, pending, ["delivery"], "left_semi").select(
        raw.columns
    ), record_processed_deliveries(mart, current)


def _diff_deliveries(current: DataFrame, processed: DataFrame) -> Row:
    """A taken delivery that has changed or gone, then the count, span of arrival and first load of those not taken."""
    combined = union_all([current, processed.withColumnRenamed("count", "taken")])
    by_delivery = combined.groupBy("delivery").agg(
        *[F.max(name).alias(name) for name in ("count", "taken", "first_run")]
    )
    is_pending = isnull("taken")
    pending_staged_at = when(is_pending, col("delivery.staged_at"))
    return by_delivery.agg(
        F.min(when(col("taken") != coalesce_zero("count"), col("delivery"))),
        count_if(is_pending),
        F.min(pending_staged_at),
        F.max(pending_staged_at),
        F.min(when(is_pending, col("first_run"))),
    ).first()


def _intake_table(mart: Table) -> Table:
    return Table(mart.spark, f"{mart.path}/intake")

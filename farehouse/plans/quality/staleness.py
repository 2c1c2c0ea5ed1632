"""Reconcile published staging data with the cleaned trips from the raw table to detect staleness."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    xxhash64,
)

from farehouse.functions.numbers import coalesce_zero, percentage
from farehouse.operators.joins import union_all
from farehouse.plans import MID_YEAR, YEAR
from farehouse.plans.ingest.staged_files import RAW_TABLE
from farehouse.plans.model.intake import summarise_deliveries, staged_before
from farehouse.plans.model.staging import (
    STAGING_TABLE,
    publish_staging,
    stage_trips,
    staging_query,
)
from farehouse.session import materialize
from farehouse.sources.conversion import conform_to_schema
from farehouse.sources.inputs import read_input
from farehouse.sources.schemas import BIGINT, RAW_TRIP_SCHEMA
from farehouse.sources.warehouse import SOURCE, Warehouse

STAGING_VIEW = f"{STAGING_TABLE}_view"


def control_totals(
    raw: DataFrame, published: DataFrame, deliveries: DataFrame, year: int = YEAR
) -> DataFrame:
    """Return one row with the raw row count (``total``) and the expected (``wanted``) and actual (``held``) totals.

    Each side has a ``trips`` count and a ``checksum``. The checksum is the exact sum of the row hashes, so it
    counts duplicates and ignores row order. A checksum collision is no more likely than a row hash collision.
    """
    totals_struct = struct(
        count("*").alias("trips"),
        F.sum(col("values").cast("decimal(20,0)")).alias("checksum"),
    )
    side_totals = [
        df.agg(totals_struct.alias(side))
        for side, df in _hash_comparison_rows(raw, published, year).items()
    ]
    combined = union_all(
        [deliveries.agg(coalesce_zero(F.sum("count")).alias("total")), *side_totals]
    )
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns])


def compare_with_raw(
    raw: DataFrame, published: DataFrame, year: int = YEAR, totals: Row | None = None
) -> DataFrame:
    """Return one row with the raw and staging row counts, the ``missing_trips`` count and an ``is_current`` flag.

    If the :func:`control_totals` differ, row counts are compared by pickup time and row hash, so full rows are
    never shuffled. Pass precomputed ``totals`` to avoid an extra scan.
    """
    totals = (
        totals
        or control_totals(raw, published, summarise_deliveries(raw), year).first()
    )
    combined = union_all(
        df.withColumn(side, lit(True))
        for side, df in _hash_comparison_rows(raw, published, year).items()
    )
    rows_to_compare = combined.filter(lit(totals.wanted != totals.held))
    count_diffs = rows_to_compare.groupBy("pickup_at", "values").agg(
        (count("held") - count("wanted")).alias("surplus")
    )
    raw_count = lit(totals.total).cast(BIGINT)
    staging_count = lit(totals.held.trips).cast(BIGINT)
    return count_diffs.agg(
        raw_count.alias("total_trips"),
        staging_count.alias("staging_trips"),
        (raw_count - staging_count).alias("dropped_trips"),
        percentage(raw_count - staging_count, raw_count).alias("pct_dropped"),
        coalesce_zero(F.sum(greatest(-col("surplus"), lit(0)))).alias("missing_trips"),
        (count_if(col("surplus") != 0) == 0).alias("is_current"),
    )


def reconcile_stored_staging(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    first_run_at: datetime = MID_YEAR,
    year: int = YEAR,
) -> DataFrame:
    """Publish staging as a table and as a view, and reconcile both before and after an incremental load.

    This simulation overwrites the raw table with the trips staged before ``first_run_at``, then appends the
    rest. The view reflects the new rows immediately. The table is stale until it is rebuilt.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw_table = warehouse.table(RAW_TABLE)
    staging_table = warehouse.table(STAGING_TABLE)
    raw_trips = conform_to_schema(
        read_input(spark, data_dir, "raw_trips").withColumnRenamed(
            "source_file", "file_name"
        ),
        RAW_TRIP_SCHEMA,
    )

    def capture_snapshots(
        stage: str, deliveries: DataFrame
    ) -> dict[tuple[str, str], tuple[DataFrame, DataFrame, DataFrame]]:
        published = {
            "table": staging_table.read(),
            "view": warehouse.read(STAGING_VIEW),
        }
        return {
            (stage, form): (raw_table.read(), published[form], deliveries)
            for form in published
        }

    raw_table.replace(raw_trips.filter(staged_before(first_run_at)))
    deliveries = materialize(summarise_deliveries(raw_table.read()), "deliveries")
    publish_staging(staging_table, raw_table.read(), year, deliveries)
    warehouse.publish_view(STAGING_VIEW, staging_query(SOURCE, year), source=RAW_TABLE)
    snapshots = capture_snapshots("built", deliveries)
    raw_table.append(raw_trips.filter(~staged_before(first_run_at)))
    deliveries = materialize(summarise_deliveries(raw_table.read()), "deliveries")
    snapshots |= capture_snapshots("loaded", deliveries)
    publish_staging(staging_table, raw_table.read(), year, deliveries)
    return _compare_stages(snapshots | capture_snapshots("refreshed", deliveries), year)


def _compare_stages(
    snapshots: Mapping[tuple[str, str], tuple[DataFrame, DataFrame, DataFrame]],
    year: int,
) -> DataFrame:
    """Reconcile every snapshot. Control totals run as one query, so Spark aggregates each table version only once."""
    labels = {
        (stage, form): (lit(stage).alias("stage"), lit(form).alias("form"))
        for stage, form in snapshots
    }
    totals_df = union_all(
        control_totals(*tables, year).select(*labels[key], "*")
        for key, tables in snapshots.items()
    )
    totals = {(row.stage, row.form): row for row in totals_df.collect()}
    return union_all(
        compare_with_raw(raw, published, year, totals[key]).select(*labels[key], "*")
        for key, (raw, published, _) in snapshots.items()
    )


def _hash_comparison_rows(
    raw: DataFrame, published: DataFrame, year: int
) -> dict[str, DataFrame]:
    row_hash = xxhash64(*published.columns, *map(isnull, published.columns)).alias(
        "values"
    )
    sides = {"wanted": stage_trips(raw, year), "held": published}
    return {side: df.select("pickup_at", row_hash) for side, df in sides.items()}

"""Incrementally load newly delivered files through all layers of a persistent warehouse.

Each table tracks its own progress, and each step only processes new data from upstream. A run that was
interrupted between any two tables can therefore be safely rerun.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, explode, lit

from farehouse.functions.numbers import coalesce_zero
from farehouse.operators.joins import union_all
from farehouse.plans import MID_YEAR, YEAR
from farehouse.plans.ingest.staged_files import (
    RAW_TABLE,
    read_staged_with_listing,
    load_new_files,
)
from farehouse.plans.model.build import record_key_tests, get_or_build_dimensions
from farehouse.plans.model.fact import FACT_TABLE
from farehouse.plans.model.incremental import (
    append_new_staging,
    append_new_trips,
    merge_new_trips,
)
from farehouse.plans.model.intake import summarise_deliveries
from farehouse.plans.model.staging import STAGING_TABLE
from farehouse.plans.reporting.tables import (
    DAILY_TABLE,
    REPORT_TABLES,
    are_reports_stale,
    publish_from_totals,
)
from farehouse.session import materialize, run_concurrently
from farehouse.sources.conversion import conform_to_schema
from farehouse.sources.inputs import has_input, read_input
from farehouse.sources.schemas import RAW_TRIP_SCHEMA
from farehouse.sources.warehouse import Warehouse


def refresh_warehouse(
    warehouse: Warehouse, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Refresh staging, the fact table and the reports from the raw table, and return the key test results.

    Missing tables are built. The zone dimension is built from the zone lookup in ``data_dir``.
    """
    raw, fact_table = warehouse.table(RAW_TABLE).read(), warehouse.table(FACT_TABLE)
    raw = raw.withColumnRenamed("file_name", "source_file")
    deliveries, staged = materialize(summarise_deliveries(raw), "deliveries"), None
    if not warehouse.is_view(STAGING_TABLE):
        staged = append_new_staging(
            warehouse.table(STAGING_TABLE), raw, year, deliveries
        )
    dimensions, *_ = run_concurrently(
        warehouse.spark,
        lambda: get_or_build_dimensions(warehouse, data_dir, year),
        lambda: append_new_trips(fact_table, raw, year, staged, deliveries),
        lambda: merge_new_trips(
            warehouse.table(DAILY_TABLE), raw, year, staged, deliveries
        ),
    )

    star_schema = {"fct_trips": fact_table.read(), **dimensions}
    tasks = [lambda: record_key_tests(star_schema, warehouse)]
    if are_reports_stale(warehouse):
        tasks.append(lambda: publish_from_totals(star_schema, warehouse))
    return run_concurrently(warehouse.spark, *tasks)[0]


def warehouse_incremental_build(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    first_run_at: datetime = MID_YEAR,
    year: int = YEAR,
) -> DataFrame:
    """Load new files through the raw, staging, fact and report tables, preserving existing trips and their IDs.

    Run 1 catches up on existing data; a new warehouse is seeded from ``raw_trips``. Run 2 loads the files that
    landed before ``first_run_at``, run 3 the rest, and run 4 any that arrived in the meantime. Returns the row
    count, trip count and revenue of each stored table after each run.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw_table = warehouse.table(RAW_TABLE)
    if not raw_table.exists() and has_input(spark, data_dir, "raw_trips"):
        # These files come from a different source, so prefix them to avoid name collisions with delivered files.
        prefixed_file_name = concat(lit("raw_trips/"), "source_file")
        raw_table.replace(
            conform_to_schema(
                read_input(spark, data_dir, "raw_trips").withColumn(
                    "file_name", prefixed_file_name
                ),
                RAW_TRIP_SCHEMA,
            )
        )
    raw_table.create(RAW_TRIP_SCHEMA)

    versions = defaultdict(dict)
    for run, landed_before in enumerate(
        [None, first_run_at, datetime.max, datetime.max], 1
    ):
        if landed_before:
            staged, listing = read_staged_with_listing(spark, data_dir, landing_dir)
            load_new_files(staged, warehouse, landed_before, listing)
        refresh_warehouse(warehouse, data_dir, year)
        for name in (RAW_TABLE, STAGING_TABLE, FACT_TABLE, *REPORT_TABLES):
            if not warehouse.is_view(name):
                versions[name][run] = warehouse.table(name).version().number

    # Rows shared by several table versions are read once and counted towards each corresponding run.
    partial_stats = union_all(
        _summarise_table(runs, name, df)
        for name in versions
        for runs, df in warehouse.table(name).read_versions(versions[name]).items()
    )
    sums = [
        coalesce_zero(F.sum(metric)).alias(metric)
        for metric in ("row_count", "trips", "revenue")
    ]
    return (
        partial_stats.withColumn("run", explode("runs"))
        .groupBy("run", "table_name")
        .agg(*sums)
        .orderBy("run")
    )


def _summarise_table(runs: Sequence[int], name: str, df: DataFrame) -> DataFrame:
    trip_count, revenue_col = (
        (F.sum("trips"), "revenue")
        if name in REPORT_TABLES
        else (count("*"), "total_amount")
    )
    return df.agg(
        lit(list(runs)).alias("runs"),
        lit(name.partition(".")[2]).alias("table_name"),
        count("*").alias("row_count"),
        coalesce_zero(trip_count).alias("trips"),
        coalesce_zero(F.sum(revenue_col)).alias("revenue"),
    )

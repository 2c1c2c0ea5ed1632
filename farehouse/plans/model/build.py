"""Full warehouse builds and key integrity tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from farehouse.operators.data_tests import ColumnTests, run_data_tests
from farehouse.operators.joins import union_all
from farehouse.plans import YEAR
from farehouse.plans.ingest.staged_files import RAW_TABLE
from farehouse.plans.model.dimensions import CODE_DIMENSIONS, build_dimensions
from farehouse.plans.model.fact import FACT_TABLE, publish_fact
from farehouse.plans.model.intake import read_processed_deliveries
from farehouse.plans.model.staging import (
    STAGING_TABLE,
    publish_staging,
    stage_trips,
    staging_query,
)
from farehouse.plans.quality.profiles import profile_defects, reconcile_row_counts
from farehouse.plans.reporting.tables import publish_reports
from farehouse.session import run_concurrently
from farehouse.sources.conversion import conform_to_schema
from farehouse.sources.inputs import has_input, input_query, read_input
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import RAW_TRIP_SCHEMA
from farehouse.sources.warehouse import SOURCE, Warehouse

# View over raw trips stored outside the warehouse.
RAW_SOURCE = "raw.source_trips"

KEY_TESTS = (
    ColumnTests("fct_trips", "trip_id", unique=True, not_null=True),
    ColumnTests(
        "fct_trips", "pickup_zone_id", not_null=True, listed_in=("dim_zone", "zone_id")
    ),
    ColumnTests("dim_zone", "zone_id", unique=True, not_null=True),
    *[
        ColumnTests(dimension.table, dimension.key, unique=True, not_null=True)
        for dimension in CODE_DIMENSIONS
    ],
)


def publish_star_schema(
    raw: DataFrame,
    staged: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    year: int = YEAR,
    deliveries: DataFrame | None = None,
    row_count: int | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the fact table and the five dimensions, and return the stored tables by name.

    Passing the ``deliveries`` of ``raw`` or the ``row_count`` of ``staged`` saves one scan each.
    """
    fact, dimensions = run_concurrently(
        warehouse.spark,
        lambda: publish_fact(
            warehouse.table(FACT_TABLE), raw, year, staged, deliveries, row_count
        ),
        lambda: warehouse.replace_tables("marts", build_dimensions(zones, year)),
    )
    return {"fct_trips": fact, **dimensions}


def get_or_build_dimensions(
    warehouse: Warehouse, data_dir: str, year: int = YEAR
) -> dict[str, DataFrame]:
    """Return the five stored dimensions, building any that are missing. Zones are sourced from ``data_dir``."""
    names = "dim_zone", "dim_date", *(dimension.table for dimension in CODE_DIMENSIONS)
    if missing := [
        name for name in names if not warehouse.table(f"marts.{name}").exists()
    ]:
        dimensions = build_dimensions(
            read_input(warehouse.spark, data_dir, "zone_lookup"), year
        )
        warehouse.replace_tables("marts", {name: dimensions[name] for name in missing})
    return {name: warehouse.table(f"marts.{name}").read() for name in names}


def record_key_tests(
    star_schema: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Run the key tests on the star schema and store the results. Test failures do not abort the build."""
    return warehouse.table("audit.test_results").replace(
        run_data_tests(star_schema, KEY_TESTS)
    )


def build_from_raw(
    warehouse: Warehouse, zones: DataFrame, year: int = YEAR
) -> DataFrame:
    """Rebuild everything downstream of the raw table, regardless of which loader wrote it.

    Returns the row count and revenue read back from the raw, staging and mart tables. The raw table profile,
    raw-to-staging reconciliation and key test results are written to the audit layer.
    """
    raw = warehouse.table(RAW_TABLE).read()
    staging_table = warehouse.table(STAGING_TABLE)
    staged, raw_stats, _ = run_concurrently(
        warehouse.spark,
        lambda: publish_staging(staging_table, raw, year),
        lambda: _collect_table_stats(RAW_TABLE, raw),
        lambda: warehouse.table("audit.raw_profile").replace(
            profile_defects(raw, year)
        ),
    )
    staged_stats = _collect_table_stats(STAGING_TABLE, staged)
    star_schema, _ = run_concurrently(
        warehouse.spark,
        lambda: publish_star_schema(
            raw,
            staged,
            zones,
            warehouse,
            year,
            read_processed_deliveries(staging_table),
            staged_stats.first().row_count,
        ),
        lambda: warehouse.table("audit.reconciliation").replace(
            reconcile_row_counts(raw_stats, staged_stats, "sum(row_count)")
        ),
    )
    reports, _ = run_concurrently(
        warehouse.spark,
        lambda: publish_reports(star_schema, warehouse, year),
        lambda: record_key_tests(star_schema, warehouse),
    )
    mart_stats = [
        _table_stats(f"marts.{name}", df)
        for name, df in (star_schema | reports).items()
    ]
    return union_all([raw_stats, staged_stats, *mart_stats])


def warehouse_full_build(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Build the whole warehouse, from the delivered trips to the reporting tables.

    Each table is replaced atomically, so an interrupted build can be safely rerun.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    loaded_trips = read_input(spark, data_dir, "raw_trips").withColumnRenamed(
        "source_file", "file_name"
    )
    pending_trips = read_input(spark, data_dir, "staged_trips")
    warehouse.table(RAW_TABLE).replace(
        conform_to_schema(loaded_trips, RAW_TRIP_SCHEMA).unionByName(
            conform_to_schema(pending_trips, RAW_TRIP_SCHEMA)
        )
    )
    return build_from_raw(warehouse, read_input(spark, data_dir, "zone_lookup"), year)


def build_models_and_test(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Build the star schema with staging as a non-materialized view, and run the key tests.

    The ``staging.trips_clean`` view can be queried immediately, and in later sessions after ``Warehouse.register``.
    The result has one row per test with its ``failures``, and is written to ``audit.test_results``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if str(data_dir).rstrip("/") == warehouse.root and not has_input(
        spark, data_dir, "raw_trips"
    ):
        warehouse.publish_view(
            STAGING_TABLE, staging_query(SOURCE, year), source=RAW_TABLE
        )
    else:
        warehouse.publish_view(RAW_SOURCE, input_query(spark, data_dir, "raw_trips"))
        warehouse.publish_view(STAGING_TABLE, staging_query(RAW_SOURCE, year))

    raw = read_input(spark, data_dir, "raw_trips")
    zones = read_input(spark, data_dir, "zone_lookup")
    star_schema = publish_star_schema(
        raw, stage_trips(raw, year), zones, warehouse, year
    )
    return record_key_tests(star_schema, warehouse)


def _collect_table_stats(name: str, df: DataFrame) -> DataFrame:
    """Eagerly compute a table's stats so that later steps can reuse its row count without another scan."""
    stats = _table_stats(name, df)
    return create_literal_df(df.sparkSession, stats.schema, stats.collect())


def _table_stats(name: str, df: DataFrame) -> DataFrame:
    layer, table_name = name.split(".")
    revenue_sums = [
        F.sum(column) for column in ("total_amount", "revenue") if column in df.columns
    ]
    return df.agg(
        lit(layer).alias("layer"),
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        (revenue_sums[0] if revenue_sums else lit(None).cast("double")).alias(
            "revenue"
        ),
    )

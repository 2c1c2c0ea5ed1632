"""The fact table: one row per clean trip, with a surrogate key and foreign keys to the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farehouse.operators.data_tests import expect_rows
from farehouse.operators.joins import lookup_join
from farehouse.operators.numbering import add_row_numbers_by_time
from farehouse.plans import YEAR
from farehouse.plans.model.dimensions import (
    CODE_DIMENSIONS,
    generate_calendar,
    join_zones,
)
from farehouse.plans.model.intake import (
    summarise_deliveries,
    record_processed_deliveries,
)
from farehouse.plans.model.staging import read_clean_trips, stage_trips
from farehouse.session import run_concurrently
from farehouse.sources.inputs import find_derived_table, read_input
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse

FACT_TABLE = "marts.fct_trips"

# Maps staging columns to their foreign key names in the fact table.
FOREIGN_KEYS = {
    "pickup_date": "date_key",
    "pulocationid": "pickup_zone_id",
    "dolocationid": "dropoff_zone_id",
    **{dim.source: dim.key for dim in CODE_DIMENSIONS},
}
DETAIL_COLUMNS = ("pickup_at", "dropoff_at", "pickup_hour", "store_and_fwd_flag")


def to_fact_rows(staged: DataFrame) -> DataFrame:
    """Project staging rows to the fact schema, keys first, without ``trip_id``. The weekday is in ``dim_date``."""
    keys = [f"{source} AS {key}" for source, key in FOREIGN_KEYS.items()]
    measures = [
        name
        for name in staged.columns
        if name not in (*FOREIGN_KEYS, *DETAIL_COLUMNS, "pickup_dow")
    ]
    return staged.selectExpr(*keys, *DETAIL_COLUMNS, *measures)


def find_fact_table(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> Table | None:
    """Return the fact table for ``year`` if ``data_dir`` is a warehouse that contains it, otherwise None."""
    table = find_derived_table(spark, data_dir, FACT_TABLE)
    return table if table and table.version().marks.get("year", year) == year else None


def read_facts(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Read facts without ``trip_id`` and ``load_run``, deriving them from the raw input if no table is stored."""
    table = find_fact_table(spark, data_dir, year)
    return (
        table.read().drop("trip_id", "load_run")
        if table
        else to_fact_rows(read_clean_trips(spark, data_dir, year))
    )


def assign_trip_ids(
    staged: DataFrame, first: int = 1, rows: int | None = None
) -> DataFrame:
    """Return fact rows with consecutive ``trip_id`` values in pickup order, starting at ``first``."""
    return add_row_numbers_by_time(
        to_fact_rows(staged), "pickup_at", "trip_id", first, rows
    )


def publish_fact(
    table: Table,
    raw: DataFrame,
    year: int = YEAR,
    staged: DataFrame | None = None,
    deliveries: DataFrame | None = None,
    staged_count: int | None = None,
) -> DataFrame:
    """Replace the fact table if the row count matches staging, and record the state for incremental loads.

    To avoid rescanning ``raw``, pass any precomputed values: its ``deliveries``, its clean trips as ``staged``,
    and their row count as ``staged_count``.
    """
    staged = stage_trips(raw, year) if staged is None else staged
    deliveries = summarise_deliveries(raw) if deliveries is None else deliveries
    trip_count, intake_metadata = run_concurrently(
        table.spark,
        lambda: staged.count() if staged_count is None else staged_count,
        lambda: record_processed_deliveries(table, deliveries),
    )
    return table.replace(
        assign_trip_ids(staged, rows=trip_count).withColumn("load_run", lit(1)),
        marks={"load_run": 1, "last_id": trip_count, "year": year, **intake_metadata},
        check=lambda df: expect_rows(df, FACT_TABLE, exactly=trip_count),
    )


def get_or_build_fact(
    raw: DataFrame, warehouse: Warehouse, year: int = YEAR
) -> DataFrame:
    """Return the stored fact table, building it from ``raw`` only if it does not exist."""
    table = warehouse.table(FACT_TABLE)
    return table.read() if table.exists() else publish_fact(table, raw, year)


def build_fact_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Build the fact table, assigning trip IDs from 1 in pickup order.

    The source has no natural key, so the surrogate key ``trip_id`` distinguishes identical trips. Rebuilding
    with late-arriving trips shifts the IDs; ``append_fact_incremental`` keeps them stable.
    """
    table = Warehouse(spark, warehouse_dir).table(FACT_TABLE)
    return publish_fact(table, read_input(spark, data_dir, "raw_trips"), year).drop(
        "load_run"
    )


def trips_star_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Flatten the star schema into one wide table. Trips with unmatched keys are kept, with null attributes."""
    zones = read_input(spark, data_dir, "zone_lookup")
    days = generate_calendar(spark, year).withColumnRenamed("full_date", "date_key")
    trips = lookup_join(read_facts(spark, data_dir, year), days, ["date_key"], "left")
    trips = join_zones(
        trips,
        zones,
        "pickup_zone_id",
        "left",
        pickup_borough="borough",
        pickup_zone="zone_name",
    )
    trips = join_zones(
        trips,
        zones,
        "dropoff_zone_id",
        "left",
        dropoff_borough="borough",
        dropoff_zone="zone_name",
    )
    for dim in CODE_DIMENSIONS:
        trips = lookup_join(trips, dim.rows(spark), [dim.key], "left")
    wide = trips.selectExpr(
        "pickup_at",
        "dropoff_at",
        "day_name",
        "is_weekend",
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
        "rate_code_desc AS rate_code",
        "payment_type_desc AS payment",
        "vendor_name AS vendor",
        "trip_distance",
        "total_amount",
    )
    return Warehouse(spark, warehouse_dir).table("marts.trips_wide").replace(wide)

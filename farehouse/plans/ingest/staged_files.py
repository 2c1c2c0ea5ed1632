"""Full and incremental loads of delivered Parquet files into the raw table.

The jobs read from the ``staged_trips`` input table, or from a directory of delivered Parquet files
when ``landing_dir`` is set.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from farehouse.functions.numbers import rounded_sum
from farehouse.functions.times import (
    timestamp_ntz_literal,
    infer_epoch_unit,
    from_epoch_inferred_unit,
    in_year,
)
from farehouse.operators.joins import lookup_join
from farehouse.plans import MID_YEAR, YEAR
from farehouse.session import materialize
from farehouse.sources.conversion import conform_to_schema, conform_to_schema_permissive
from farehouse.sources.inputs import (
    INPUT_TO_TABLE,
    list_landing,
    read_input,
    read_landing,
)
from farehouse.sources.schemas import (
    DROPOFF_COLUMN,
    PICKUP_COLUMN,
    RAW_TRIP_SCHEMA,
    TRIP_SCHEMA,
)
from farehouse.sources.warehouse import Warehouse

RAW_TABLE = INPUT_TO_TABLE["raw_trips"]
LOADED_FILES = "audit.loaded_files"


def pickup_range_aggregates() -> list[Column]:
    """Return aggregates for the row count and min/max pickup time, which expose incorrect epoch units."""
    return [
        count("*").alias("row_count"),
        F.min(PICKUP_COLUMN).alias("first_pickup"),
        F.max(PICKUP_COLUMN).alias("last_pickup"),
    ]


def reload_raw_table(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw table with all staged rows. A failed cast leaves the table unchanged.

    The loaded pickup time range is logged and stored with the new table version.
    """
    raw_table = warehouse.table(RAW_TABLE)
    observation = Observation()
    raw_table.create(RAW_TRIP_SCHEMA)
    return raw_table.replace(
        conform_to_schema(staged, RAW_TRIP_SCHEMA).observe(
            observation, *pickup_range_aggregates()
        ),
        observed=observation,
    )


def loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return the manifest of files loaded into the raw table.

    The manifest tracks the raw table version it describes. It is rebuilt from the raw table if a load
    was interrupted before updating it, or if another loader has written since.
    """
    raw_table = warehouse.table(RAW_TABLE)
    manifest = warehouse.table(LOADED_FILES)
    expected_marks = {"raw_version": raw_table.version().number}
    if manifest.version().marks == expected_marks:
        return manifest.read()
    return manifest.replace(_summarise_files(raw_table.read()), marks=expected_marks)


def read_staged_with_listing(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the currently staged rows and a listing of their source files."""
    if landing_dir:
        listing = list_landing(spark, landing_dir)
        return read_landing(spark, landing_dir), listing
    staged = read_input(spark, data_dir, "staged_trips")
    return staged, materialize(
        staged.select("file_name", "staged_at").distinct(), "arrivals"
    )


def load_new_files(
    staged: DataFrame,
    warehouse: Warehouse,
    landed_before: datetime = datetime.max,
    listing: DataFrame | None = None,
) -> int:
    """Append landed files that are not yet in the raw table, and return the file count.

    Pass a ``listing`` of ``file_name`` and ``staged_at`` to avoid scanning all staged rows for file discovery.
    """
    raw_table = warehouse.table(RAW_TABLE)
    raw_table.create(RAW_TRIP_SCHEMA)
    files = (staged if listing is None else listing).groupBy("file_name")
    files = files.agg(
        F.min("staged_at").alias("begun"), F.max("staged_at").alias("landed")
    )
    pending_files = files.filter(col("landed") < timestamp_ntz_literal(landed_before))
    pending_files = materialize(
        pending_files.join(loaded_files(warehouse), "file_name", "left_anti"),
        "due-files",
    )
    file_count, earliest, latest = pending_files.agg(
        count("*"), F.min("begun"), F.max("landed")
    ).first()
    if not file_count:
        return 0
    # The arrival time filter is pushed down to the scan, which then skips files from earlier runs.
    recent_rows = staged.filter(
        col("staged_at").between(
            timestamp_ntz_literal(earliest), timestamp_ntz_literal(latest)
        )
    )
    new_rows = lookup_join(recent_rows, pending_files, ["file_name"], "left_semi")
    if new_rows.isEmpty():
        return 0
    load_run = raw_table.version().marks.get("load_run", 0) + 1
    appended_rows = raw_table.append(
        conform_to_schema(
            new_rows.withColumn("load_run", lit(load_run)), RAW_TRIP_SCHEMA
        ),
        marks={"load_run": load_run},
    )
    warehouse.table(LOADED_FILES).append(
        _summarise_files(appended_rows),
        marks={"raw_version": raw_table.version().number},
    )
    return file_count


def validate_staged_files(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Validate the staged files against the trip schema without loading them.

    Reports each file's arrival time, row count, pickup range and number of rows that would abort a strict load.
    """
    typed = conform_to_schema_permissive(
        _read_staged_trips(spark, data_dir, landing_dir),
        TRIP_SCHEMA,
        keep=["file_name", "staged_at"],
    )
    invalid_count = count_if(col("bad_columns") != "").alias("bad_rows")
    return typed.groupBy("file_name").agg(
        F.max("staged_at").alias("landed_at"), *pickup_range_aggregates(), invalid_count
    )


def reload_trips_forced(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Force a reload of every staged file into the raw table, without duplicating previously loaded rows.

    If the raw table does not exist, an initial load runs first.
    """
    staged = _read_staged_trips(spark, data_dir, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table(RAW_TABLE).exists():
        reload_raw_table(staged, warehouse)
    return reload_raw_table(staged, warehouse).select("file_name", *TRIP_SCHEMA.names)


def load_trips_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    first_run_at: datetime = MID_YEAR,
) -> DataFrame:
    """Load each staged file exactly once, and return the raw table's files with their load run.

    The first run loads the files that landed before ``first_run_at``. Further runs follow until no new
    files are found.
    """
    (staged, listing), warehouse = read_staged_with_listing(
        spark, data_dir, landing_dir
    ), Warehouse(spark, warehouse_dir)
    load_new_files(staged, warehouse, first_run_at, listing)
    while load_new_files(staged, warehouse, listing=listing):
        if landing_dir:
            staged, listing = read_staged_with_listing(spark, data_dir, landing_dir)
    return loaded_files(warehouse)


def repair_staged_times(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Write a copy of the staged trips with corrected timestamps, and report the epoch units detected.

    A value in seconds or milliseconds falls in January 1970 when read as microseconds, so cleaning would drop
    the trip. The unit is inferred per value because a single file may mix units.
    """
    staged = _read_staged_trips(spark, data_dir, landing_dir).withColumn(
        "unit", infer_epoch_unit(PICKUP_COLUMN)
    )
    repaired = staged.withColumns(
        {
            column: from_epoch_inferred_unit(column)
            for column in (PICKUP_COLUMN, DROPOFF_COLUMN)
        }
    )
    stored = (
        Warehouse(spark, warehouse_dir).table("raw.repaired_trips").replace(repaired)
    )
    outside_year_count = count_if(~in_year(PICKUP_COLUMN, year)).alias(
        f"outside_{year}"
    )
    return stored.groupBy("file_name", "unit").agg(
        *pickup_range_aggregates(), outside_year_count
    )


def preview_raw_trips(
    spark: SparkSession, data_dir: str, *, rows: int = 20
) -> DataFrame:
    """Return a few raw trips for spot-checking a load."""
    return (
        read_input(spark, data_dir, "raw_trips").select(TRIP_SCHEMA.names).limit(rows)
    )


def _read_staged_trips(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> DataFrame:
    return (
        read_landing(spark, landing_dir)
        if landing_dir
        else read_input(spark, data_dir, "staged_trips")
    )


def _summarise_files(raw: DataFrame) -> DataFrame:
    return raw.groupBy("file_name", "load_run").agg(
        *pickup_range_aggregates(), rounded_sum("total_amount").alias("total_amount")
    )

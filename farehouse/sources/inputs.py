"""Readers for the input tables. Each table is a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from farehouse.sources.folders import Folder
from farehouse.sources.schemas import INPUT_SCHEMAS, STAGED_TRIP_COLUMNS, build_schema
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse

# Fallback tables for the inputs, used when a job's data folder is a warehouse.
INPUT_TO_TABLE = {
    "raw_trips": "raw.yellow_trips",
    "zone_lookup": "marts.dim_zone",
    "licensed_trips": "marts.trips_secure",
    "role_borough_map": "marts.role_borough_map",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in ``data_dir``."""
    return Folder(spark, input_path(data_dir, name)).exists()


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, falling back to the corresponding warehouse table."""
    if table := _find_stored_input(spark, data_dir, name):
        return (
            table.read()
            .withColumnRenamed("file_name", "source_file")
            .select(INPUT_SCHEMAS[name].names)
        )
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def input_query(
    spark: SparkSession, data_dir: str, name: str, live: bool = False
) -> str:
    """Return SQL that reads an input, for views. Stored tables are pinned to the current version unless ``live``."""
    if table := _find_stored_input(spark, data_dir, name):
        return (
            f"SELECT * FROM {Warehouse(spark, data_dir).live_view(INPUT_TO_TABLE[name])}"
            if live
            else table.as_sql()
        )
    return f"SELECT * FROM parquet.`{Folder(spark, input_path(data_dir, name)).path}`"


def input_fingerprint(spark: SparkSession, data_dir: str, name: str) -> int:
    """Hash an input's metadata to detect changes without reading any rows."""
    table = _find_stored_input(spark, data_dir, name)
    state = (
        f"{table.path} {table.version().number}"
        if table
        else Folder(spark, input_path(data_dir, name)).describe()
    )
    return int.from_bytes(hashlib.sha256(state.encode()).digest()[:7], "big")


def find_derived_table(spark: SparkSession, data_dir: str, name: str) -> Table | None:
    """Return a table derived from the raw trips if ``data_dir`` is a warehouse that materializes it, else None."""
    if has_input(spark, data_dir, "raw_trips"):
        return None
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.table(name)
        if warehouse.table(name).exists() and not warehouse.is_view(name)
        else None
    )


def read_landing(
    spark: SparkSession, folder: str, column_types: str | None = None
) -> DataFrame:
    """Recursively read the Parquet files in a landing folder with the ``staged_trips`` schema.

    Column names match case-insensitively. ``column_types`` overrides the types of columns stored differently,
    e.g. ``"passenger_count bigint, ratecodeid bigint"``. ``file_name`` is the path relative to the folder and
    ``staged_at`` is the file's modification time. Filtering on either prunes files without opening them.
    """
    type_overrides = StructType.fromDDL(column_types) if column_types else []
    types = STAGED_TRIP_COLUMNS | {
        field.name.lower(): field.dataType for field in type_overrides
    }
    return _load_landing_files(
        spark, spark.read.format("parquet").schema(build_schema(**types)), folder
    )


def list_landing(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name`` and ``staged_at`` of the landing files without opening them."""
    return _load_landing_files(spark, spark.read.format("binaryFile"), folder).select(
        "file_name", "staged_at"
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # By default, Spark ignores new files with a timestamp more than a week older than the latest file.
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a single-file path but accepts a glob that matches only that file.
    return reader.parquet(input_path(data_dir, f"{{{name}}}"))


def _find_stored_input(spark: SparkSession, data_dir: str, name: str) -> Table | None:
    if name not in INPUT_TO_TABLE or has_input(spark, data_dir, name):
        return None
    table = Warehouse(spark, data_dir).table(INPUT_TO_TABLE[name])
    return table if table.exists() else None


def _load_landing_files(
    spark: SparkSession, reader: DataFrameReader, folder: str
) -> DataFrame:
    depth = sum(bool(segment) for segment in Folder(spark, folder).path.split("/"))
    return reader.load(str(folder), recursiveFileLookup=True).selectExpr(
        f"regexp_replace(_metadata.file_path, '^([^/]+/+){{{depth}}}', '') AS file_name",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS staged_at",
        "*",
    )

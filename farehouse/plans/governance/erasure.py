"""Erasure of driver licenses from a warehouse and its table history, preserving the trip records."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from farehouse.operators.joins import union_all
from farehouse.plans.governance.access import LICENSE, SECURE_TABLE
from farehouse.plans.history.changes import LOG_TABLE
from farehouse.session import run_concurrently
from farehouse.sources.folders import Folder
from farehouse.sources.inputs import has_input, input_path
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import INPUT_SCHEMAS, STRING, build_schema
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FILES_TO_PURGE = "audit.files_to_purge"


def erase_licenses(warehouse: Warehouse, licenses: Sequence[str]) -> DataFrame:
    """Set the given licenses to null in every table, and expire the versions that contained them.

    The library never deletes files written by an earlier run. Files that still contain one of the licenses are
    no longer referenced by any readable version. They are returned and recorded in ``audit.files_to_purge`` for
    the storage owner to delete. Rerun the erasure afterwards to verify that none remain.
    """
    tables = [
        table for table in warehouse.all_tables() if _ever_had_license_column(table)
    ]
    run_concurrently(
        warehouse.spark,
        *(partial(_erase_from_table, table, licenses) for table in tables),
    )
    folders = [
        folder
        for table in tables
        if Folder(table.spark, folder := f"{table.path}/data").exists()
    ]
    files_to_purge = warehouse.table(FILES_TO_PURGE).replace(
        _find_files_with_licenses(warehouse.spark, folders, licenses)
    )
    if not files_to_purge.isEmpty():
        log.warning(
            "The erasure is complete only once the files in %s are removed.",
            FILES_TO_PURGE,
        )
    return files_to_purge


def erase_driver_license(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    licenses: Sequence[str] = ("DL-9999999",),
) -> DataFrame:
    """Erase licenses from the trips, their change log and all copies, and return the updated trips and log.

    All rows and all other values are preserved. A missing table is created by referencing the input files in
    place, so the licenses are never written to the warehouse's own files. For existing tables, check
    ``audit.files_to_purge`` afterwards. An interrupted run is safe to retry.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    trips = warehouse.table(SECURE_TABLE)
    changes = warehouse.table(LOG_TABLE)
    for table, name in ((trips, "licensed_trips"), (changes, "trip_changes")):
        table.create(
            INPUT_SCHEMAS[name],
            files=(
                input_path(data_dir, name) if has_input(spark, data_dir, name) else None
            ),
        )
    erase_licenses(warehouse, licenses)
    sources = {"table": trips, "log": changes}
    combined_df = union_all(
        table.read().withColumn("source", lit(source))
        for source, table in sources.items()
    )
    return combined_df.select(
        "source",
        "change_id",
        "committed_at",
        "branch_name",
        "op",
        *INPUT_SCHEMAS["licensed_trips"].names,
    )


def _ever_had_license_column(table: Table) -> bool:
    return any(LICENSE in version.columns for version in table.history())


def _erase_from_table(table: Table, licenses: Sequence[str]) -> None:
    """Erase licenses from one table, scanning its data files directly to cover past versions and deleted rows."""
    if _find_files_with_licenses(
        table.spark, table.readable_folders(), licenses
    ).isEmpty():
        return
    if table.exists():
        redacted_df = table.read().withColumn(
            LICENSE, when(~col(LICENSE).isin(*licenses), col(LICENSE))
        )
        # Keep the batch marker so that streams do not reprocess a batch. Other markers describe the old file layout.
        table.replace(
            redacted_df,
            marks={
                name: value
                for name, value in table.version().marks.items()
                if name == "batch"
            },
        )
    table.close_history()


def _find_files_with_licenses(
    spark: SparkSession, folders: Sequence[str], licenses: Sequence[str]
) -> DataFrame:
    if not folders:
        return create_literal_df(spark, build_schema(file_path=STRING))
    licenses_df = spark.read.schema(f"{LICENSE} string").parquet(
        *folders, recursiveFileLookup=True
    )
    return (
        licenses_df.filter(col(LICENSE).isin(*licenses))
        .select("_metadata.file_path")
        .distinct()
    )

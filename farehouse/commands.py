"""Operational commands for a persistent warehouse: refresh it from landing files, query it and roll back changes.

Unlike jobs, which read a directory of input tables, commands work on source files and persisted tables.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans import YEAR
from farehouse.plans.governance.access import GOVERNED_VIEW, SECURE_TABLE
from farehouse.plans.governance.attachment import POLICIES, role_guard, set_policies
from farehouse.plans.ingest.staged_files import load_new_files
from farehouse.plans.ingest.zones import HEADER_NAMES, publish_zones
from farehouse.plans.model.advance import refresh_warehouse
from farehouse.plans.model.build import build_from_raw
from farehouse.sources import event_logs
from farehouse.sources.csv_lines import parse_by_header, read_lines
from farehouse.sources.inputs import input_path, list_landing, read_input, read_landing
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import INT, STRING, ZONE, build_schema
from farehouse.sources.warehouse import Warehouse

HISTORY_SCHEMA = build_schema(
    version=INT, committed_at=STRING, action=STRING, metrics=STRING
)


def refresh(
    spark: SparkSession,
    warehouse_dir: str,
    landing_dir: str,
    zone_csv: str,
    *,
    column_types: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Load the zone CSV and new Parquet files from the landing directory, then rebuild all tables.

    ``column_types`` overrides the schema for columns that the files store with a different type, e.g.
    "passenger_count bigint". An interrupted refresh is safe to rerun.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_new_files(
        read_landing(spark, landing_dir, column_types),
        warehouse,
        listing=list_landing(spark, landing_dir),
    )
    zone_lines = parse_by_header(read_lines(spark, zone_csv), ZONE, HEADER_NAMES)
    zones = publish_zones(zone_lines, warehouse.table("raw.zones"))
    tables = build_from_raw(warehouse, zones.select(ZONE.names), year)
    warehouse.register()
    return tables


def advance(
    spark: SparkSession,
    warehouse_dir: str,
    landing_dir: str,
    *,
    column_types: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Incrementally load new landing files into a previously refreshed warehouse and return the key test results.

    Existing trip ids are preserved. An interrupted load is safe to rerun.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    listing = list_landing(spark, landing_dir)
    load_new_files(
        read_landing(spark, landing_dir, column_types), warehouse, listing=listing
    )
    return refresh_warehouse(warehouse, warehouse_dir, year)


def sql(
    spark: SparkSession, warehouse_dir: str, statement: str, *, role: str | None = None
) -> DataFrame:
    """Run a Spark SQL query on the stored tables, which it names as in marts.fct_trips.

    With a ``role``, every table obeys its policies under its own name; see ``govern``. The statement must then be
    a query, and can name neither files nor anything else in the catalog that is not of this warehouse.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if role is None:
        warehouse.register()
        return spark.sql(statement)
    governed_tables = warehouse.names_used()
    warehouse.register(*governed_tables, guard=role_guard(warehouse, role))
    if warehouse.table(SECURE_TABLE).exists():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {GOVERNED_VIEW} AS SELECT * FROM {SECURE_TABLE}"
        )
        governed_tables.append(GOVERNED_VIEW)
    _validate_query_tables(spark, statement, governed_tables)
    return spark.sql(statement)


def govern(
    spark: SparkSession, warehouse_dir: str, table: str, *, without: Sequence[str] = ()
) -> DataFrame:
    """Attach the "mask" and "rows" policies to a table, except those in ``without``, and read it as PUBLIC.

    Until its policies are set explicitly, a table containing licences has both.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    set_policies(warehouse, table, sorted(set(POLICIES) ^ set(without)))
    return warehouse.read(table, role_guard(warehouse, "PUBLIC"))


def history(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    """List the versions of a stored table, with the row metrics recorded by each load."""
    versions = Warehouse(spark, warehouse_dir).table(table).history()
    rows = [
        (
            version.number,
            version.committed_at,
            version.action,
            json.dumps(version.metrics),
        )
        for version in versions
    ]
    return create_literal_df(spark, HISTORY_SCHEMA, rows)


def restore(
    spark: SparkSession, warehouse_dir: str, table: str, *, version: int | None = None
) -> DataFrame:
    """Restore a table to an earlier version, by default the one before its last change."""
    Warehouse(spark, warehouse_dir).table(table).restore(version)
    return history(spark, warehouse_dir, table)


def export_usage(
    spark: SparkSession, event_log_dir: str, usage_dir: str, *, account_id: int = 1
) -> DataFrame:
    """Export Spark event logs to a new directory of input tables for the usage jobs and return the metering table."""
    events = event_logs.read_events(spark, event_log_dir)
    event_logs.statements(events, account_id).write.parquet(
        input_path(usage_dir, "query_history")
    )
    event_logs.build_metering(events, account_id).write.parquet(
        input_path(usage_dir, "warehouse_metering")
    )
    return read_input(spark, usage_dir, "warehouse_metering")


def _validate_query_tables(
    spark: SparkSession, statement: str, allowlist: Sequence[str]
) -> None:
    """Check that the statement reads only allowlisted tables. Spark's parser rejects non-query statements."""
    plan = (
        spark._jsparkSession.sessionState().sqlParser().parseQuery(statement).toString()
    )
    relations = {
        parts.lower().replace(", ", ".")
        for parts in re.findall(r"UnresolvedRelation \[([^\]]*)", plan)
    }
    # An unqualified name that is not in the catalog can only be a CTE defined by the statement itself.
    denied = [
        name
        for name in relations - set(allowlist)
        if not name.isidentifier() or spark.catalog.tableExists(name)
    ]
    if denied or "UnresolvedIdentifier" in plan:
        raise PermissionError(
            "A role can read only the tables and views of the warehouse, by name"
        )


COMMANDS = (refresh, advance, sql, govern, history, restore, export_usage)

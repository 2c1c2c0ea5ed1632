"""Staging layer: validation rules and derived columns for raw trips.

Rules and columns are defined in SQL so that the DataFrame code and the staging view share one definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from farehouse.functions.numbers import round_half_away_sql
from farehouse.functions.text import matching_condition_names
from farehouse.functions.times import DAY_NAMES, seconds_between_sql
from farehouse.plans import YEAR
from farehouse.plans.model.intake import (
    summarise_deliveries,
    record_processed_deliveries,
)
from farehouse.sources.inputs import read_input
from farehouse.sources.schemas import DROPOFF_COLUMN, PICKUP_COLUMN, TRIP_SCHEMA
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse

STAGING_TABLE = "staging.trips_clean"

# In basis points. Floating-point error is removed from the amounts first, so that an exact half rounds up.
_TIP_SHARE_SQL = (
    "try_divide(rint(tip_amount * 1e6) / 1e4 * 1e4, rint(fare_amount * 1e6) / 1e4)"
)

STAGING_COLUMNS = (
    "vendorid",
    "ratecodeid",
    "payment_type",
    "pulocationid",
    "dolocationid",
    "store_and_fwd_flag",
    f"{PICKUP_COLUMN} AS pickup_at",
    f"{DROPOFF_COLUMN} AS dropoff_at",
    f"date({PICKUP_COLUMN}) AS pickup_date",
    f"hour({PICKUP_COLUMN}) AS pickup_hour",
    f"get(array{tuple(DAY_NAMES)}, weekday({PICKUP_COLUMN})) AS pickup_dow",
    "nullifzero(passenger_count) AS passenger_count",
    "trip_distance",
    f"{seconds_between_sql(PICKUP_COLUMN, DROPOFF_COLUMN)} / 60 AS trip_duration_min",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    f"{round_half_away_sql(_TIP_SHARE_SQL)} / 100 AS tip_pct",
)


def validity_rules(year: int) -> dict[str, Column]:
    """Return the validation predicates, keyed by rule name. A rule that evaluates to null counts as failed."""
    return {name: expr(rule) for name, rule in _validity_rules_sql(year).items()}


def is_valid(year: int) -> Column:
    """Return a predicate for raw trips that pass all validation rules."""
    return expr(" AND ".join(_validity_rules_sql(year).values()))


def stage_trips(raw: DataFrame, year: int = YEAR) -> DataFrame:
    """Filter to valid trips and derive date parts, duration and tip percentage. Zero passengers becomes null."""
    return raw.filter(is_valid(year)).selectExpr(*STAGING_COLUMNS)


def staging_query(raw_table_name: str, year: int = YEAR) -> str:
    """Return the SQL equivalent of :func:`stage_trips` for the given table."""
    return f"SELECT {', '.join(STAGING_COLUMNS)} FROM {raw_table_name} WHERE {' AND '.join(_validity_rules_sql(year).values())}"


def read_clean_trips(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Derive the staging rows lazily from the raw input. Column pruning limits the scan to what a job uses."""
    return stage_trips(read_input(spark, data_dir, "raw_trips"), year)


def publish_staging(
    table: Table, raw: DataFrame, year: int = YEAR, deliveries: DataFrame | None = None
) -> DataFrame:
    """Replace the staging table and record its ``deliveries``, which are computed from ``raw`` if omitted."""
    deliveries = summarise_deliveries(raw) if deliveries is None else deliveries
    return table.replace(
        stage_trips(raw, year), marks=record_processed_deliveries(table, deliveries)
    )


def clean_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Build the staging table: drop invalid raw trips and derive the columns needed downstream.

    Duplicates, unknown codes and missing zones are kept so that the audits can report them.
    """
    table = Warehouse(spark, warehouse_dir).table(STAGING_TABLE)
    return publish_staging(table, read_input(spark, data_dir, "raw_trips"), year)


def quarantine_dropped_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Write invalid trips to a quarantine table, each with all the rules it failed.

    Together, staging and this table contain every raw row exactly once.
    """
    failed_rules = matching_condition_names(
        {name: ~rule.eqNullSafe(True) for name, rule in validity_rules(year).items()}
    )
    invalid_trips = read_input(spark, data_dir, "raw_trips").filter(
        ~is_valid(year).eqNullSafe(True)
    )
    quarantined = invalid_trips.select(
        failed_rules.alias("broken_rules"), "source_file", *TRIP_SCHEMA.names
    )
    return (
        Warehouse(spark, warehouse_dir)
        .table("audit.dropped_trips")
        .replace(quarantined)
    )


def _validity_rules_sql(year: int) -> dict[str, str]:
    return {
        "distance": "trip_distance > 0",
        "fare": "fare_amount >= 0",
        "total": "total_amount >= 0",
        "duration": f"{DROPOFF_COLUMN} > {PICKUP_COLUMN}",
        "window": f"{PICKUP_COLUMN} >= TIMESTAMP_NTZ '{year:04d}-01-01' AND {PICKUP_COLUMN} < TIMESTAMP_NTZ '{year + 1:04d}-01-01'",
    }

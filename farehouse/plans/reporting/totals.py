"""Additive aggregates of the fact table that feed the zone reports and the dashboard.

The reporting tables contain rounded sums and averages, which cannot be re-aggregated. The totals contain neither, and
store amounts in hundredths so that sums are exact. Their size depends on the calendar and zones, not on trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, month

from farehouse.functions.numbers import to_hundredths
from farehouse.operators.joins import lookup_join
from farehouse.plans.model.fact import FACT_TABLE, find_fact_table, read_facts
from farehouse.sources.inputs import find_derived_table
from farehouse.sources.warehouse import Warehouse

TOTALS_TABLE = "marts.trip_totals"
GROUP_KEYS = ("year", "month", "pickup_zone_id", "payment_type_id", "pickup_hour")
AMOUNT_COLUMNS = {
    "total_cents": "total_amount",
    "fare_cents": "fare_amount",
    "tip_cents": "tip_amount",
    "centimiles": "trip_distance",
}


def to_totals_rows(facts: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Project each fact row to the totals schema, taking year and month from the date dimension if one is given."""
    if dates is None:
        with_year_month = facts.withColumns(
            {"year": F.year("date_key"), "month": month("date_key")}
        )
    else:
        with_year_month = lookup_join(
            facts,
            dates.selectExpr("full_date AS date_key", "year", "month"),
            ["date_key"],
        )
    amounts = [
        to_hundredths(source).alias(name) for name, source in AMOUNT_COLUMNS.items()
    ]
    return with_year_month.select(*GROUP_KEYS, expr("1L AS trips"), *amounts)


def update_totals(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the totals. The refresh is incremental if the fact table has only been appended to."""
    fact_table = warehouse.table(FACT_TABLE)
    totals_table = warehouse.table(TOTALS_TABLE)
    latest_version = fact_table.version().number
    processed_version = totals_table.version().marks.get("fact_version", 0)
    if processed_version == latest_version:
        return totals_table.read()
    facts = fact_table.read(latest_version)
    if processed_version and all(
        fact_table.version(number).action == "append"
        for number in range(processed_version + 1, latest_version + 1)
    ):
        new_facts = facts.filter(
            col("load_run") > fact_table.version(processed_version).marks["load_run"]
        )
        totals_rows = totals_table.read().unionByName(to_totals_rows(new_facts))
    else:
        totals_rows = to_totals_rows(facts)
    aggregates = [F.sum(name).alias(name) for name in ("trips", *AMOUNT_COLUMNS)]
    return totals_table.replace(
        totals_rows.groupBy(*GROUP_KEYS).agg(*aggregates),
        marks={"fact_version": latest_version},
    )


def read_totals(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Return the stored totals if they are up to date, otherwise the facts projected to the totals schema."""
    fact_table = find_fact_table(spark, data_dir, year)
    totals_table = fact_table and find_derived_table(spark, data_dir, TOTALS_TABLE)
    if totals_table and totals_table.version().marks == {
        "fact_version": fact_table.version().number
    }:
        return totals_table.read()
    return to_totals_rows(read_facts(spark, data_dir, year))

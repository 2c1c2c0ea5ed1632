"""Build complete dashboard pages using only the three stored reporting tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays, month

from farehouse.functions.numbers import safe_divide
from farehouse.operators.joins import union_all
from farehouse.plans import YEAR
from farehouse.plans.model.build import get_or_build_dimensions
from farehouse.plans.model.dimensions import PAYMENT_TYPES
from farehouse.plans.model.fact import FACT_TABLE, publish_fact
from farehouse.plans.reporting.tables import (
    DAILY_TABLE,
    SUMMARY_TABLE,
    ZONE_TABLE,
    are_reports_stale,
    publish_reports,
)
from farehouse.sources.inputs import read_input
from farehouse.sources.warehouse import Warehouse


def build_dashboard_page(
    warehouse: Warehouse,
    boroughs: Sequence[str] = (),
    months: Sequence[int] = (),
    payment_types: Sequence[int] = (),
) -> DataFrame:
    """Return all tiles of a page, filtered by the slicer selections. An empty selection applies no filter.

    A slicer applies only to tiles whose table has its column: day tiles filter only by month, zone tiles by borough.
    """

    def build_slicer_filter(column: Column, values: Sequence) -> Column:
        return column.isin(*values) if values else lit(True)

    daily, zones, summary = (
        warehouse.table(name).read()
        for name in (DAILY_TABLE, ZONE_TABLE, SUMMARY_TABLE)
    )
    daily = daily.filter(build_slicer_filter(month("trip_date"), months))
    zones = zones.filter(build_slicer_filter(col("borough"), boroughs))

    payment_codes = map_from_arrays(
        lit(list(PAYMENT_TYPES.codes.values())), lit(list(PAYMENT_TYPES.codes))
    )
    labels = {
        "month": col("month"),
        "hour": col("pickup_hour"),
        "payment": payment_codes[col("payment_type")],
    }
    summary = summary.filter(
        build_slicer_filter(col("borough"), boroughs)
        & build_slicer_filter(labels["month"], months)
    )
    summary = summary.filter(build_slicer_filter(labels["payment"], payment_types))
    tiles = map_from_arrays(
        lit(["total", *labels]),
        array(lit(None), *labels.values()).cast("array<string>"),
    )
    aggregates = [F.sum(name).alias(name) for name in ("trips", "revenue")]
    tip_rate = safe_divide(100 * F.sum("tips"), F.sum("fares")).alias("tip_rate_pct")

    tile_dfs = [
        zones.selectExpr(
            "'zone' AS tile", "borough", "zone_name AS label", "trips", "revenue"
        ),
        daily.selectExpr(
            "'day' AS tile", "string(trip_date) AS label", "trips", "revenue"
        ),
        summary.select("*", explode(tiles).alias("tile", "label"))
        .groupBy("tile", "label")
        .agg(*aggregates, tip_rate),
    ]
    return union_all(tile_dfs)


def dashboard_from_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    boroughs: Sequence[str] = ("Aldermoor", "Corvenna"),
    months: Sequence[int] = (4, 5, 6),
    payment_types: Sequence[int] = (1, 2),
    year: int = YEAR,
) -> DataFrame:
    """Return the unfiltered and filtered dashboard pages from the reporting tables.

    The star schema is built first if it is missing, and the reporting tables if they are missing or stale.
    After that, the cost of a page is independent of the number of trips.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    fact_table = warehouse.table(FACT_TABLE)
    if not fact_table.exists():
        publish_fact(fact_table, read_input(spark, data_dir, "raw_trips"), year)
    if are_reports_stale(warehouse) or not warehouse.table(DAILY_TABLE).exists():
        publish_reports(
            {
                "fct_trips": fact_table.read(),
                **get_or_build_dimensions(warehouse, data_dir, year),
            },
            warehouse,
            year,
        )
    pages = {
        "all": build_dashboard_page(warehouse),
        "sliced": build_dashboard_page(warehouse, boroughs, months, payment_types),
    }
    return union_all(
        tiles.select(lit(name).alias("page"), "*") for name, tiles in pages.items()
    )

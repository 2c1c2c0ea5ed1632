"""Audits that explain trip count and revenue discrepancies between the raw table and the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from farehouse.functions.numbers import (
    to_hundredths,
    coalesce_zero,
    round_half_away,
    rounded_sum,
)
from farehouse.functions.times import days_in_year, in_year, month_start
from farehouse.operators.data_tests import expect_rows
from farehouse.operators.joins import lookup_join, union_all
from farehouse.plans import YEAR
from farehouse.plans.model.dimensions import (
    CODE_DIMENSIONS,
    PAYMENT_TYPES,
    build_dimensions,
    join_zones,
)
from farehouse.plans.model.fact import to_fact_rows, read_facts, get_or_build_fact
from farehouse.plans.model.staging import is_valid, stage_trips
from farehouse.plans.reporting.tables import REPORT_TABLES, publish_reports
from farehouse.session import checkpoint_result
from farehouse.sources.inputs import read_input
from farehouse.sources.schemas import BIGINT, DROPOFF_COLUMN, PICKUP_COLUMN, TRIP_SCHEMA
from farehouse.sources.warehouse import Warehouse

ZONE_KEYS = ["pickup_zone_id", "dropoff_zone_id"]

# The charges that should add up to a trip's total.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# For each table, the columns that count the clean trips it is expected to exclude, one per reason.
LOSS_COLUMNS_BY_TABLE = {
    "fct_trips": (),
    "bi_daily_trips": (),
    "bi_zone_revenue": ("lost_to_zone",),
    "bi_trip_summary": ("lost_to_zone", "lost_to_payment"),
}


def fact_orphan_keys(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """List foreign keys that are null or missing from their dimension, with the affected trips and revenue.

    The key tests cover only the pickup zone. This audit covers both zones and the three code dimensions, so
    one trip can be counted under several keys.
    """
    facts = read_facts(spark, data_dir, year)
    zone_ids = read_input(spark, data_dir, "zone_lookup").select("zone_id")
    dimension_keys = {key: zone_ids.toDF(key) for key in ZONE_KEYS}
    dimension_keys |= {
        dim.key: dim.rows(spark).select(dim.key) for dim in CODE_DIMENSIONS
    }
    for key, values in dimension_keys.items():
        facts = lookup_join(
            facts, values.withColumn(f"has_{key}", lit(True)), [key], "left"
        )

    # Most trips have no orphan keys, so filter them out before exploding to one row per key.
    is_orphan = {key: col(f"has_{key}").isNull() for key in dimension_keys}
    checks = [
        struct(
            lit(key).alias("foreign_key"),
            col(key).alias("key_value"),
            condition.alias("is_orphan"),
        )
        for key, condition in is_orphan.items()
    ]
    return (
        facts.filter(greatest(*is_orphan.values()))
        .select("total_amount", inline(array(checks)))
        .filter("is_orphan")
        .groupBy("foreign_key", "key_value")
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    )


def report_totals_check(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Reconcile the stored fact and reporting tables with the clean trips, accounting for expected exclusions.

    The zone table excludes trips with an unmatched zone, and the summary also excludes those with an unmatched
    payment type. A table is ``balanced`` if these exclusions explain the whole difference, so a stale table
    is not. Missing tables are built first.
    """
    raw = read_input(spark, data_dir, "raw_trips")
    zones = read_input(spark, data_dir, "zone_lookup")
    warehouse = Warehouse(spark, warehouse_dir)
    facts = get_or_build_fact(raw, warehouse, year)
    if not all(warehouse.table(name).exists() for name in REPORT_TABLES):
        publish_reports(
            {"fct_trips": facts, **build_dimensions(zones, year)}, warehouse, year
        )
    reports = {
        name.removeprefix("marts."): warehouse.table(name).read()
        for name in REPORT_TABLES
    }
    expect_rows(reports["bi_daily_trips"], "bi_daily_trips", at_most=days_in_year(year))

    has_zone = col("zone_id").isNotNull()
    has_payment = col(PAYMENT_TYPES.key).isin(*PAYMENT_TYPES.codes).eqNullSafe(True)
    clean_totals = join_zones(
        to_fact_rows(stage_trips(raw, year)),
        zones,
        "pickup_zone_id",
        "left",
        zone_id="zone_id",
    ).agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        count_if(~has_zone).alias("lost_to_zone"),
        count_if(has_zone & ~has_payment).alias("lost_to_payment"),
    )
    clean_totals = checkpoint_result(clean_totals)
    tables = {
        "fct_trips": facts.selectExpr(
            "count(*) AS trips", "sum(total_amount) AS revenue"
        ),
        **reports,
    }

    # For each table, union its actual totals with the clean trip count and its expected exclusions.
    total_dfs = []
    for name, loss_columns in LOSS_COLUMNS_BY_TABLE.items():
        table_name = lit(name).alias("table_name")
        total_dfs.append(tables[name].select(table_name, "trips", "revenue"))
        total_dfs.append(
            clean_totals.select(
                table_name, col("trips").alias("clean_trips"), *loss_columns
            )
        )
    metrics = "trips", "revenue", "lost_to_zone", "lost_to_payment", "clean_trips"
    table_totals = (
        union_all(total_dfs)
        .groupBy("table_name")
        .agg(*[coalesce_zero(F.sum(name)).alias(name) for name in metrics])
    )
    is_balanced = F.expr("trips + lost_to_zone + lost_to_payment = clean_trips")
    return table_totals.withColumn("balanced", is_balanced).drop("clean_trips")


def fare_component_audit(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Report by vendor and month how often, and by how many cents, totals differ from the sum of their charges.

    Positive and negative differences are aggregated separately so that they cannot cancel out. Null charges
    count as zero.
    """
    difference = col("total_amount") - sum(
        coalesce_zero(charge) for charge in CHARGE_COLUMNS
    )
    gap_cents = col("gap")
    return (
        read_input(spark, data_dir, "raw_trips")
        .filter(is_valid(year))
        .withColumn("gap", round_half_away(to_hundredths(difference)).cast(BIGINT))
        .groupBy("vendorid", month_start(PICKUP_COLUMN).alias("month"))
        .agg(
            count("*").alias("trips"),
            count_if(gap_cents > 0).alias("over_trips"),
            count_if(gap_cents < 0).alias("under_trips"),
            F.sum(greatest(gap_cents, lit(0))).alias("over_cents"),
            F.sum(greatest(-gap_cents, lit(0))).alias("under_cents"),
        )
    )


def match_reversed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to the trips they reverse. Cleaning drops the refund but keeps the trip's revenue.

    Matching uses a single aggregation rather than a self-join, so duplicates cause no fan-out.
    """
    total = col("total_amount")
    return (
        read_input(spark, data_dir, "raw_trips")
        .filter(total != 0)
        .groupBy(_trip_match_keys())
        .agg(
            count_if(total < 0).alias("reversals"),
            count_if(total > 0).alias("originals"),
        )
        .filter("reversals > 0")
        .withColumn("matched", least("reversals", "originals"))
    )


def net_daily_revenue(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Compute daily revenue net of duplicate records and refunds.

    ``reported`` is the revenue in the daily table. ``resent`` is the portion from duplicates, which match an
    earlier record on all trip columns. Each distinct reversal cancels one ride; ``refunded`` is the revenue
    of those rides, and ``net`` is the remainder.
    """
    is_reversal = in_year(PICKUP_COLUMN, year) & (col("total_amount") < 0)
    deduplicated = (
        read_input(spark, data_dir, "raw_trips")
        .filter(is_valid(year) | is_reversal)
        .groupBy(TRIP_SCHEMA.names)
        .count()
    )
    ride_count = count_if(~is_reversal)
    record_count = F.sum(when(~is_reversal, col("count")))
    match_groups = deduplicated.groupBy(_trip_match_keys()).agg(
        record_count.alias("records"),
        ride_count.alias("rides"),
        least(ride_count, count_if(is_reversal)).alias("reversed"),
    )
    count_exprs = {
        "reported": "records",
        "resent": "records - rides",
        "refunded": "reversed",
        "net": "rides - reversed",
    }
    revenue_sums = [
        rounded_sum(col("amount") * F.expr(expr)).alias(name)
        for name, expr in count_exprs.items()
    ]
    by_day = match_groups.filter("rides > 0").groupBy(
        col("pickup_at").cast("date").alias("trip_date")
    )
    return by_day.agg(F.sum("rides").alias("rides"), *revenue_sums)


def _trip_match_keys() -> list[Column]:
    """Return the grouping keys shared by a trip record, its duplicates and its reversal."""
    return [
        col("vendorid"),
        col(PICKUP_COLUMN).alias("pickup_at"),
        col(DROPOFF_COLUMN).alias("dropoff_at"),
        col("pulocationid"),
        col("dolocationid"),
        F.abs("total_amount").alias("amount"),
    ]

"""The five dimensions of the star schema: date, zone, rate code, payment type and vendor."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    lit,
    month,
    monthname,
    quarter,
    weekofyear,
)

from farehouse.functions.numbers import coalesce_zero
from farehouse.functions.times import day_name, days_in_year, is_weekend
from farehouse.operators.data_tests import expect_rows
from farehouse.operators.joins import lookup_join, union_all
from farehouse.plans import YEAR
from farehouse.plans.model.staging import read_clean_trips
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import BIGINT, STRING, build_schema
from farehouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CodeDimension:
    """A small, static lookup dimension. ``source`` is the trip column that holds the code."""

    name: str
    source: str
    label: str
    codes: Mapping[int, str]

    @property
    def table(self) -> str:
        """The name of the dimension table."""
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        """The name of the join key shared by the dimension and the fact table."""
        return f"{self.name}_id"

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of the codes and their descriptions."""
        return create_literal_df(
            spark,
            build_schema(**{self.key: BIGINT, self.label: STRING}),
            self.codes.items(),
        )


# Codes reported by the taxi meters, with their descriptions.
RATE_CODES = CodeDimension(
    name="rate_code",
    source="ratecodeid",
    label="rate_code_desc",
    codes={
        1: "Standard rate",
        2: "JFK",
        3: "Newark",
        4: "Nassau or Westchester",
        5: "Negotiated fare",
        6: "Group ride",
        99: "Unknown",
    },
)
PAYMENT_TYPES = CodeDimension(
    name="payment_type",
    source="payment_type",
    label="payment_type_desc",
    codes={
        1: "Credit card",
        2: "Cash",
        3: "No charge",
        4: "Dispute",
        5: "Unknown",
        6: "Voided trip",
    },
)
VENDORS = CodeDimension(
    name="vendor",
    source="vendorid",
    label="vendor_name",
    codes={1: "Creative Mobile Technologies", 2: "VeriFone"},
)
CODE_DIMENSIONS = (RATE_CODES, PAYMENT_TYPES, VENDORS)
CARD_PAYMENT_TYPE = 1


def generate_calendar(spark: SparkSession, year: int = YEAR) -> DataFrame:
    """Generate the date dimension, one row per day. Uses ISO weeks, so the year's last days may be in week 1."""
    date_col = "full_date"
    days = spark.range(days_in_year(year), numPartitions=1)
    return days.select(
        date_add(lit(date(year, 1, 1)), col("id").cast("int")).alias(date_col)
    ).withColumns(
        {
            "year": F.year(date_col),
            "month": month(date_col),
            "month_name": monthname(date_col),
            "day_of_month": dayofmonth(date_col),
            "day_name": day_name(date_col),
            "is_weekend": is_weekend(date_col),
            "week_of_year": weekofyear(date_col),
            "quarter": quarter(date_col),
        }
    )


def build_dimensions(zones: DataFrame, year: int = YEAR) -> dict[str, DataFrame]:
    """Return the five dimension DataFrames, keyed by table name."""
    spark = zones.sparkSession
    code_dfs = {dim.table: dim.rows(spark) for dim in CODE_DIMENSIONS}
    return {"dim_zone": zones, "dim_date": generate_calendar(spark, year), **code_dfs}


def join_zones(
    trips: DataFrame, zones: DataFrame, key: str, how: str = "inner", **columns: str
) -> DataFrame:
    """Join trips to zones on ``key``. Each keyword argument maps an output column name to a zone column."""
    zone_lookup = zones.selectExpr(
        f"zone_id AS {key}",
        *[f"{source} AS {name}" for name, source in columns.items()],
    )
    return lookup_join(trips, zone_lookup, [key], how)


def build_code_dimensions(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Publish the rate code, payment type and vendor dimensions, and return the trip count per code.

    Unused codes have a count of 0. Codes missing from a dimension are reported by ``fact_orphan_keys`` instead.
    """
    code_dfs = {dim.table: dim.rows(spark).coalesce(1) for dim in CODE_DIMENSIONS}
    published_dfs = Warehouse(spark, warehouse_dir).replace_tables("marts", code_dfs)
    known_codes = union_all(
        published_dfs[dim.table]
        .toDF("code", "description")
        .withColumn("dimension", lit(dim.name))
        for dim in CODE_DIMENSIONS
    )
    trip_counts = (
        read_clean_trips(spark, data_dir, year)
        .groupBy([col(dim.source).alias(dim.name) for dim in CODE_DIMENSIONS])
        .count()
        .unpivot("count", None, "dimension", "code")
        .groupBy("dimension", "code")
        .agg(F.sum("count").alias("trips"))
    )
    return known_codes.join(trip_counts, ["dimension", "code"], "left").withColumn(
        "trips", coalesce_zero("trips")
    )


def build_date_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Publish the date dimension, and return it with the trip count per day.

    The dimension is published only if it has a row for every day of the year. The counts are not stored.
    """
    table = Warehouse(spark, warehouse_dir).table("marts.dim_date")
    days = table.replace(
        generate_calendar(spark, year),
        check=lambda df: expect_rows(df, "dim_date", exactly=days_in_year(year)),
    )
    counts = (
        read_clean_trips(spark, data_dir, year)
        .groupBy(col("pickup_date").alias("full_date"))
        .count()
    )
    return days.join(counts, "full_date", "left").select(
        *days.columns, coalesce_zero("count").alias("trips")
    )

"""Profile the raw trips and count how many are dropped during cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    first,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from farehouse.functions.numbers import coalesce_zero, percentage
from farehouse.functions.sketches import distinct_sketch, hash_or_null
from farehouse.functions.times import month_start
from farehouse.operators.joins import apply_bloom_filter, union_all
from farehouse.plans import YEAR
from farehouse.plans.ingest.staged_files import pickup_range_aggregates
from farehouse.plans.model.staging import STAGING_TABLE, is_valid, validity_rules
from farehouse.sources.inputs import find_derived_table, read_input
from farehouse.sources.schemas import (
    BIGINT,
    DOUBLE,
    DROPOFF_COLUMN,
    PICKUP_COLUMN,
    TRIP_SCHEMA,
    TRIP_COLUMNS,
)


def profile_defects(raw: DataFrame, year: int = YEAR) -> DataFrame:
    """Count the trips with each known defect in one scan. Return a row of counts and a row of percentages."""
    rules = validity_rules(year)
    defects = {
        "zero_or_neg_distance": ~rules["distance"],
        "negative_fare": ~rules["fare"],
        "negative_total": ~rules["total"],
        "zero_or_null_passengers": coalesce_zero("passenger_count") == 0,
        "dropoff_before_pickup": ~rules["duration"],
        "pickup_outside_window": ~rules["window"],
    }
    counts = raw.agg(
        count("*").alias("total_rows"),
        *[count_if(condition).alias(name) for name, condition in defects.items()],
    )
    percentages = {"total_rows": lit(100.0)} | {
        name: percentage(name, "total_rows") for name in defects
    }
    is_count = col("metric") == "count"
    metric_rows = counts.select(
        explode(lit(["count", "pct_of_total"])).alias("metric"), "*"
    )
    return metric_rows.withColumns(
        {
            name: when(is_count, col(name)).otherwise(pct)
            for name, pct in percentages.items()
        }
    )


def reconcile_row_counts(
    raw: DataFrame, staged: DataFrame, count_expr: str = "count(*)"
) -> DataFrame:
    """Return one row with the raw and staging trip counts and their difference.

    For pre-aggregated inputs, set ``count_expr`` to the SQL aggregate that yields their trip count.
    """
    counts = union_all(
        [
            raw.selectExpr(f"{count_expr} AS total_trips"),
            staged.selectExpr(f"{count_expr} AS clean_trips"),
        ]
    )
    return (
        counts.agg(*[F.sum(name).alias(name) for name in counts.columns])
        .withColumn("dropped_trips", expr("total_trips - clean_trips"))
        .withColumn("pct_dropped", percentage("dropped_trips", "total_trips"))
    )


def raw_quality_profile(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Count the raw trips with each known defect, to show why each cleaning rule is needed.

    The result has a row of counts and a row of percentages. A trip can have several defects. Nulls count as
    a defect only in ``passenger_count``.
    """
    return profile_defects(read_input(spark, data_dir, "raw_trips"), year)


def reconcile_clean_trips(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Report how many raw trips are dropped during cleaning.

    Unlike in the profile, a trip is counted once however many rules it fails, and a null fails its rule.
    If the warehouse has a stored staging table, that table is counted, so stale data shows up in the result.
    """
    raw = read_input(spark, data_dir, "raw_trips")
    staging = find_derived_table(spark, data_dir, STAGING_TABLE)
    return reconcile_row_counts(
        raw, staging.read() if staging else raw.filter(is_valid(year))
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric trip column in one scan: null count, min, max and approximate distinct count."""
    numeric_columns = [
        name
        for name, data_type in TRIP_COLUMNS.items()
        if data_type in (BIGINT, DOUBLE)
    ]
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            (count("*") - count(f"{name}_hash")).alias("null_rows"),
            F.min(name).cast(DOUBLE).alias("min_value"),
            F.max(name).cast(DOUBLE).alias("max_value"),
            hll_sketch_estimate(distinct_sketch(f"{name}_hash")).alias(
                "approx_distinct"
            ),
        )
        for name in numeric_columns
    ]
    raw = read_input(spark, data_dir, "raw_trips").withColumns(
        {f"{name}_hash": hash_or_null(name) for name in numeric_columns}
    )
    return raw.agg(array(column_stats).alias("columns")).select(inline("columns"))


def raw_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which month each loaded file covers, and how many of its trips fall outside that month.

    A file's ``main_month`` is the month with the most pickups. Earlier rows are late-arriving data, and
    later rows suggest an incorrect meter clock.
    """
    month = col("month")
    row_count = col("row_count")
    raw = read_input(spark, data_dir, "raw_trips")
    monthly_stats = raw.groupBy(
        "source_file", month_start(PICKUP_COLUMN).alias("month")
    ).agg(*pickup_range_aggregates())
    main_month_window = Window.partitionBy("source_file").orderBy(
        month.isNull(), row_count.desc(), month
    )
    out_of_month_conditions = {
        "earlier_rows": month < col("fullest"),
        "later_rows": month > col("fullest"),
        "undated_rows": month.isNull(),
    }
    return (
        monthly_stats.withColumn("fullest", first(month).over(main_month_window))
        .groupBy("source_file")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.min("fullest").alias("main_month"),
            *[
                coalesce_zero(F.sum(when(condition, row_count))).alias(name)
                for name, condition in out_of_month_conditions.items()
            ],
        )
    )


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip records, within a file or across files.

    Duplicates are rare, so records are first counted by an 8-byte hash of the most selective columns. Only those
    that pass a Bloom filter of the duplicate hashes are then shuffled and compared on all trip columns.
    """
    record_hash = xxhash64(
        PICKUP_COLUMN, DROPOFF_COLUMN, "pulocationid", "dolocationid", "total_amount"
    )
    records = read_input(spark, data_dir, "raw_trips").withColumn(
        "record_hash", record_hash
    )
    duplicate_hashes = (
        records.groupBy("record_hash").count().filter("count > 1").select("record_hash")
    )
    return (
        apply_bloom_filter(records, duplicate_hashes, "record_hash")
        .groupBy(TRIP_SCHEMA.names)
        .agg(
            count("*").alias("copies"),
            count_distinct("source_file").alias("files"),
            F.min("staged_at").alias("first_staged_at"),
        )
        .filter("copies > 1")
    )

"""Load untyped records by field name, and check them for schema drift before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    map_keys,
    posexplode,
    transform,
    when,
)

from farehouse.functions.numbers import coalesce_zero
from farehouse.functions.text import concat_sorted_distinct
from farehouse.operators.joins import lookup_join, union_all
from farehouse.plans.ingest.staged_files import RAW_TABLE
from farehouse.session import materialize
from farehouse.sources.conversion import conform_to_schema
from farehouse.sources.inputs import read_input
from farehouse.sources.json_records import parse_records, with_payload_fields
from farehouse.sources.schemas import RAW_TRIP_SCHEMA, TRIP_SCHEMA
from farehouse.sources.warehouse import Warehouse


def load_trips_by_name(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw table, matching field names case-insensitively and skipping invalid records.

    The loaded and skipped record counts for each file are written to ``audit.record_loads``.
    """
    records = read_input(spark, data_dir, "staged_records")
    warehouse = Warehouse(spark, warehouse_dir)
    valid_records = parse_records(records, TRIP_SCHEMA).filter(col("reason").isNull())
    raw = warehouse.table(RAW_TABLE).replace(
        conform_to_schema(valid_records, RAW_TRIP_SCHEMA)
    )
    counts = _with_rows_loaded(
        records.groupBy("file_name").agg(count("*").alias("records")), raw
    )
    warehouse.table("audit.record_loads").replace(
        counts.withColumn("rows_skipped", expr("records - rows_loaded"))
    )
    return raw.select("file_name", "record_no", *TRIP_SCHEMA.names)


def load_rejected_records(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the records that a permissive load skips, with the rejection reason and invalid columns.

    The original payload is preserved so that it can be sent back to the vendor or repaired and reloaded.
    """
    parsed = parse_records(read_input(spark, data_dir, "staged_records"), TRIP_SCHEMA)
    rejected = parsed.filter("reason IS NOT NULL").select(
        "file_name", "record_no", "reason", "bad_columns", "payload"
    )
    return (
        Warehouse(spark, warehouse_dir)
        .table("audit.rejected_records")
        .replace(rejected)
    )


def load_files_all_or_nothing(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw table with only the fully valid files, and report each file's load status.

    A failed file loads no rows, so a corrected version can be delivered without creating duplicates. The
    report is written to ``audit.file_loads`` and identifies the first invalid record in each failed file.
    """
    records = read_input(spark, data_dir, "staged_records")
    warehouse = Warehouse(spark, warehouse_dir)
    # A file's status depends on all of its records. Materialize them to avoid parsing twice.
    parsed = materialize(
        parse_records(records, TRIP_SCHEMA).drop("payload", "bad_columns"),
        "parsed-records",
    )
    is_invalid = col("reason").isNotNull()
    failed_files = parsed.filter(is_invalid).select("file_name").distinct()
    accepted_records = lookup_join(parsed, failed_files, ["file_name"], "left_anti")
    raw = warehouse.table(RAW_TABLE).replace(
        conform_to_schema(accepted_records, RAW_TRIP_SCHEMA)
    )
    file_statuses = parsed.groupBy("file_name").agg(
        count("*").alias("records"),
        count_if(is_invalid).alias("bad_records"),
        F.min(when(is_invalid, col("record_no"))).alias("first_bad_record"),
        when(bool_or(is_invalid), "FAILED").otherwise("LOADED").alias("status"),
    )
    return warehouse.table("audit.file_loads").replace(
        _with_rows_loaded(file_statuses, raw)
    )


def staged_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and differently spelled fields in each delivered file, without loading it.

    A trip column is ``complete``, ``partial`` or ``missing`` depending on how many of the file's JSON objects
    contain it. Any other field is ``extra``. Loading by name would mask this drift with nulls.
    """
    # Each file has few distinct field lists, so aggregate them before exploding.
    parsed = with_payload_fields(read_input(spark, data_dir, "staged_records"))
    field_names = array_distinct(map_keys("fields")).alias("names")
    layouts = materialize(
        parsed.groupBy("file_name", field_names).count(), "field-layouts"
    )

    # If an object has several case variants of a field, count only the first.
    actual_fields = layouts.withColumn(
        "fields", transform("names", lambda name: lower(name))
    )
    actual_fields = actual_fields.select(
        "*", posexplode("names").alias("position", "spelling")
    ).selectExpr(
        "file_name",
        "fields[position] AS field",
        "spelling",
        "if(array_position(fields, fields[position]) = position + 1, count, 0) AS records",
    )
    # Add every trip column for each file, with the number of objects expected to contain it.
    object_count = when(col("names").isNotNull(), col("count")).otherwise(0)
    expected_fields = layouts.select(
        "file_name",
        explode(lit(TRIP_SCHEMA.names)).alias("field"),
        object_count.alias("expected"),
    )

    actual_count = coalesce_zero(F.sum("records"))
    expected_count = F.sum("expected")
    status = (
        when(expected_count.isNull(), "extra")
        .when(actual_count == 0, "missing")
        .when(actual_count == expected_count, "complete")
        .otherwise("partial")
    )
    by_field = union_all([actual_fields, expected_fields]).groupBy("file_name", "field")
    return by_field.agg(
        actual_count.alias("records"),
        concat_sorted_distinct("spelling").alias("spellings"),
        status.alias("status"),
    )


def _with_rows_loaded(file_stats: DataFrame, raw: DataFrame) -> DataFrame:
    loaded_counts = raw.groupBy("file_name").count()
    return file_stats.join(loaded_counts, "file_name", "left").select(
        *file_stats.columns, coalesce_zero("count").alias("rows_loaded")
    )

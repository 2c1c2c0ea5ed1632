"""Tests that trip IDs are gap-free, in pickup order, balanced across partitions and stable across retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, expr, spark_partition_id, udf

from farehouse.functions.times import MICROSECOND, SECOND, time_bucket_start
from farehouse.operators import numbering
from farehouse.operators.numbering import (
    add_row_numbers_by_time,
    sample_with_row_numbers,
)
from farehouse.plans.model.fact import FOREIGN_KEYS, build_fact_trips
from farehouse.session import materialize
from tests.support import (
    query_duckdb,
    assert_sampled_from,
    assert_same_rows,
    parse_timestamp,
    collect_rows,
)

ROWS = 30_000
NEW_YEAR = parse_timestamp("2024-01-01")

# Each distribution is a time unit and a SQL expression for the row's offset from NEW_YEAR in that unit.
TIME_DISTRIBUTIONS = {
    "scattered": (SECOND, "pmod(xxhash64(id), 31000000)"),
    "a third in one instant": (SECOND, "if(id % 3 = 0, 30000000, id * 1000)"),
    "all in one instant": (SECOND, "0"),
    "neighbouring microseconds": (MICROSECOND, "id % 3"),
}


def events(spark, distribution):
    unit, offset = TIME_DISTRIBUTIONS[distribution]
    df = spark.range(ROWS, numPartitions=5).withColumn(
        "time", time_bucket_start(expr(offset), unit, NEW_YEAR)
    )
    return materialize(df, "events")


def assert_numbered_in_order(numbered_df, first=1):
    rows = sorted(collect_rows(numbered_df))
    assert [number for number, _ in rows] == list(range(first, first + len(rows)))
    assert [time for _, time in rows] == sorted(time for _, time in rows)


@pytest.mark.parametrize("spread", TIME_DISTRIBUTIONS)
def test_row_numbers_follow_time_order_without_partition_skew(spark, spread):
    df = events(spark, spread)
    numbered_df = add_row_numbers_by_time(df, "time", "number", first=2**40)
    assert_numbered_in_order(numbered_df.select("number", "time"), first=2**40)
    assert_same_rows(numbered_df.drop("number"), df)
    assert (
        max(
            size
            for _, size in collect_rows(
                numbered_df.groupBy(spark_partition_id()).count()
            )
        )
        < ROWS / 4
    )


def test_block_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_BLOCK", 500)
    numbered_df = add_row_numbers_by_time(
        events(spark, "a third in one instant"), "time", "number"
    )
    assert_numbered_in_order(numbered_df.select("number", "time"))
    assert (
        max(
            size
            for _, size in collect_rows(
                numbered_df.groupBy(spark_partition_id()).count()
            )
        )
        < 1000
    )


def test_wide_rows_use_smaller_blocks_with_same_row_numbers(spark):
    narrow_df = events(spark, "a third in one instant")
    wide_df = narrow_df.withColumns(
        {f"amount_{index}": col("id") / (index + 1) for index in range(16)}
    )
    row_count_hint = 36_000_000
    numbered_df = add_row_numbers_by_time(
        wide_df, "time", "number", rows=row_count_hint
    )
    num_partitions = numbered_df.rdd.getNumPartitions()
    assert row_count_hint / num_partitions < 1_250_000
    assert (
        add_row_numbers_by_time(
            narrow_df, "time", "number", rows=row_count_hint
        ).rdd.getNumPartitions()
        < num_partitions
    )
    assert_same_rows(
        numbered_df.select("number", *narrow_df.columns),
        add_row_numbers_by_time(narrow_df, "time", "number"),
    )


def test_duplicates_without_source_file_get_unique_row_numbers(spark):
    df = events(spark, "neighbouring microseconds")
    assert_numbered_in_order(
        add_row_numbers_by_time(df.union(df), "time", "number").select("number", "time")
    )


def test_row_numbers_are_stable_across_task_retries(spark):
    @udf("bigint")
    def fail_first_attempt(value):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This attempt stands for a lost executor.")
        return value

    df = events(spark, "a third in one instant")
    retried_df = add_row_numbers_by_time(
        df.withColumn("id", fail_first_attempt("id")), "time", "number"
    )
    assert_same_rows(
        retried_df.withColumn("number", fail_first_attempt("number")),
        add_row_numbers_by_time(df, "time", "number"),
    )


@pytest.mark.parametrize("max_blocks", [numbering.MAX_BLOCKS, 10])
def test_sample_preserves_full_table_row_numbers(spark, monkeypatch, max_blocks):
    monkeypatch.setattr(numbering, "MAX_BLOCKS", max_blocks)
    df = events(spark, "a third in one instant")
    sample = collect_rows(sample_with_row_numbers(df, "time", "number", 400))
    assert len(sample) == 400
    assert_sampled_from(sample_with_row_numbers(df, "time", "number", 5), sample)
    assert_sampled_from(sample, add_row_numbers_by_time(df, "time", "number"))


def test_fact_table_contains_clean_trips_with_sequential_ids(spark, data_dir):
    fact_df = build_fact_trips(spark, data_dir)
    assert_numbered_in_order(fact_df.select("trip_id", "pickup_at"))
    trips_df = fact_df.drop("trip_id").withColumnsRenamed(
        {key: source for source, key in FOREIGN_KEYS.items()}
    )
    assert_same_rows(
        trips_df,
        query_duckdb(data_dir, f"SELECT {', '.join(trips_df.columns)} FROM clean"),
    )

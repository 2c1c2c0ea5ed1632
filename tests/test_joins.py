"""Tests that broadcast and salted lookup joins return the same rows as a regular join."""

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id, xxhash64

from farehouse.operators import joins
from farehouse.operators.joins import lookup_join
from farehouse.plans.analysis.routes import route_fare_outliers
from farehouse.plans.ingest.records import load_files_all_or_nothing
from farehouse.plans.quality.profiles import duplicate_trips
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    collect_rows,
)

ROWS = 6000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def rows(session):
    return session.range(ROWS, numPartitions=32).selectExpr(
        "id", "if(id % 2 = 0, 1, nullif(id % 41, 7)) AS key"
    )


@pytest.fixture
def lookup(session):
    return session.range(30).selectExpr("nullif(id % 25, 3) AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit, is_broadcast", [(2**20, True), (0, False)])
def test_broadcasts_only_small_lookups(
    monkeypatch, rows, lookup, how, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    joined_df = lookup_join(rows, lookup, ["key"], how)
    assert ("SortMergeJoin" not in get_query_plan(joined_df)) == is_broadcast
    assert_same_rows(joined_df, rows.join(lookup, "key", how))


def test_hot_key_is_spread_across_partitions(monkeypatch, rows, lookup):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    joined_df = lookup_join(rows, lookup, ["key"], "left_semi")
    hot_key_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == 1)
    )
    assert max(size for _, size in collect_rows(hot_key_counts_df)) < ROWS / 2 / 3


def test_only_hot_keys_are_salted(rows):
    keys_df = rows.selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert collect_rows(joins._find_hot_keys(keys_df, ["key"])) == [(-1, 22)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(rows):
    hashed_df = rows.withColumn("hash", xxhash64("id"))
    matched_ids = {
        key
        for key, *_ in collect_rows(
            joins.apply_bloom_filter(hashed_df, hashed_df.filter("id < 500"), "hash")
        )
    }
    assert set(range(500)) <= matched_ids and len(matched_ids) < 510


def test_duplicate_detection_avoids_explode_and_sort_merge_join(
    session, awkward, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    plan = get_query_plan(duplicate_trips(session, awkward))
    assert "Generate" not in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "job", [duplicate_trips, load_files_all_or_nothing, route_fare_outliers]
)
def test_jobs_with_unbounded_lookups_match_sql_when_salted(
    spark, awkward, monkeypatch, job
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    assert_matches_sql(job(spark, awkward), job, awkward)


def test_rejects_full_outer_join(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(rows, lookup, ["key"], "full")

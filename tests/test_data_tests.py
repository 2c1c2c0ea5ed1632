"""Column tests report failure counts by test type, and unmet expectations fail the job."""

import pytest

from farehouse.operators import joins
from farehouse.operators.data_tests import (
    ColumnTests,
    ExpectationError,
    expect_rows,
    run_data_tests,
)
from farehouse.session import materialize
from tests.support import assert_same_rows, measure_stage_metrics

PRIMARY_KEY_TESTS = [ColumnTests("keys", "id", unique=True, not_null=True)]


def total_shuffle_write_bytes(spark):
    """Return the cumulative shuffle bytes written by the session's tasks."""
    jvm_sc = spark.sparkContext._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    return jvm_sc.statusStore().executorSummary("driver").totalShuffleWrite()


def test_counts_failures_per_test_type(spark):
    tables = {
        "child": spark.sql(
            "SELECT explode(array(1, 1, 1, 2, 7, 7, 8, NULL, NULL, NULL, NULL)) AS parent_id"
        ),
        "parent": spark.sql("SELECT explode(array(1, 2, 2, NULL)) AS id"),
        "nothing": spark.range(0),
    }
    column_tests = [
        ColumnTests(
            "child", "parent_id", unique=True, not_null=True, listed_in=("parent", "id")
        ),
        ColumnTests("nothing", "id", not_null=True),
    ]
    expected = [
        ("child", "parent_id", "unique", 2, False),
        ("child", "parent_id", "not_null", 4, False),
        ("child", "parent_id", "relationships", 3, False),
        ("nothing", "id", "not_null", 0, True),
    ]
    assert_same_rows(run_data_tests(tables, column_tests), expected)


def test_valid_primary_key_is_checked_without_full_shuffle(spark):
    row_count = 500_000
    bytes_before = total_shuffle_write_bytes(spark)
    result_df = run_data_tests(
        {"keys": materialize(spark.range(row_count), "keys")}, PRIMARY_KEY_TESTS
    )
    assert_same_rows(
        result_df.select("test", "failures"), [("unique", 0), ("not_null", 0)]
    )
    assert 0 < total_shuffle_write_bytes(spark) - bytes_before < row_count


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
@pytest.mark.parametrize(("kind", "bits"), [("tinyint", 7), ("bigint", 63)])
def test_detects_all_duplicate_and_null_keys(
    spark, monkeypatch, kind, bits, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    ids = [
        *range(-100, 100),
        -65,
        -1,
        63,
        64,
        64,
        None,
        None,
        *[-(2**bits), 2**bits - 1] * 2,
    ]
    keys_df = spark.createDataFrame([(key,) for key in ids], f"id {kind}")
    assert_same_rows(
        run_data_tests({"keys": keys_df}, PRIMARY_KEY_TESTS).select("test", "failures"),
        [("unique", 6), ("not_null", 2)],
    )


def test_multiple_key_checks_share_stages_and_report_failures_separately(spark):
    ids_by_type = {
        "tinyint": [1, 2, 3],
        "smallint": [1, 1, 2, 2],
        "int": [0, 3, None, None, None],
        "bigint": [],
    }
    tables = {
        dtype: spark.createDataFrame([(key,) for key in keys], f"id {dtype}")
        for dtype, keys in ids_by_type.items()
    }
    result_df = run_data_tests(
        tables,
        [ColumnTests(dtype, "id", unique=True, not_null=True) for dtype in ids_by_type],
    )
    failures = {("smallint", "unique"): 2, ("int", "not_null"): 3}
    expected = [
        (dtype, test, failures.get((dtype, test), 0))
        for dtype in ids_by_type
        for test in ("unique", "not_null")
    ]
    metrics = measure_stage_metrics(
        spark,
        lambda: assert_same_rows(
            result_df.select("model", "test", "failures"), expected
        ),
    )
    assert 0 < metrics["stages"] <= 5


def test_all_null_key_fails_not_null_but_passes_unique(spark):
    keys_df = spark.range(3).selectExpr("nullif(id, id) AS id")
    assert_same_rows(
        run_data_tests({"keys": keys_df}, PRIMARY_KEY_TESTS).select("test", "failures"),
        [("unique", 0), ("not_null", 3)],
    )


@pytest.mark.parametrize(
    "expectation", [{"exactly": 0}, {"exactly": 4}, {"at_most": 2}]
)
def test_failed_expectation_reports_actual_row_count(spark, expectation):
    expect_rows(spark.range(3), "numbers", exactly=3, at_most=3)
    with pytest.raises(ExpectationError, match="numbers: expected .* found 3"):
        expect_rows(spark.range(3), "numbers", **expectation)

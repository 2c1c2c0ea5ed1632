"""Tests for loading untyped records. All payloads are synthetic, and some are intentionally malformed."""

import json
import re

from farehouse.plans.ingest.records import (
    load_files_all_or_nothing,
    load_rejected_records,
    load_trips_by_name,
)
from farehouse.plans.ingest.staged_files import RAW_TABLE
from farehouse.plans.model.incremental import append_fact_incremental
from farehouse.plans.model.staging import stage_trips
from farehouse.sources.inputs import read_input
from farehouse.sources.json_records import parse_records
from farehouse.sources.literals import create_literal_df
from farehouse.sources.schemas import STRING, TRIP_SCHEMA, build_schema
from tests.support import query_duckdb, assert_same_rows, get_query_plan, collect_rows


def assert_parsed(spark, column, expected):
    """Assert that each payload parses to its expected value in the given column."""
    records = create_literal_df(
        spark, build_schema(payload=STRING), [(payload,) for payload in expected]
    )
    assert (
        dict(
            collect_rows(parse_records(records, TRIP_SCHEMA).select("payload", column))
        )
        == expected
    )


def test_matches_only_full_top_level_field_names(spark):
    expected = {
        '{"VENDORID": 1}': 1,
        r'{"\u0056endorID": 2}': 2,
        '{"a,b": 9, "": 9, "x,vendorid": 9, "vendorid": 3}': 3,
        '{"vendorid": 4, "VendorID": 4, "vendorid": 4}': 4,
        '{"meter": {"vendorid": 9}, "vendorid ": 9}': None,
        json.dumps({"note": "x" * 100_000, "vendorid": 5}): 5,
    }
    assert_parsed(spark, "vendorid", expected)


def test_parses_integers_without_precision_loss(spark):
    values = {
        "9007199254740993": 2**53 + 1,
        '"9223372036854775807"': 2**63 - 1,
        "-2.5": -3,
        '"1e2"': 100,
        "0.49": 0,
    }
    assert_parsed(
        spark,
        "payment_type",
        {f'{{"payment_type": {text}}}': value for text, value in values.items()},
    )


def test_store_and_fwd_flag_accepts_any_value_as_string(spark):
    values = {'" y "': " y ", '""': "", "true": "true", "7": "7", "null": None}
    payloads = {
        f'{{"Store_and_fwd_flag": {text}}}': value for text, value in values.items()
    }
    assert_parsed(spark, "store_and_fwd_flag", payloads)
    assert_parsed(spark, "reason", dict.fromkeys(payloads))


def test_payload_must_be_single_valid_json_object(spark):
    invalid_payloads = [
        None,
        "",
        "null",
        "[{}]",
        '{"extra": 1',
        "{} x",
        "{},{}",
        "{},{}]",
        '{"extra": NaN}',
        '{"extra": 1,}',
    ]
    assert_parsed(
        spark,
        "reason",
        dict.fromkeys(invalid_payloads, "not_an_object") | {"{}": None, " {} \n": None},
    )


def test_every_record_is_loaded_or_rejected(spark, awkward, warehouse):
    key_columns = ["file_name", "record_no"]
    loaded_df = load_trips_by_name(spark, awkward, warehouse_dir=warehouse.root)
    rejected_df = load_rejected_records(spark, awkward, warehouse_dir=warehouse.root)
    expected_keys = query_duckdb(
        awkward, "SELECT file_name, record_no FROM staged_records"
    )
    assert_same_rows(
        loaded_df.select(key_columns).union(rejected_df.select(key_columns)),
        expected_keys,
    )
    audit_df = warehouse.table("audit.record_loads").read().filter("rows_skipped > 0")
    assert_same_rows(
        audit_df.select("file_name", "rows_skipped"),
        rejected_df.groupBy("file_name").count(),
    )


def test_strict_load_stores_only_fully_valid_files(spark, awkward, warehouse):
    permissive_df = load_trips_by_name(spark, awkward)
    load_files_all_or_nothing(spark, awkward, warehouse_dir=warehouse.root)
    strict_df = warehouse.table(RAW_TABLE).read().select(permissive_df.columns)
    assert_same_rows(strict_df, permissive_df.filter("file_name IN ('good', 'whole')"))


def test_reload_does_not_duplicate_incremental_fact_rows(spark, small, warehouse):
    for _ in range(2):
        loaded_df = load_trips_by_name(spark, small, warehouse_dir=warehouse.root)
        fact_df = append_fact_incremental(
            spark, warehouse.root, warehouse_dir=warehouse.root
        )
    assert fact_df.count() == stage_trips(loaded_df).count() > 0


def test_codegen_method_size_is_below_jit_limit(spark, small):
    valid_df = parse_records(
        read_input(spark, small, "staged_records"), TRIP_SCHEMA
    ).filter("reason IS NULL")
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", get_query_plan(valid_df, "codegen")
                ),
            )
        )
        < 8000
    )

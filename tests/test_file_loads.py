"""Tests for loading staged Parquet files: strict validation, full reloads and incremental loads."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farehouse.plans.ingest.staged_files import (
    LOADED_FILES,
    RAW_TABLE,
    load_new_files,
    load_trips_incremental,
    loaded_files,
    preview_raw_trips,
    reload_raw_table,
    reload_trips_forced,
    repair_staged_times,
    validate_staged_files,
)
from farehouse.sources.inputs import read_landing
from farehouse.sources.schemas import DROPOFF_COLUMN, PICKUP_COLUMN, TRIP_SCHEMA
from tests.support import (
    Stopped,
    query_duckdb,
    assert_sampled_from,
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    collect_rows,
)

NOON = parse_timestamp("2024-03-10 12:00")
NOON_MICROS = 1_710_072_000_000_000


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def write_landing_file(folder, name, **columns):
    """Write a Parquet file with a subset of trip columns, using vendor-style names and types."""
    pq.write_table(pa.table(columns), folder / name)


def stored(warehouse, *columns):
    return warehouse.table(RAW_TABLE).read().select(*columns)


def test_column_names_match_case_insensitively(spark, landing, warehouse):
    vendor_ids = pa.array([2], pa.int32())
    write_landing_file(
        landing,
        "a.parquet",
        Airport_fee=[1.75],
        VendorID=vendor_ids,
        RatecodeID=[2.5],
        unknown_fee=[9.0],
    )
    reload_raw_table(read_landing(spark, landing), warehouse)
    loaded_df = stored(
        warehouse, "file_name", "vendorid", "ratecodeid", "airport_fee", "extra"
    )
    assert collect_rows(loaded_df) == [("a.parquet", 2, 3, 1.75, None)]


def test_epoch_micros_and_timestamps_load_identically(spark, landing, warehouse):
    write_landing_file(landing, "numbers.parquet", **{PICKUP_COLUMN: [NOON_MICROS]})
    write_landing_file(landing, "timestamps.parquet", **{PICKUP_COLUMN: [NOON]})
    reload_raw_table(read_landing(spark, landing), warehouse)
    assert collect_rows(stored(warehouse, PICKUP_COLUMN)) == [(NOON,), (NOON,)]


def test_loads_other_column_types_with_schema_override(spark, landing, warehouse):
    write_landing_file(landing, "a.parquet", passenger_count=[3], fare_amount=["12.50"])
    reload_raw_table(
        read_landing(spark, landing, "Passenger_Count bigint, fare_amount string"),
        warehouse,
    )
    assert collect_rows(stored(warehouse, "passenger_count", "fare_amount")) == [
        (3, 12.5)
    ]


@pytest.mark.parametrize(
    "misfit",
    [
        {PICKUP_COLUMN: [2**62]},
        {DROPOFF_COLUMN: [-(2**62)]},
        {"passenger_count": [1e19]},
    ],
)
def test_out_of_range_value_is_reported_and_aborts_entire_load(
    spark, empty, landing, warehouse, misfit
):
    write_landing_file(landing, "good.parquet", vendorid=[1])
    reload_trips_forced(spark, empty, warehouse_dir=warehouse.root, landing_dir=landing)
    write_landing_file(landing, "bad.parquet", **misfit)
    validation_df = validate_staged_files(spark, empty, landing_dir=landing)
    assert dict(collect_rows(validation_df.select("file_name", "bad_rows"))) == {
        "good.parquet": 0,
        "bad.parquet": 1,
    }
    with pytest.raises(Exception, match=f"Cannot load into {next(iter(misfit))}"):
        reload_trips_forced(
            spark, empty, warehouse_dir=warehouse.root, landing_dir=landing
        )
    assert collect_rows(stored(warehouse, "file_name")) == [("good.parquet",)]


def test_reload_records_pickup_range_that_reveals_wrong_epoch_units(
    spark, landing, warehouse
):
    write_landing_file(
        landing, "a.parquet", **{PICKUP_COLUMN: [NOON_MICROS, NOON_MICROS // 1000]}
    )
    reload_raw_table(read_landing(spark, landing), warehouse)
    metrics = warehouse.table(RAW_TABLE).version().metrics
    assert (
        metrics["row_count"],
        metrics["first_pickup"][:7],
        metrics["last_pickup"],
    ) == (2, "1970-01", str(NOON))


def test_repair_infers_pickup_and_dropoff_units_independently(
    spark, empty, landing, warehouse
):
    write_landing_file(
        landing,
        "a.parquet",
        **{
            PICKUP_COLUMN: [NOON_MICROS // 10**6, 2**62],
            DROPOFF_COLUMN: [NOON_MICROS // 1000, None],
        },
    )
    repair_staged_times(spark, empty, warehouse_dir=warehouse.root, landing_dir=landing)
    assert_same_rows(
        warehouse.table("raw.repaired_trips")
        .read()
        .select(PICKUP_COLUMN, DROPOFF_COLUMN),
        [(NOON, NOON), (None, None)],
    )


def test_each_file_is_loaded_once(spark, landing, warehouse):
    def load():
        return load_new_files(read_landing(spark, landing), warehouse)

    assert load() == 0
    write_landing_file(landing, "first file.parquet", vendorid=[1, 1])
    assert (load(), load()) == (1, 0)
    write_landing_file(landing, "second.parquet", vendorid=[1, 2])
    assert (load(), load()) == (1, 0)
    assert_same_rows(
        stored(warehouse, "load_run", "vendorid"), [(1, 1), (1, 1), (2, 1), (2, 2)]
    )
    assert_same_rows(
        loaded_files(warehouse).select("load_run", "row_count"), [(1, 2), (2, 2)]
    )


def test_incremental_load_tracks_files_by_path_and_allows_empty_files(
    spark, empty, landing, warehouse
):
    for month in ("month=1", "month=2"):
        (landing / month).mkdir()
        write_landing_file(landing / month, "trips.parquet", vendorid=[1])
        write_landing_file(
            landing / month, "nothing.parquet", vendorid=pa.array([], pa.int64())
        )
        files_df = load_trips_incremental(
            spark, empty, warehouse_dir=warehouse.root, landing_dir=landing
        )
    expected = [("month=1/trips.parquet", 1, 1), ("month=2/trips.parquet", 2, 1)]
    assert_same_rows(files_df.select("file_name", "load_run", "row_count"), expected)


def test_forced_reload_marks_files_as_loaded(spark, landing, warehouse):
    write_landing_file(landing, "first.parquet", vendorid=[1])
    load_new_files(read_landing(spark, landing), warehouse)
    write_landing_file(landing, "second.parquet", vendorid=[2])
    reload_raw_table(read_landing(spark, landing), warehouse)
    assert load_new_files(read_landing(spark, landing), warehouse) == 0
    assert_same_rows(stored(warehouse, "vendorid"), [(1,), (2,)])


@pytest.mark.parametrize(
    "table, version",
    [(RAW_TABLE, 2), (LOADED_FILES, 2), (RAW_TABLE, 3), (LOADED_FILES, 3)],
)
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, awkward, warehouse, stop_at_commit, table, version
):
    stop_at_commit(table, version)
    with pytest.raises(Stopped):
        load_trips_incremental(spark, awkward, warehouse_dir=warehouse.root)
    resumed_df = load_trips_incremental(spark, awkward, warehouse_dir=warehouse.root)
    assert_matches_sql(resumed_df, load_trips_incremental, awkward)
    assert_same_rows(loaded_files(warehouse), resumed_df)


def test_preview_returns_rows_from_raw_table(spark, data_dir):
    preview_df = preview_raw_trips(spark, data_dir)
    raw_rows = query_duckdb(
        data_dir, f"SELECT {', '.join(TRIP_SCHEMA.names)} FROM raw_trips"
    )
    assert (preview_df.columns, preview_df.count()) == (
        TRIP_SCHEMA.names,
        min(20, len(raw_rows)),
    )
    assert_sampled_from(preview_df, raw_rows)

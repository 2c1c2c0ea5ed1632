"""Tests that clustering and indexing reduce scan cost without changing query results."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from farehouse.operators.layout import measure_scan
from farehouse.plans.tuning.layouts import (
    CLUSTERED_FACT,
    INDEXED_TRIPS,
    clustered_zone_monthly,
    layout_scan_benchmark,
    publish_clustered,
    trip_point_lookup,
)
from farehouse.plans.tuning.search import (
    TripSearch,
    fact_search_index,
    fact_trip_lookup,
)
from tests.support import (
    query_duckdb,
    assert_sampled_from,
    assert_same_rows,
    list_parquet_files,
    collect_rows,
    write_inputs,
)

ROWS = 240_000


@pytest.fixture(scope="module")
def trips(spark):
    zone_expr = "CASE WHEN id % 3 = 0 THEN 132 WHEN id % 1000 <> 1 THEN pmod(xxhash64(id), 265) END"
    return spark.range(ROWS).selectExpr(
        "id AS trip_id", f"{zone_expr} AS pickup_zone_id"
    )


def test_clustering_preserves_rows_and_splits_skewed_zone(trips, warehouse):
    table = warehouse.table("marts.clustered")
    clustered_df = publish_clustered(trips, table)
    assert clustered_df.count() == ROWS and trips.exceptAll(clustered_df).isEmpty()
    assert (
        max(pq.read_metadata(file).num_rows for file in list_parquet_files(table.path))
        < ROWS / 4
    )


def test_zone_filter_skips_most_of_clustered_table(trips, warehouse):
    zone_filter = col("pickup_zone_id") == 40
    plain_scan = measure_scan(
        warehouse.table("marts.plain").replace(trips), zone_filter
    )
    clustered_scan = measure_scan(
        publish_clustered(trips, warehouse.table("marts.clustered")), zone_filter
    )
    assert (
        plain_scan.rows_matched
        == clustered_scan.rows_matched
        == trips.filter(zone_filter).count()
    )
    assert (plain_scan.rows_scanned, clustered_scan.rows) == (ROWS, ROWS)
    assert (
        clustered_scan.rows_scanned == clustered_scan.rows_matched
        and clustered_scan.files <= 2
    )


def test_point_lookup_skips_most_of_indexed_table(trips, warehouse):
    id_filter = col("trip_id") == ROWS // 2 + 1
    unindexed_scan = measure_scan(
        publish_clustered(trips, warehouse.table("marts.clustered")), id_filter
    )
    indexed_scan = measure_scan(
        publish_clustered(trips, warehouse.table("marts.indexed"), indexed=True),
        id_filter,
    )
    assert unindexed_scan.rows_matched == indexed_scan.rows_matched == 1
    assert indexed_scan.rows_scanned < unindexed_scan.rows_scanned / 2


def test_index_is_rebuilt_only_when_trips_change(spark, tmp_path, warehouse):
    def run_lookup():
        result_df = trip_point_lookup(
            spark, str(tmp_path), warehouse_dir=warehouse.root, trip_ids=[5, 50]
        )
        return {row.trip_id for row in result_df.collect()}, warehouse.table(
            INDEXED_TRIPS
        ).version().number

    write_inputs(
        tmp_path,
        licensed_trips=[
            {"trip_id": key, "pickup_zone_id": key % 3} for key in range(10)
        ],
    )
    assert run_lookup() == run_lookup() == ({0, 5, 9}, 1)
    write_inputs(tmp_path, licensed_trips=[{"trip_id": key} for key in range(100)])
    assert run_lookup() == run_lookup() == ({0, 5, 50, 99}, 2)


def test_clustered_fact_table_is_indexed_once(spark, awkward, warehouse):
    for job in (clustered_zone_monthly, fact_trip_lookup, clustered_zone_monthly):
        job(spark, awkward, warehouse_dir=warehouse.root)
    result_df = fact_trip_lookup(
        spark, awkward, warehouse_dir=warehouse.root, trip_ids=[7]
    )
    fact_df = warehouse.table("marts.fct_trips").read()
    assert_same_rows(
        result_df, fact_df.filter(col("trip_id").isin(1, 7, fact_df.count()))
    )
    search = TripSearch(warehouse.table(CLUSTERED_FACT))
    assert search.table.version().number == search.index.version().number == 1


def test_index_prunes_lookup_to_one_zone_including_appended_rows(spark, warehouse):
    trips_df = spark.range(4000).selectExpr(
        "id AS trip_id", "nullif(id % 20, 3) AS pickup_zone_id"
    )
    table = warehouse.table("marts.searched")
    initial_files = set(
        publish_clustered(trips_df.filter("trip_id < 3000"), table).inputFiles()
    )
    TripSearch(table).add_index()
    TripSearch(table).append(trips_df.filter("trip_id >= 3000"))
    assert initial_files < set(table.read().inputFiles())

    search = TripSearch(table)
    files_before_lookup = list_parquet_files(warehouse.root)
    assert_same_rows(search.find([3, 3504, 9999]), [(3, None), (3504, 4)])
    assert measure_scan(search.find([3504]), lit(True)).rows_scanned == 50
    assert list_parquet_files(warehouse.root) == files_before_lookup

    table.append(trips_df.selectExpr("trip_id + 4000 AS trip_id", "pickup_zone_id"))
    assert not search.has_index()
    assert_same_rows(search.find([4001]), [(4001, 1)])


def test_lookups_return_same_trips_with_and_without_index(spark, data_dir):
    columns = "tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, total_amount"
    filters = "trip_distance > 0 AND fare_amount >= 0 AND total_amount >= 0 AND year(tpep_pickup_datetime) = 2024"
    clean_sql = f"SELECT {columns} FROM raw_trips WHERE {filters} AND tpep_dropoff_datetime > tpep_pickup_datetime"
    initial, appended = (
        query_duckdb(
            data_dir, f"{clean_sql} AND staged_at {op} '2024-07-01' ORDER BY 1"
        )
        for op in ("<", ">=")
    )
    lookup_ids = {1, len(initial), len(initial) + 1, len(initial + appended)}
    stages = {
        "clustered": initial,
        "indexed": initial,
        "appended": initial + appended,
        "dropped": initial + appended,
    }
    expected = [
        (stage, trip_id, stage in ("indexed", "appended"), trips[trip_id - 1][0])
        for stage, trips in stages.items()
        for trip_id in lookup_ids
        if 0 < trip_id <= len(trips)
    ]
    actual = collect_rows(fact_search_index(spark, data_dir))
    assert_same_rows([row[:4] for row in actual], expected)
    trips_by_id = {row[1]: row[3:] for row in actual}
    assert all(row[3:] == trips_by_id[row[1]] for row in actual)
    assert_sampled_from(trips_by_id.values(), initial + appended)


def test_benchmark_reports_row_counts_for_each_layout(spark, data_dir):
    ((fact_count, zone_trip_count),) = query_duckdb(
        data_dir, "SELECT count(*), count(*) FILTER (pulocationid = 132) FROM clean"
    )
    ((licensed_count,),) = query_duckdb(data_dir, "SELECT count(*) FROM licensed_trips")
    expected = [
        ("zone_report", layout, fact_count, zone_trip_count)
        for layout in ("plain", "clustered")
    ]
    expected += [
        ("trip_lookup", layout, licensed_count, min(licensed_count, 1))
        for layout in ("clustered", "indexed")
    ]
    metrics_df = layout_scan_benchmark(spark, data_dir)
    assert_same_rows(
        metrics_df.select("query", "layout", "rows", "rows_matched"), expected
    )
    assert metrics_df.filter("rows_scanned NOT BETWEEN rows_matched AND rows").isEmpty()

"""Tests for row-level security and column masking. All license numbers are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException

from farehouse.commands import govern, sql
from farehouse.operators.data_tests import ExpectationError
from farehouse.operators.policies import Policies
from farehouse.plans.governance import access
from farehouse.plans.governance.access import (
    governed_trips_analyst,
    grant_borough_access,
    role_visibility_proof,
)
from farehouse.plans.governance.attachment import attach_table_policies
from farehouse.plans.governance.erasure import (
    FILES_TO_PURGE,
    erase_driver_license,
    erase_licenses,
)
from farehouse.sources.inputs import INPUT_TO_TABLE, read_input
from farehouse.sources.tables import TableNotFoundError
from farehouse.sources.warehouse import SOURCE, Warehouse
from tests.support import (
    Stopped,
    assert_same_rows,
    list_parquet_files,
    collect_rows,
    write_inputs,
)

LICENCES = {1: "DL-0000001", 2: None, 3: "DL-0000003", 4: "DL-0000004", 5: "DL-0000005"}


@pytest.fixture(scope="module")
def city(tmp_path_factory):
    zone_by_trip = {1: 10, 2: 10, 3: 20, 4: 30, 5: None}
    return write_inputs(
        tmp_path_factory.mktemp("city"),
        zone_lookup=[
            (10, "North", "Quay", None),
            (20, "South", "Yards", None),
            (30, None, "Edge", None),
        ],
        role_borough_map=[
            ("ANALYST", "North"),
            ("ANALYST", "North"),
            ("ANALYST", None),
            ("analyst", "South"),
        ],
        licensed_trips=[
            (key, zone_by_trip[key], 1, 5.0, 6.0, license_id)
            for key, license_id in LICENCES.items()
        ],
        trip_changes=[
            {"trip_id": 9, "driver_license": license_id}
            for license_id in ("DL-0000003", "dl-0000003")
        ],
    )


@pytest.fixture
def stored_city(spark, city, warehouse):
    for name in ("zone_lookup", "role_borough_map", "licensed_trips"):
        warehouse.table(INPUT_TO_TABLE[name]).replace(read_input(spark, city, name))
    return warehouse


@pytest.mark.parametrize(
    "role, expected",
    [
        ("ACCOUNTADMIN", LICENCES),
        ("DATA_ENGINEER", LICENCES),
        ("ANALYST", {1: "MASKED", 2: "MASKED"}),
        ("analyst", {3: "MASKED"}),
        ("accountadmin", {}),
        ("x' OR true --", {}),
        ("x\\') OR true OR ('", {}),
    ],
)
def test_row_filter_and_mask_apply_per_role(spark, city, role, expected):
    visible_df = governed_trips_analyst(spark, city, role=role)
    assert_same_rows(visible_df.select("trip_id", "driver_license"), expected.items())


def test_filter_on_view_does_not_leak_masked_values(spark, city):
    governed_trips_analyst(spark, city)
    query = "SELECT count(*), count_if(driver_license LIKE 'DL%' OR driver_license IS NULL) FROM marts_governed_trips"
    assert collect_rows(spark.sql(query)) == [(2, 0)]


def test_grants_accumulate_across_runs(spark, city, warehouse):
    grant_borough_access(
        spark, city, warehouse_dir=warehouse.root, role="DESK", borough="South"
    )
    result_df = grant_borough_access(
        spark, city, warehouse_dir=warehouse.root, role="DESK", borough="North"
    )
    assert_same_rows(
        result_df,
        [
            ("before", "South", 1, 6.0),
            ("after", "South", 1, 6.0),
            ("after", "North", 2, 12.0),
        ],
    )


def test_grant_and_revoke_take_effect_on_next_view_read(spark, stored_city):
    def get_visible_trip_ids():
        return {
            trip_id for trip_id, *_ in collect_rows(spark.table("marts_governed_trips"))
        }

    governed_trips_analyst(spark, stored_city.root)
    assert get_visible_trip_ids() == {1, 2}
    grant_borough_access(
        spark, stored_city.root, warehouse_dir=stored_city.root, borough="South"
    )
    assert get_visible_trip_ids() == {1, 2, 3}
    stored_city.table("marts.role_borough_map").delete("role_name = 'ANALYST'")
    assert get_visible_trip_ids() == set()


@pytest.mark.parametrize("name", ["marts.trips_secure", "marts.sandbox"])
def test_policies_apply_to_table_and_clone_queried_by_name(spark, stored_city, name):
    stored_city.table("marts.sandbox").clone(stored_city.table("marts.trips_secure"))
    statement = f"SELECT trip_id, driver_license FROM {name}"
    assert_same_rows(
        sql(spark, stored_city.root, statement, role="DATA_ENGINEER"), LICENCES.items()
    )
    assert_same_rows(
        sql(spark, stored_city.root, statement, role="ANALYST"),
        [(1, "MASKED"), (2, "MASKED")],
    )
    stored_city.table("marts.role_borough_map").drop()
    assert_same_rows(sql(spark, stored_city.root, statement, role="ANALYST"), [])


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM parquet.`{}`",
        "WITH stolen AS (SELECT (SELECT max(driver_license) FROM parquet.`{}`)) SELECT * FROM stolen",
        "SELECT * FROM IDENTIFIER('parquet' || '.`{}`')",
        "CREATE TABLE stolen USING parquet LOCATION '{}'",
    ],
)
def test_role_cannot_query_files_by_path(spark, stored_city, statement):
    (file,) = stored_city.table("marts.trips_secure").read().inputFiles()
    with pytest.raises((PermissionError, ParseException)):
        sql(spark, stored_city.root, statement.format(file), role="ANALYST")


def test_view_inherits_source_table_policies(spark, stored_city):
    view_sql = f"SELECT trip_id, driver_license AS holder FROM {SOURCE}"
    stored_city.publish_view("marts.holders", view_sql, source="marts.trips_secure")
    statement = "WITH seen AS (SELECT * FROM Marts.Holders) SELECT * FROM seen"
    assert_same_rows(
        sql(spark, stored_city.root, statement.lower(), role="ANALYST"),
        [(1, "MASKED"), (2, "MASKED")],
    )
    assert_same_rows(
        sql(spark, stored_city.root, statement, role="DATA_ENGINEER"), LICENCES.items()
    )


def test_role_cannot_read_ungoverned_catalog_entries(spark, stored_city, tmp_path):
    trips = stored_city.table("marts.trips_secure")
    other_warehouse = Warehouse(spark, tmp_path / "other")
    other_warehouse.table("marts.elsewhere").clone(trips)
    other_warehouse.register()
    trips.read().createOrReplaceTempView("left_behind")
    for name in (
        stored_city.live_view("marts.trips_secure"),
        "marts.elsewhere",
        "left_behind",
    ):
        with pytest.raises(PermissionError):
            sql(spark, stored_city.root, f"SELECT * FROM {name}", role="ANALYST")


@pytest.mark.parametrize("role", ["ANALYST", "PUBLIC"])
def test_visibility_check_fails_if_policy_is_too_permissive(
    spark, city, monkeypatch, role
):
    original_policies = access.trip_policies
    invalid_grant_sql = f"SELECT '{role}' AS role_name, 'South' AS borough"
    monkeypatch.setattr(
        access,
        "trip_policies",
        lambda _, zones: original_policies(invalid_grant_sql, zones),
    )
    with pytest.raises(ExpectationError, match="without a grant"):
        role_visibility_proof(spark, city)


def test_visibility_check_fails_if_view_query_omits_mask(spark, city, monkeypatch):
    original_query = Policies.query_as_each
    monkeypatch.setattr(
        Policies,
        "query_as_each",
        lambda *args: original_query(*args).replace("'MASKED' AS", ""),
    )
    assert (
        governed_trips_analyst(spark, city).filter("driver_license LIKE 'DL%'").count()
        == 1
    )
    with pytest.raises(ExpectationError, match="without the mask"):
        role_visibility_proof(spark, city)


def test_attached_policies_persist_across_sessions_until_changed(
    spark, city, warehouse
):
    def read_as_analyst():
        statement = "SELECT trip_id, driver_license FROM marts.trips_secure"
        return dict(
            collect_rows(
                sql(spark.newSession(), warehouse.root, statement, role="ANALYST")
            )
        )

    attach_table_policies(spark, city, warehouse_dir=warehouse.root, roles=["ANALYST"])
    spark.sql("DROP SCHEMA marts CASCADE")
    assert read_as_analyst() == {}
    warehouse.table("marts.role_borough_map").restore()
    assert read_as_analyst() == {1: "MASKED", 2: "MASKED"}
    govern(spark, warehouse.root, "marts.trips_secure", without=["rows"])
    assert read_as_analyst() == dict.fromkeys(LICENCES, "MASKED")


def find_files_with_licence(license_id, directory):
    return {
        file
        for file in list_parquet_files(directory)
        if license_id in str(pq.read_table(file).to_pydict())
    }


def test_interrupted_erasure_resumes_and_purges_license(
    spark, city, warehouse, stop_at_commit
):
    def erase():
        return erase_driver_license(
            spark, city, warehouse_dir=warehouse.root, licenses=["DL-0000003"]
        )

    stop_at_commit("raw.trip_changes", 2, "after")
    with pytest.raises(Stopped):
        erase()
    expected = [*(LICENCES | {3: None}).items(), (9, None), (9, "dl-0000003")]
    assert_same_rows(erase().select("trip_id", "driver_license"), expected)
    assert (
        not find_files_with_licence("DL-0000003", warehouse.root)
        and warehouse.table(FILES_TO_PURGE).read().isEmpty()
    )

    for table in map(warehouse.table, ("marts.trips_secure", "raw.trip_changes")):
        version_after_erasure = table.version()
        erase()
        assert table.version() == version_after_erasure
        with pytest.raises(TableNotFoundError):
            table.restore(1)


def test_erasure_covers_clones_and_deleted_rows_and_lists_files_to_purge(stored_city):
    trips = stored_city.table("marts.trips_secure")
    clone = stored_city.table("marts.sandbox")
    clone.clone(trips)
    trips.delete("trip_id = 3")
    (old_file,) = find_files_with_licence("DL-0000003", stored_city.root)
    assert collect_rows(erase_licenses(stored_city, ["DL-0000003"])) == [
        (f"file:{old_file}",)
    ]
    assert not any(
        str(old_file.parent) in folder
        for table in (trips, clone)
        for folder in table.readable_folders()
    )
    assert dict(
        collect_rows(clone.read().select("trip_id", "driver_license"))
    ) == LICENCES | {3: None}
    assert trips.read().count() == 4

"""Tests for table versioning, deletes, clones, partitioning and write atomicity."""

import shutil
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import explode, expr, lit

from farehouse.operators.data_tests import ExpectationError, expect_rows
from farehouse.sources.tables import TableNotFoundError
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.sink import append_unseen
from tests.support import Stopped, assert_same_rows, list_parquet_files


@pytest.fixture
def rows(spark):
    """Return a factory for DataFrames with a single column ``n``."""
    return lambda *values: spark.range(1).select(
        explode(lit(list(values)).cast("array<bigint>")).alias("n")
    )


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table("marts.numbers")
    table.replace(rows(1, 2, 3, None))
    return table


@pytest.fixture
def by_tens(warehouse, rows):
    table = warehouse.table("marts.by_tens", partition_by=expr("n div 10"))
    table.replace(rows(1, 2, 11, 21))
    return table


def assert_has_values(df, *values):
    assert_same_rows(df, [(value,) for value in values])


def folders_by_partition(table):
    return {part.partition: part.folder for part in table.version().parts}


def test_reading_missing_table_raises(warehouse):
    assert not warehouse.table("raw.nothing").exists()
    with pytest.raises(TableNotFoundError):
        warehouse.table("raw.nothing").read()


@pytest.mark.parametrize(
    "name", ["numbers", "gold.numbers", "marts../numbers", "marts."]
)
def test_table_name_requires_valid_layer_and_identifier(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.table(name)


def test_replace_keeps_earlier_versions_readable(table, rows):
    original_df, as_of = table.read(), datetime.now()
    table.replace(rows(9))
    assert_has_values(table.read(), 9)
    for snapshot_df in (original_df, table.read(1), table.read_as_of(as_of)):
        assert_has_values(snapshot_df, 1, 2, 3, None)
    with pytest.raises(TableNotFoundError):
        table.read_as_of(datetime(2000, 1, 1))


def test_failed_write_leaves_table_unchanged(table, rows):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(rows(4, 0).selectExpr("8 div n AS n"))
    assert_has_values(table.read(), 1, 2, 3, None)


def test_rows_failing_validation_are_not_committed(table, rows):
    with pytest.raises(ExpectationError):
        table.replace(
            rows(7, 8), check=lambda df: expect_rows(df, "numbers", at_most=1)
        )
    assert_has_values(table.read(), 1, 2, 3, None)


def test_failure_between_write_and_commit_adds_no_rows(table, rows, stop_at_commit):
    stop_at_commit("marts.numbers", version=2)
    with pytest.raises(Stopped):
        table.append(rows(4), marks={"batch": 0})
    assert table.version().marks == {}
    table.append(rows(4), marks={"batch": 0})
    assert_has_values(table.read(), 1, 2, 3, 4, None)


def test_concurrent_write_conflict_fails_later_commit(table, rows):
    with pytest.raises(FileExistsError):
        table.replace(rows(7), check=lambda df: table.append(rows(4)))
    assert_has_values(table.read(), 1, 2, 3, 4, None)


def test_append_rejects_schema_or_partitioning_mismatch(
    table, by_tens, warehouse, rows
):
    with pytest.raises(ValueError, match="holds"):
        table.append(rows(4).toDF("m"))
    with pytest.raises(ValueError, match="partitioning"):
        warehouse.table("marts.by_tens").append(rows(4))


def test_delete_preserves_nulls_and_later_appends(table, rows):
    table.delete("n > 1")
    table.append(rows(5))
    assert_has_values(table.read(), 1, 5, None)


def test_invalid_delete_is_not_committed(table):
    with pytest.raises(AnalysisException):
        table.delete("no_such_column = 1")
    assert [version.action for version in table.history()] == ["replace"]


@pytest.mark.parametrize(
    "condition",
    [
        "n < second(localtimestamp())",
        "n < day(current_date)",
        "n < day(DATE 'today')",
        "n < rand()",
        "n IN (SELECT 1)",
    ],
)
def test_delete_rejects_potentially_nondeterministic_predicates(table, condition):
    with pytest.raises(ValueError, match="fixed values"):
        table.delete(condition)
    assert table.version().number == 1


def test_restore_recovers_table_state_before_drop(table, warehouse):
    table.delete("n = 2")
    table.drop()
    assert warehouse.table_names() == []
    with pytest.raises(TableNotFoundError):
        table.read()
    table.restore()
    assert_has_values(table.read(), 1, 3, None)
    table.restore(1)
    assert_has_values(table.read(), 1, 2, 3, None)


def test_clone_is_zero_copy_and_isolated_from_source(table, warehouse, rows):
    clone = warehouse.table("marts.copy")
    files_before = list_parquet_files(warehouse.root)
    clone.clone(table)
    clone.delete("n = 1")
    assert list_parquet_files(warehouse.root) == files_before
    assert_has_values(table.read(), 1, 2, 3, None)
    table.replace(rows(9))
    table.drop()
    assert_has_values(clone.read(), 2, 3, None)


def test_replace_partitions_preserves_other_partition_files(by_tens, rows):
    folders_before = folders_by_partition(by_tens)
    by_tens.replace_partitions(rows(12, 13), ["1", "2"])
    assert_has_values(by_tens.read(), 1, 2, 12, 13)
    assert folders_by_partition(by_tens)["0"] == folders_before["0"]
    with pytest.raises(ValueError, match="outside"):
        by_tens.replace_partitions(rows(3), ["1"])


def test_upsert_rewrites_only_affected_partitions(by_tens, rows):
    folders_before = folders_by_partition(by_tens)
    by_tens.upsert(rows(11, 12, 31), lambda combined_df: combined_df.distinct())
    assert_has_values(by_tens.read(), 1, 2, 11, 12, 21, 31)
    assert {
        partition
        for partition, folder in folders_by_partition(by_tens).items()
        if folder in folders_before.values()
    } == {"0", "2"}


def test_append_unseen_skips_existing_and_duplicate_rows(by_tens, rows):
    files_before = set(by_tens.read().inputFiles())
    append_unseen(by_tens, rows(2, 3, 3, 21, 31, 31))
    assert_has_values(by_tens.read(), 1, 2, 3, 11, 21, 31)
    assert files_before < set(by_tens.read().inputFiles())


def test_copied_warehouse_reads_its_own_files(spark, table, warehouse, tmp_path):
    copied_df = (
        Warehouse(spark, shutil.copytree(warehouse.root, tmp_path / "copied"))
        .table("marts.numbers")
        .read()
    )
    assert all("/copied/" in file for file in copied_df.inputFiles())
    assert_has_values(copied_df, 1, 2, 3, None)


def test_registered_tables_are_queryable_by_qualified_name(
    spark, table, by_tens, warehouse, rows
):
    table.delete("n = 2 OR n = 3")
    warehouse.table("raw.declared").create(rows().schema)
    warehouse.register()
    table.append(rows(4))
    assert_has_values(spark.sql("SELECT * FROM marts.numbers"), 1, None)
    assert_has_values(spark.sql("SELECT * FROM marts.by_tens"), 1, 2, 11, 21)
    assert_has_values(spark.sql("SELECT n FROM raw.declared"))
    warehouse.register()
    assert_has_values(spark.sql("SELECT * FROM marts.numbers"), 1, 4, None)
    table.drop()
    warehouse.register()
    assert not spark.catalog.tableExists("marts.numbers")


def test_read_versions_reads_shared_folders_once(warehouse, rows):
    table = warehouse.table("marts.numbers")
    table.create(rows().schema)
    table.append(rows(1, 1, None))
    table.append(rows(2))
    table.delete("n = 1")
    table.replace(rows(3))
    dfs_by_labels = table.read_versions({10: 1, 20: 2, 30: 3, 31: 3, 40: 4, 50: 5})
    expected = {
        (10,): [],
        (20, 30, 31): [1, 1, None],
        (30, 31): [2],
        (40,): [None, 2],
        (50,): [3],
    }
    assert dfs_by_labels.keys() == expected.keys()
    for labels, values in expected.items():
        assert_has_values(dfs_by_labels[labels], *values)

"""Parquet file layout for data skipping, and scan metrics to measure its effect."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from farehouse.session import estimate_size_bytes, round_up_to_core_multiple

TARGET_FILE_BYTES = 128 * 1024 * 1024
BLOOM_FILTER_MAX_BYTES = 4 * 1024 * 1024

# Parquet write options for tables that are read selectively: a row group is read or skipped as a whole.
SMALL_ROW_GROUPS = {"parquet.block.size": str(16 * 1024 * 1024)}


def cluster_by(df: DataFrame, column: str, tiebreaker: str) -> DataFrame:
    """Range-partition and sort by ``column``, so that each file and page covers a narrow range of it.

    ``tiebreaker`` should be unique: it lets the rows of one hot value spread over several files.
    """
    num_files = round_up_to_core_multiple(
        df.sparkSession, estimate_size_bytes(df) / TARGET_FILE_BYTES
    )
    return df.repartitionByRange(num_files, column, tiebreaker).sortWithinPartitions(
        column, tiebreaker
    )


def bloom_filter_options(column: str) -> dict[str, str]:
    """Return Parquet write options that let point lookups on ``column`` skip non-matching row groups.

    Min/max statistics do not help on a column that the table is not sorted by; a Bloom filter does.
    """
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.candidates.number": "10",
        "parquet.bloom.filter.max.bytes": str(BLOOM_FILTER_MAX_BYTES),
        f"parquet.enable.dictionary#{column}": "false",
    }


@dataclass(frozen=True)
class ScanCost:
    """Metrics of a filtered scan: table size, rows scanned and rows matched."""

    files: int
    file_bytes: int
    rows: int
    rows_scanned: int
    rows_matched: int


def measure_scan(table: DataFrame, condition: Column) -> ScanCost:
    """Run a filter over Parquet files and return the scan metrics from the executed plan."""
    count_df = table.filter(condition).groupBy().count()
    ((rows_matched,),) = count_df.collect()
    scans = list(_file_scans(count_df._jdf.queryExecution().executedPlan()))
    num_files, file_bytes, rows_scanned = (
        sum(scan.metrics().apply(metric).value() for scan in scans)
        for metric in ("numFiles", "filesSize", "numOutputRows")
    )
    return ScanCost(num_files, file_bytes, table.count(), rows_scanned, rows_matched)


def _file_scans(node) -> Iterator:
    node_type = node.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        yield node
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _file_scans(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _file_scans(node.plan())
    else:
        children = node.children()
        for index in range(children.size()):
            yield from _file_scans(children.apply(index))

"""Load the zone dimension from CSV files.

The jobs take numbered lines, as read from a directory by :func:`farehouse.sources.csv_lines.read_lines`.
The loaded and skipped line counts are logged and stored with the table version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from farehouse.sources.csv_lines import parse_by_header, parse_by_position
from farehouse.sources.inputs import INPUT_TO_TABLE, read_input
from farehouse.sources.schemas import ZONE
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse

ZONE_DIMENSION = INPUT_TO_TABLE["zone_lookup"]

# Maps dimension column names to CSV header names, where they differ.
HEADER_NAMES = {"zone_id": "locationid", "zone_name": "zone"}


def publish_zones(parsed: DataFrame, table: Table) -> DataFrame:
    """Overwrite a zone table with the valid parsed lines."""
    is_valid = col("is_valid")
    observation = Observation()
    observed_lines = parsed.observe(
        observation,
        count_if(is_valid).alias("loaded_lines"),
        count_if(~is_valid).alias("skipped_lines"),
    )
    return table.replace(
        observed_lines.filter(is_valid).drop("is_valid"), observed=observation
    )


def load_zone_csv(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load zone files by field position, skipping headers and malformed lines.

    A line must have four fields, no unclosed quote, and an integer or empty ID. Duplicate IDs are kept
    so that the key tests can detect them.
    """
    parsed = parse_by_position(read_input(spark, data_dir, "zone_csv_lines"), ZONE)
    return publish_zones(parsed, Warehouse(spark, warehouse_dir).table(ZONE_DIMENSION))


def load_zones_by_header(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load zone files by each file's header names, regardless of column order.

    A line must have as many fields as its header. Columns missing from the header are null.
    """
    parsed = parse_by_header(
        read_input(spark, data_dir, "zone_csv_lines"), ZONE, HEADER_NAMES
    )
    return publish_zones(parsed, Warehouse(spark, warehouse_dir).table(ZONE_DIMENSION))

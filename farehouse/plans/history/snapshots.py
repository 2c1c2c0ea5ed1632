"""Recovery checks for stored tables: time travel after a delete, restore after a drop, and clone isolation.

Each job returns metrics read from the stored tables at every stage, to verify that recovery works on
the storage in use.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from farehouse.operators.joins import union_all
from farehouse.plans import AIRPORT_ZONE, YEAR
from farehouse.plans.model.fact import FACT_TABLE, get_or_build_fact
from farehouse.sources.inputs import read_input
from farehouse.sources.tables import Table, TableNotFoundError
from farehouse.sources.warehouse import Warehouse


def delete_time_travel_restore(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    condition: str = "payment_type_id > 3",
) -> DataFrame:
    """Delete rows from a working table, time travel to before the delete, then drop and restore the table.

    The table is a fresh copy of the licensed trips. It is restored to its state at the time of the drop,
    so the rows matching ``condition`` stay deleted.
    """
    table = Warehouse(spark, warehouse_dir).table("marts.working_trips")

    def summarise_stage(
        stage: str, read: Callable[[], DataFrame] = table.read
    ) -> DataFrame:
        try:
            df = read()
        except TableNotFoundError:
            return spark.sql(
                "SELECT :stage AS stage, false AS table_exists", {"stage": stage}
            )
        return df.agg(
            lit(stage).alias("stage"),
            lit(True).alias("table_exists"),
            count("*").alias("row_count"),
            F.sum("total_amount").alias("total_amount"),
        )

    table.replace(read_input(spark, data_dir, "licensed_trips"))
    summaries = [summarise_stage("created")]
    before_delete = datetime.now(timezone.utc)
    table.delete(condition)
    summaries += [
        summarise_stage("after_delete"),
        summarise_stage("as_of_before_delete", lambda: table.read_as_of(before_delete)),
    ]
    table.drop()
    summaries.append(summarise_stage("dropped"))
    table.restore()
    summaries.append(summarise_stage("restored"))
    return union_all(summaries)


def clone_delete_isolated(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    zone: int = AIRPORT_ZONE,
    year: int = YEAR,
) -> DataFrame:
    """Clone the fact table, delete one zone from the clone, and show that the original is unaffected.

    The fact table is built first if it does not exist. The clone, delete and drop then each write one
    small metadata file and no data rows.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    original = warehouse.table(FACT_TABLE)
    clone = warehouse.table(f"{FACT_TABLE}_clone")
    zone_predicate = f"pickup_zone_id = {zone:d}"

    def summarise_stage(stage: str, table: Table) -> DataFrame:
        return table.read().agg(
            lit(stage).alias("stage"),
            count("*").alias("trips"),
            count_if(expr(zone_predicate)).alias(f"zone_{zone}_trips"),
            F.sum("total_amount").alias("revenue"),
        )

    get_or_build_fact(read_input(spark, data_dir, "raw_trips"), warehouse, year)
    clone.clone(original)
    summaries = [summarise_stage("clone_created", clone)]
    clone.delete(zone_predicate)
    summaries += [
        summarise_stage("clone_after_delete", clone),
        summarise_stage("original_after_delete", original),
    ]
    clone.drop()
    summaries.append(summarise_stage("original_after_drop", original))
    return union_all(summaries)

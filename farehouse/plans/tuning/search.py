"""Point lookups by trip id using a secondary index on a table clustered by pickup zone.

The index maps each id to its zone and is sorted by id. A lookup reads one index page, then one page in that zone's
partition. Creating, appending to or dropping the index never rewrites the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from farehouse.operators.joins import union_all
from farehouse.operators.layout import SMALL_ROW_GROUPS, cluster_by
from farehouse.plans import MID_YEAR, YEAR
from farehouse.plans.model.fact import FACT_TABLE, assign_trip_ids
from farehouse.plans.model.intake import staged_before
from farehouse.plans.model.staging import stage_trips
from farehouse.plans.tuning.layouts import (
    CLUSTERED_FACT,
    get_or_build_fact_layouts,
    publish_clustered,
)
from farehouse.sources.inputs import read_input
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse

ID, ZONE = "trip_id", "pickup_zone_id"


class TripSearch:
    """A clustered trip table with an optional secondary index. A stale index is ignored."""

    def __init__(self, table: Table) -> None:
        self.table = table
        self.index = Table(table.spark, f"{table.path}/index")

    def has_index(self) -> bool:
        """Return whether an index exists for the table's latest version."""
        return self.index.version().marks == self._marks()

    def add_index(self) -> None:
        """Build the index if it is missing or stale."""
        if not self.has_index():
            self.index.replace(
                _build_index_entries(self.table.read()), marks=self._marks()
            )

    def drop_index(self) -> None:
        """Drop the index, so that lookups fall back to searching every partition."""
        self.index.drop()

    def append(self, trips: DataFrame) -> None:
        """Append rows to the table, and to its index if that is up to date."""
        is_indexed = self.has_index()
        # Range partitioning samples its bounds and would split small zones at random. Rebalancing splits only zones too large for one task.
        by_zone = trips.hint("rebalance", ZONE).sortWithinPartitions(ZONE, ID)
        appended = self.table.append(by_zone, options=SMALL_ROW_GROUPS, folders_by=ZONE)
        if is_indexed:
            self.index.append(_build_index_entries(appended), marks=self._marks())

    def find(self, trip_ids: Sequence[int]) -> DataFrame:
        """Return the rows matching ``trip_ids``. This is a read-only operation."""
        id_filter = col(ID).isin(*trip_ids)
        matches = self.table.read().filter(id_filter)
        if not self.has_index():
            return matches
        zones = {zone for _, zone in self.index.read().filter(id_filter).collect()}
        return matches.filter(
            col(ZONE).isin(*zones) | (isnull(ZONE) & lit(None in zones))
        )

    def _marks(self) -> dict[str, int]:
        return {"table_version": self.table.version().number}


def fact_trip_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    trip_ids: Sequence[int] = (),
    year: int = YEAR,
) -> DataFrame:
    """Look up trips by id in the warehouse's clustered fact table, always including the minimum and maximum ids.

    The clustered copy and its index are written on the first lookup and rewritten only when the facts have changed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    get_or_build_fact_layouts(read_input(spark, data_dir, "raw_trips"), warehouse, year)
    search = TripSearch(warehouse.table(CLUSTERED_FACT))
    search.add_index()
    return search.find([*trip_ids, *search.table.version().metrics.values()])


def fact_search_index(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    trip_ids: Sequence[int] = (37083436,),
    first_run_at: datetime = MID_YEAR,
    year: int = YEAR,
) -> DataFrame:
    """Show that lookups on a clustered fact table stay consistent after indexing, appending and dropping the index.

    This simulation uses a separate fact table, initially loaded with the trips staged before ``first_run_at``.
    Every stage looks up ``trip_ids`` plus the first and last trip of each load.
    """
    raw = read_input(spark, data_dir, "raw_trips")
    is_initial_load = staged_before(first_run_at)
    initial_trips = stage_trips(raw.filter(is_initial_load), year)
    new_trips = stage_trips(raw.filter(~is_initial_load), year)
    initial_count = initial_trips.count()
    new_count = new_trips.count()
    lookup_ids = [
        1,
        initial_count,
        initial_count + 1,
        initial_count + new_count,
        *trip_ids,
    ]
    search = TripSearch(Warehouse(spark, warehouse_dir).table(f"{FACT_TABLE}_searched"))

    def run_lookup(stage: str) -> DataFrame:
        stage_columns = (
            lit(stage).alias("stage"),
            ID,
            lit(search.has_index()).alias("has_index"),
        )
        return search.find(lookup_ids).select(
            *stage_columns, "pickup_at", "dropoff_at", ZONE, "total_amount"
        )

    publish_clustered(assign_trip_ids(initial_trips, rows=initial_count), search.table)
    results = [run_lookup("clustered")]
    search.add_index()
    results.append(run_lookup("indexed"))
    search.append(assign_trip_ids(new_trips, first=initial_count + 1, rows=new_count))
    results.append(run_lookup("appended"))
    search.drop_index()
    return union_all([*results, run_lookup("dropped")])


def _build_index_entries(trips: DataFrame) -> DataFrame:
    return cluster_by(trips.select(ID, ZONE), ID, ZONE)

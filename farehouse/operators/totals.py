"""Hierarchical rollups with subtotals and a grand total."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, grouping_id, lit

from farehouse.operators.joins import union_all


def rollup_hierarchy(
    df: DataFrame, levels: Mapping[str, str], count_col: str, *aggregates: Column
) -> DataFrame:
    """Return a grand ``total`` row and one row per group at each level, identified by ``level``.

    ``levels`` maps level names to columns, from coarsest to finest. ``df`` is pre-aggregated to the leaf
    level, with its row counts in ``count_col``. The grand total is returned even for empty input.
    """
    columns = list(levels.values())
    # Spark's rollup emits no grand total for empty input, so add a zero-count row and filter out its groups later.
    placeholder_df = df.sparkSession.sql(f"SELECT 0L AS {count_col}")
    # The grouping id has one bit set for each rolled-up column.
    level = lit([*reversed(levels), "total"])[bit_count(grouping_id())]
    grouped = union_all([df, placeholder_df]).rollup(columns)
    totals = grouped.agg(
        level.alias("level"), F.sum(count_col).alias(count_col), *aggregates
    )
    return totals.filter(f"{count_col} > 0 OR level = 'total'").select(
        "level", *totals.drop("level").columns
    )

"""Operators on time intervals: merging them, counting overlaps, and splitting them into slots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    stack,
    struct,
)

from farehouse.functions.numbers import coalesce_zero
from farehouse.functions.times import (
    MICROSECOND,
    epoch_hour,
    interval_literal,
    time_bucket_start,
    time_bucket_index,
)


def merge_into_periods(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Merge each key's intervals (``start``, ``end``) that are at most ``max_gap`` apart.

    Returns one row per period, with ``period_start``, ``period_end`` and the ``sums`` over its intervals.

    Intervals that start in the same time bucket of width ``max_gap`` always share a period, so they are
    pre-aggregated. That leaves one row per key and bucket, however many intervals the key has.
    """
    buckets = intervals.groupBy(
        *keys, time_bucket_index("start", max_gap).alias("_stretch")
    ).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *[F.sum(value).alias(name) for name, value in sums.items()],
    )
    window = Window.partitionBy(*keys).orderBy("_stretch")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "_opens", col("start") - previous_max_end > interval_literal(max_gap)
        )
        .withColumn("_period", count_if("_opens").over(window))
        .groupBy(*keys, "_period")
        .agg(
            F.min("start").alias("period_start"),
            F.max("end").alias("period_end"),
            *[F.sum(name).alias(name) for name in sums],
        )
        .drop("_period")
    )


def sum_active_intervals(
    intervals: DataFrame,
    grid_start: datetime,
    step: timedelta,
    num_points: int,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Compute the ``sums`` over the intervals with start <= moment < end at each point of a regular time grid.

    An interval emits a positive delta at the first point it covers and a negative one at the first it no
    longer covers, so its length does not affect the cost. The running total is over one row per point.
    """

    def next_grid_index(time_col: str) -> Column:
        return greatest(
            time_bucket_index(time_col, step, grid_start - step + MICROSECOND), lit(0)
        ).alias("_moment")

    deltas = array(
        struct(
            next_grid_index("start"),
            *[value.alias(name) for name, value in sums.items()],
        ),
        struct(
            next_grid_index("end"),
            *[(-value).alias(name) for name, value in sums.items()],
        ),
    )
    grid = intervals.sparkSession.range(num_points).toDF("_moment")
    net_deltas = (
        intervals.select(inline(deltas))
        .filter(col("_moment") < num_points)
        .unionByName(grid, allowMissingColumns=True)
        .groupBy("_moment")
        .agg(*[F.sum(name).alias(name) for name in sums])
    )
    window = Window.orderBy("_moment")
    return net_deltas.select(
        time_bucket_start("_moment", step, grid_start).alias("moment"),
        *[coalesce_zero(F.sum(name).over(window)).alias(name) for name in sums],
    )


def duration_per_slot(
    intervals: DataFrame, keys: Sequence[str], length: timedelta, first: int, last: int
) -> DataFrame:
    """Sum the duration in ``micros`` of each key's intervals (``start``, ``end``) in each ``slot`` they overlap.

    Slots are numbered by :func:`time_bucket_index` and limited to ``first`` through ``last``. Intervals
    with the same start slot and end slot are pre-aggregated before being exploded into slots.
    """
    width = length // MICROSECOND
    clipped = intervals.select(
        *keys,
        greatest(time_bucket_index("start", MICROSECOND), lit(first * width)).alias(
            "_from"
        ),
        least(time_bucket_index("end", MICROSECOND), lit((last + 1) * width)).alias(
            "_to"
        ),
    )
    slot_ranges = (
        clipped.filter("_from < _to")
        .groupBy(
            *keys,
            expr(f"_from div {width} AS _first"),
            expr(f"(_to - 1) div {width} AS _last"),
        )
        .agg(
            expr(f"count(*) * {width}D AS _whole"),
            expr(f"sum(double(_from % {width})) AS _before_start"),
            expr(f"sum(double(pmod(-_to, {width}))) AS _after_end"),
        )
    )
    micros = expr(
        "_whole - if(slot = _first, _before_start, 0) - if(slot = _last, _after_end, 0)"
    )
    slots = slot_ranges.withColumn("slot", explode(sequence("_first", "_last")))
    return slots.groupBy(*keys, "slot").agg(F.sum(micros).alias("micros"))


def peak_overlap(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's ``peak`` number of concurrent [start, end) intervals, first reached at ``peak_at``.

    The running count restarts from zero in each hour, and only one row per hour enters the per-key
    window. This spreads a hot key over one window partition per hour.
    """
    deltas = stack(lit(2), "start", lit(1), "end", lit(-1)).alias("peak_at", "_step")
    net_deltas = (
        intervals.select(*keys, deltas)
        .groupBy(*keys, "peak_at")
        .agg(F.sum("_step").alias("_step"))
    )
    peak_aggs = F.max("peak").alias("peak"), min_by(
        "peak_at", struct(-col("peak"), "peak_at")
    ).alias("peak_at")

    hour_window = Window.partitionBy(*keys, "_hour").orderBy("peak_at")
    hourly = (
        net_deltas.withColumn("_hour", epoch_hour("peak_at"))
        .withColumn("peak", F.sum("_step").over(hour_window))
        .groupBy(*keys, "_hour")
        .agg(F.sum("_step").alias("_step"), *peak_aggs)
    )
    active_before_hour = F.sum("_step").over(
        Window.partitionBy(*keys).orderBy("_hour")
    ) - col("_step")
    return (
        hourly.withColumn("peak", active_before_hour + col("peak"))
        .groupBy(*keys)
        .agg(*peak_aggs)
    )

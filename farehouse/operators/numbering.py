"""Gap-free row numbers in time order, without a single-partition sort.

``row_number()`` over a whole table runs in a single task. Here the rows are range-partitioned by time
into blocks instead, and a row's number is its rank in its block plus the size of all earlier blocks.
Timestamp ties are broken by the sample key (see :mod:`farehouse.operators.sampling`).
A row's block and rank depend only on the data, so the numbers are stable across task retries.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, expr, row_number

from farehouse.functions.times import EPOCH, MICROSECOND, time_bucket_index
from farehouse.operators.sampling import SAMPLE_KEY, sample_rows, with_sample_key
from farehouse.session import checkpoint_result, round_up_to_core_multiple

ROWS_PER_BLOCK = 4_000_000
BYTES_PER_BLOCK = 256 * 1024 * 1024
MAX_BLOCKS = 100_000
SAMPLES_PER_BLOCK = 500
MAX_SAMPLES = 2_000_000


def add_row_numbers_by_time(
    df: DataFrame, time: str, name: str, first: int = 1, rows: int | None = None
) -> DataFrame:
    """Prepend a column ``name`` of consecutive row numbers, starting at ``first`` and ordered by ``time``.

    Block boundaries and sizes are computed from the time column alone, so full rows are shuffled once,
    and the output is sorted. ``time`` must not be null. Passing the row count as ``rows`` saves a
    scan; it only affects the block size.
    """
    rows = df.count() if rows is None else rows
    num_blocks = min(
        round_up_to_core_multiple(df.sparkSession, rows / _max_rows_per_block(df)),
        MAX_BLOCKS,
    )
    boundaries = _block_boundaries(df, time, rows, num_blocks)

    # A hot timestamp is the boundary of several blocks. Adding the sample key as a fraction of a microsecond
    # lets it be split across them. Subtracting a nearby origin leaves enough precision for that fraction.
    origin = boundaries[len(boundaries) // 2] if boundaries else 0.0
    position = _epoch_micros(time) - origin + col(SAMPLE_KEY)
    split_points = [
        boundary - origin + (index + 0.5) / count
        for boundary, count in Counter(boundaries).items()
        for index in range(count)
    ]
    bucketed = _with_blocks(with_sample_key(df), position, split_points)
    numbered = _number(bucketed.repartitionById(num_blocks, "_block"), bucketed, time)
    return numbered.select((col("_number") + (first - 1)).alias(name), *df.columns)


def sample_with_row_numbers(
    df: DataFrame, time: str, name: str, size: int
) -> DataFrame:
    """Return a uniform sample of the output of :func:`add_row_numbers_by_time`, sorting only the sampled rows.

    Every sampled timestamp starts a block, and the other rows are only counted. Sampled rows have the
    lowest sample keys, so they rank first among rows with the same timestamp.
    """
    position = _epoch_micros(time)
    sample = checkpoint_result(sample_rows(df, size))
    (split_points,) = sample.agg(collect_set(position)).first()
    numbered = _number(
        _with_blocks(sample, position, split_points),
        _with_blocks(df, position, split_points),
        time,
    )
    return numbered.select(col("_number").alias(name), *df.columns)


def _epoch_micros(time: str) -> Column:
    """Convert a timestamp to epoch microseconds as a double, which is exact for the years 1700 to 2200."""
    return time_bucket_index(time, MICROSECOND, EPOCH).cast("double")


def _max_rows_per_block(df: DataFrame) -> int:
    """Return the row limit for a block, given that one task sorts it uncompressed.

    A row takes 8 bytes per column, plus about 80 for its sample key, block ID, short strings and the sort index.
    """
    return min(ROWS_PER_BLOCK, BYTES_PER_BLOCK // (8 * (len(df.columns) + 10)))


def _block_boundaries(
    df: DataFrame, time: str, rows: int, num_blocks: int
) -> list[float]:
    """Estimate from a sample the sorted timestamps that split the rows into blocks of about equal size."""
    sample_size = min(SAMPLES_PER_BLOCK * num_blocks, MAX_SAMPLES)
    sample = df.sample(min(1.0, sample_size / max(rows, 1)), seed=0).select(
        _epoch_micros(time).alias("micros")
    )
    probabilities = [block / num_blocks for block in range(1, num_blocks)]
    return sample.approxQuantile("micros", probabilities, 0.05 / num_blocks)


def _with_blocks(
    df: DataFrame, position: Column, split_points: Iterable[float]
) -> DataFrame:
    """Add a ``_block`` column: the number of split points at or below each row's position."""
    splits = [-math.inf, *sorted(set(split_points) or {0.0}), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol="_bucket")
    bucketed = bucketizer.transform(df.withColumn("_position", position))
    return bucketed.select(*df.columns, col("_bucket").cast("int").alias("_block"))


def _number(rows: DataFrame, all_rows: DataFrame, time: str) -> DataFrame:
    # One row per block, so at most MAX_BLOCKS rows pass through this window and the broadcast.
    size = F.count("*")
    rows_before = F.sum(size).over(Window.orderBy("_block")) - size
    offsets = all_rows.groupBy("_block").agg(rows_before.alias("_rows_before"))

    ranked = rows.withColumn(
        "_rank",
        row_number().over(Window.partitionBy("_block").orderBy(time, SAMPLE_KEY)),
    )
    return ranked.join(broadcast(offsets), "_block", "left").withColumn(
        "_number", expr("_rows_before + _rank")
    )

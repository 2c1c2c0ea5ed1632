"""Skew-resistant joins between a large table and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
)

from farehouse.session import estimate_size_bytes, materialize

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
# Hot keys are split into salt buckets, sized so that this many equal the load of an average task.
PORTIONS_PER_TASK = 8
FILTER_WORDS = BROADCAST_LIMIT_BYTES // 16


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-resistant ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

    A small lookup is broadcast to avoid a shuffle. One that may be large is first materialized to
    measure its size. If it is large, both sides are shuffled and only the hot keys are salted, each
    with a number of salts proportional to its share of the rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined with {how!r}")
    if estimate_size_bytes(lookup) > BROADCAST_LIMIT_BYTES:
        lookup = materialize(lookup, "lookup")
    if estimate_size_bytes(lookup) <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(lookup), list(on), how)
    hot_keys = broadcast(_find_hot_keys(rows, on))
    salts = coalesce("_salts", lit(1))
    # Unlike a random salt, the partition ID is stable across task retries.
    salted = rows.join(hot_keys, list(on), "left").withColumn(
        "_salt", spark_partition_id() % salts
    )
    replicated = lookup.join(hot_keys, list(on), "left").withColumn(
        "_salt", explode(sequence(lit(0), salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys that exceed one salt bucket, with their ``_salts``. There are fewer such keys than buckets."""
    counts = materialize(rows.groupBy(*on).agg(count("*").alias("_rows")), "key-counts")
    (total_rows,) = counts.agg(F.sum("_rows")).first()
    num_buckets = PORTIONS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_size = (total_rows or 0) // num_buckets + 1
    return counts.filter(col("_rows") > bucket_size).select(
        *on, ceil(col("_rows") / bucket_size).alias("_salts")
    )


def apply_bloom_filter(rows: DataFrame, hashes: DataFrame, hash_col: str) -> DataFrame:
    """Keep the rows whose 64-bit hash in ``hash_col`` may be in ``hashes``, without shuffling them.

    The Bloom filter has a fixed size, so it can always be broadcast. Its false positive rate rises as it fills.
    """
    word_index = pmod(shiftright(hash_col, 12), lit(FILTER_WORDS)).alias("_word")
    mask = expr(
        f"shiftleft(1L, int({hash_col} & 63)) | shiftleft(1L, int(shiftright({hash_col}, 6) & 63))"
    )
    bloom_filter = hashes.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    probed = rows.select("*", word_index).join(broadcast(bloom_filter), "_word")
    return probed.filter(col("_bits").bitwiseAND(mask) == mask).select(rows.columns)


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)

"""Fixed-size HyperLogLog sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

from farehouse.functions import ColumnOrName

# 2 ** 14 buckets give a standard error below 1 percent and use at most 16 kB.
BUCKET_BITS = 14


def hash_or_null(column: str) -> Column:
    """Return a 64-bit hash, preserving nulls. Without hashing, sketches reject doubles and ignore empty strings."""
    return when(col(column).isNotNull(), xxhash64(column))


def distinct_sketch(hashes: ColumnOrName) -> Column:
    """Aggregate the distinct non-null values into a mergeable sketch for ``hll_sketch_estimate``."""
    return hll_sketch_agg(hashes, BUCKET_BITS)

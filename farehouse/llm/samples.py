"""Bounded-size sampling for model fitting."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64


def bounded_sample(
    df: DataFrame, size: int, key_cols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Sample at most ``size`` rows with distinct keys from the whole DataFrame, selecting by key hash.

    The pre-filter passes only slightly more than ``size`` keys. Without it, every task would send its own
    top ``size`` rows to the final merge.
    """
    unit_hash = xxhash64(lit(seed), *key_cols) / 2.0**64 + 0.5
    candidates = df.filter(unit_hash * df.count() <= size + 5 * math.sqrt(size))
    return candidates.dropDuplicates(list(key_cols)).orderBy(unit_hash).limit(size)

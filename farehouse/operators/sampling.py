"""Fixed-size random sampling that is deterministic across task retries."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from farehouse.operators.joins import lookup_join
from farehouse.operators.ranking import top_per_group
from farehouse.session import materialize

SAMPLE_KEY = "_ticket"


def with_sample_key(df: DataFrame, seed: int = 0) -> DataFrame:
    """Add a pseudorandom ``SAMPLE_KEY`` between 0 and 1 that, unlike ``rand()``, is stable on recomputation.

    The key is a hash of the row's position in its Parquet file, so duplicate rows get different keys.
    Inputs without file metadata, such as unions or aggregates, are materialized first.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        row_hash = xxhash64(
            lit(seed),
            metadata["file_name"],
            metadata["file_size"],
            metadata["row_index"],
        )
        return df.withColumn(SAMPLE_KEY, row_hash / 2.0**64 + 0.5)
    except AnalysisException:
        return with_sample_key(materialize(df, "tickets"), seed)


def sample_rows(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    The rows with the lowest sample keys are selected, and the result includes the ``SAMPLE_KEY`` column.
    """
    candidates = with_sample_key(df, seed).filter(
        col(SAMPLE_KEY) * df.count() <= _oversample_size(size)
    )
    return candidates.orderBy(SAMPLE_KEY).limit(size)


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample each group as in :func:`sample_rows`, and add the group's total row count as ``group_rows``."""
    keyed_df = with_sample_key(df, seed).withColumn("_group", struct(*group_cols))
    group_sizes = (
        df.groupBy(*group_cols)
        .count()
        .select(struct(*group_cols).alias("_group"), col("count").alias("group_rows"))
    )
    candidates = lookup_join(keyed_df, group_sizes, ["_group"]).filter(
        col(SAMPLE_KEY) * col("group_rows") <= _oversample_size(size)
    )
    return top_per_group(candidates, group_cols, [SAMPLE_KEY], size).select(
        *df.columns, "group_rows"
    )


def _oversample_size(size: int) -> float:
    """Return the expected number of rows to keep in the prefilter, which limits how many are shuffled and sorted.

    By the Chernoff bound, the probability that fewer than ``size`` rows pass is below e ** -50.
    """
    return size + 50 + math.sqrt(50**2 + 100 * size)

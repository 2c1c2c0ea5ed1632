"""Mix sources according to target weights, where a document may belong to several sources.

Spark aggregates word counts by pattern, the set of sources a document belongs to. A minimum-cost flow over
those totals assigns each pattern a word quota, and seeded sampling in Spark selects the documents to fill it.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from farehouse.llm.columns import split_words
from farehouse.llm.flows import Source, compute_capped_targets, min_cost_max_flow
from farehouse.llm.rows import KEY, join_results, join_summary, select_keyed_texts
from farehouse.session import materialize
from farehouse.sources.literals import create_literal_df

Weights = Mapping[Source, float]

MIN_BUCKET_DOCS = 1024


@dataclass(frozen=True)
class Mixture:
    """The result of :func:`mix_sources`.

    ``documents``: every input row with its ``size`` in words and its number of ``copies`` in the mixture.
    ``sources``: one row per ``source`` with its ``source_size``, its ``target`` and the words ``routed`` to it.
    """

    documents: DataFrame
    sources: DataFrame

    def rows(self) -> DataFrame:
        """Return one row per sampled copy of each document, with a 1-based ``copy`` number."""
        return self.documents.filter("copies > 0").withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> Mixture:
    """Sample ``share`` times the corpus word count, allocated across sources by weight.

    ``source_col`` holds a name or an array of names. ``weights`` may be a function of the sources found,
    sorted by code point with null last. Documents are sampled whole, at most ``max_repeats`` times, and each
    copy counts towards one source. Each pattern meets its quota to within half a document. If sources overlap
    too much for all targets to be met, ``routed`` shows the shortfall. Sampling is deterministic given the
    rows and ``seed``. Raises an error if there are more than ``max_patterns`` patterns, because the
    per-pattern totals are collected to the driver.

    A null name is treated as a regular source. Rows with a null or empty array, or whose sources have no weight,
    are never sampled; neither are null and empty texts, which have size 0. Ids may be null or duplicated. Rows
    with the same id, text and sources are sampled together, and each counts towards the quota. ``size`` and
    ``copies`` replace existing columns with these names. An empty input returns an empty mixture.
    """
    spark = docs.sparkSession
    doc_sizes = materialize(
        _compute_doc_sizes(
            select_keyed_texts(docs, id_col, text_col, sources=source_col)
        ),
        "document-sizes",
    )
    totals = doc_sizes.groupBy("pattern").agg(
        F.sum("words").alias("words"), count("*").alias("units")
    )
    totals = totals.orderBy("pattern").take(max_patterns + 1)
    if len(totals) > max_patterns:
        raise ValueError(
            f"The documents have more than {max_patterns} patterns of sources"
        )
    totals_by_pattern = {tuple(json.loads(row.pattern)): row for row in totals}

    source_sizes = Counter()
    for pattern, row in totals_by_pattern.items():
        source_sizes.update(dict.fromkeys(pattern, row.words))
    source_names = sorted(source_sizes, key=lambda source: (source is None, source))
    word_budget = share * sum(row.words for row in totals)
    targets = compute_capped_targets(
        source_sizes,
        weights(source_names) if callable(weights) else weights,
        word_budget,
        max_repeats,
    )
    source_quotas = {source: round(target) for source, target in targets.items()}
    flow = min_cost_max_flow(
        {pattern: row.words for pattern, row in totals_by_pattern.items()},
        source_quotas,
        max_repeats,
    )

    pattern_quotas = Counter()
    for source_flow in flow.values():
        pattern_quotas.update(source_flow)
    sampling_plan = create_literal_df(
        spark,
        StructType.fromDDL("pattern string, passes int, rest long, lots long"),
        [
            (
                row.pattern,
                *divmod(pattern_quotas[key], row.words or 1),
                _choose_bucket_count(row.units),
            )
            for key, row in totals_by_pattern.items()
        ],
    )
    sources = create_literal_df(
        spark,
        StructType.fromDDL(
            "source string, source_size long, target double, routed long"
        ),
        [
            (name, source_sizes[name], float(targets[name]), flow[name].total())
            for name in source_names
        ],
    )
    sampled = _sample_documents(
        doc_sizes.join(broadcast(sampling_plan), "pattern"), seed
    )
    return Mixture(join_results(docs, sampled, id_col, text_col, source_col), sources)


def _compute_doc_sizes(texts: DataFrame) -> DataFrame:
    """Return each key's ``pattern`` as JSON, its ``size``, and the total ``words`` across rows with that key."""
    sources = (
        col("sources")
        if isinstance(texts.schema["sources"].dataType, ArrayType)
        else array("sources")
    )
    pattern = coalesce(
        to_json(array_sort(array_distinct(sources.cast("array<string>")))), lit("[]")
    )
    row_sizes = texts.select(
        *KEY,
        pattern.alias("pattern"),
        F.size(split_words(col("text"))).cast("long").alias("size"),
    )
    return row_sizes.groupBy(*KEY, "pattern", "size").agg(F.sum("size").alias("words"))


def _choose_bucket_count(n_docs: int) -> int:
    """Choose a bucket count so that neither the count nor the bucket size grows faster than ``sqrt(n_docs)``."""
    return math.ceil(n_docs / max(MIN_BUCKET_DOCS, math.isqrt(n_docs)))


def _sample_documents(docs: DataFrame, seed: int) -> DataFrame:
    """Give each document of a pattern ``passes`` copies, plus one more for a random sample of ``rest`` words.

    Documents are hashed into buckets (the ``lot`` column), which are selected whole while they fit the quota.
    Only the bucket that crosses the quota boundary is processed document by document.
    """
    sample_hash = xxhash64(lit(seed), *KEY)
    docs = docs.withColumns(
        {"ticket": sample_hash, "lot": pmod(sample_hash, col("lots"))}
    )
    bucket_words = F.sum("words")
    preceding_words = (
        F.sum(bucket_words).over(Window.partitionBy("pattern").orderBy("lot"))
        - bucket_words
    )
    bucket_totals = docs.groupBy("pattern", "lot").agg(
        bucket_words.alias("lot_words"), preceding_words.alias("before")
    )
    docs = join_summary(docs, bucket_totals, ["pattern", "lot"]).withColumn(
        "room", expr("rest - before")
    )

    is_boundary_bucket = expr("room > 0 AND room < lot_words")
    non_boundary_docs = docs.filter(~is_boundary_bucket).select(
        *KEY, "size", "passes", expr("room > 0").alias("again")
    )
    boundary_docs = (
        docs.filter(is_boundary_bucket)
        .groupBy("pattern")
        .applyInArrow(_fill_remaining_quota, non_boundary_docs.schema)
    )
    copies = expr("IF(size = 0, 0, passes + CAST(again AS int))")
    return non_boundary_docs.unionByName(boundary_docs).select(
        *KEY, "size", copies.alias("copies")
    )


def _fill_remaining_quota(lot: pa.Table) -> pa.Table:
    """Greedily select documents that fit the quota in hash order, then add one more if that reduces the error."""
    lot = lot.sort_by("ticket")
    word_counts = lot["words"].to_numpy()
    remaining_quota = lot["room"][0].as_py()
    is_selected = np.zeros(len(lot), bool)
    for i, size in enumerate(word_counts):
        if size <= remaining_quota:
            is_selected[i], remaining_quota = True, remaining_quota - size
    smallest_unselected = np.where(is_selected, np.inf, word_counts).argmin()
    is_selected[smallest_unselected] = (
        word_counts[smallest_unselected] < 2 * remaining_quota
    )
    return lot.select([*KEY, "size", "passes"]).append_column(
        "again", pa.array(is_selected)
    )

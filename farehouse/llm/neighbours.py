"""Approximate nearest neighbour search by cosine similarity over learned partitions (see :mod:`farehouse.llm.routing`).

Each vector is stored in the partition that the classifier ranks highest. A query probes its top-ranked
partitions, whose vectors are then reranked exactly. Both sides are split into blocks, so task size stays
bounded regardless of partition skew or the number of queries.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farehouse.llm.batches import lengths_to_offsets
from farehouse.llm.routing import Router, partition_graph, fit_router, build_knn_graph
from farehouse.llm.rows import named
from farehouse.llm.samples import bounded_sample
from farehouse.session import materialize
from farehouse.sources.folders import Folder

SAMPLES_PER_PARTITION = 64
BLOCK_ROWS = 8192
SCORES_PER_BATCH = 1 << 20
PAIRS_PER_BATCH = 1 << 12
# Comfortably exceeds the rounding difference between a cosine from the matrix product and the final score.
ROUNDING_TOLERANCE = 1e-12

MODEL_FILE = "router.json"
CELL_KEY = ("partition", "row_block", "query_block")
RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "partition": pa.int32(),
    }
)


@dataclass(frozen=True)
class PartitionIndex:
    """A vector index holding the router, the rows (``vec_id``, ``vector``, ``partition``) and the partition sizes."""

    router: Router
    rows: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        partitions: int | None = None,
        sample_rows: int = 20_000,
        seed: int = 0,
    ) -> PartitionIndex:
        """Learn the partitions from at most ``sample_rows`` vectors, then index all valid vectors.

        By default the partition count grows with the square root of the vector count, up to a cap set by the
        sample size. Rows are dropped if their id is null, or their vector is null, all zeros, or contains a null
        or non-finite value. Rows are deduplicated, and shorter vectors are treated as zero-padded.
        Other columns are ignored, and an empty input produces an empty index.
        """
        valid_vectors = materialize(
            _filter_valid_vectors(vectors, id_col, vector_col), "vectors"
        )
        n_vectors, dim = valid_vectors.agg(count("*"), F.max(size("vector"))).first()
        sample = (
            bounded_sample(valid_vectors, sample_rows, ["vec_id", "vector"], seed)
            .toArrow()["vector"]
            .combine_chunks()
        )
        partitions = min(
            partitions or math.isqrt(n_vectors) // 2,
            len(sample) // SAMPLES_PER_PARTITION,
        )
        router = Router(np.zeros((dim or 1, 1)), np.zeros(1))
        if partitions > 1:
            unit_vectors = _l2_normalize(_to_scaled_matrix(sample, dim)).astype(
                np.float32
            )
            graph = build_knn_graph(vectors.sparkSession, unit_vectors)
            router = fit_router(
                unit_vectors,
                graph,
                partition_graph(unit_vectors, graph, partitions, seed),
                partitions,
            )
        indexed_rows = _route_to_partitions(valid_vectors, router, 1).select(
            "vec_id", "vector", col("partitions")[0].alias("partition")
        )
        indexed_rows = materialize(indexed_rows, "partitions")
        sizes = dict(indexed_rows.groupBy("partition").count().collect())
        return cls(
            router,
            indexed_rows,
            np.array(
                [sizes.get(partition, 0) for partition in range(len(router.bias))]
            ),
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder. It cannot be loaded until the write is complete."""
        target = Folder(self.rows.sparkSession, folder)
        self.rows.write.parquet(f"{target.path}/rows", compression="zstd")
        model = {
            "weights": self.router.weights,
            "bias": self.router.bias,
            "sizes": self.sizes,
        }
        target.publish_text(
            MODEL_FILE,
            json.dumps({name: values.tolist() for name, values in model.items()}),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PartitionIndex:
        """Load an index written by :meth:`save`."""
        source = Folder(spark, folder)
        model = {
            name: np.array(values)
            for name, values in json.loads(source.read_text(MODEL_FILE)).items()
        }
        return cls(
            Router(model["weights"], model["bias"]),
            spark.read.parquet(f"{source.path}/rows"),
            model["sizes"],
        )

    @property
    def partitions(self) -> int:
        """The number of partitions. Probing all of them makes the search exact."""
        return len(self.router.bias)

    def probes_for(
        self, recall: float, k: int, *, trials: int = 256, seed: int = 1
    ) -> int:
        """Estimate the minimum probe count that reaches ``recall``, using ``trials`` sampled vectors as queries."""
        queries = materialize(
            bounded_sample(self.rows.drop("partition"), trials, ["vec_id"], seed),
            "trial-queries",
        )
        ground_truth = self._nearest(queries, k, self.partitions, BLOCK_ROWS)
        routes = _route_to_partitions(
            queries, self.router, self.partitions
        ).withColumnRenamed("vec_id", "query_id")
        required_probes = array_position("partitions", col("partition"))
        (probes,) = (
            ground_truth.join(routes, "query_id")
            .agg(percentile(required_probes, recall))
            .first()
        )
        return math.ceil(probes or 1)

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int,
        *,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return the top ``k`` neighbours found per query: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        The score is the double-precision cosine similarity of the original vectors, and ties go to the smaller id.
        Rows with the query's own id are excluded. Queries are validated like indexed rows, and queries that
        share an id get a single combined result list. If a query's top ``probes`` partitions hold fewer than
        ``k + 1`` rows (allowing for a self-match), the next most probable partitions are probed as well.
        """
        if min(k, probes, block_rows) < 1:
            raise ValueError(
                "A search needs at least one neighbour, one probe and one row in a block"
            )
        neighbours = self._nearest(
            _filter_valid_vectors(queries, id_col, vector_col), k, probes, block_rows
        )
        return neighbours.select("query_id", "rank", "vec_id", "score")

    def _nearest(
        self, queries: DataFrame, k: int, probes: int, block_rows: int
    ) -> DataFrame:
        routed_queries = materialize(
            _route_to_partitions(queries, self.router, probes, self.sizes, k + 1),
            "routed-queries",
        )
        query_probes = routed_queries.select(
            "vec_id", "vector", explode("partitions").alias("partition")
        )

        def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
            return df.groupBy("partition").agg(
                ceil(count("*") / block_rows).alias(output_col)
            )

        # Small enough to broadcast: one row per partition, and the sample size caps the partition count.
        block_counts = materialize(
            count_blocks(self.rows, "row_blocks").join(
                count_blocks(query_probes, "query_blocks"), "partition"
            ),
            "grid",
        )

        def assign_cells(
            df: DataFrame, block_col: str, other_block_col: str
        ) -> DataFrame:
            """Hash each row into one block on its own side and replicate it for every block on the other side."""
            assigned = df.join(broadcast(block_counts), "partition")
            assigned = assigned.withColumn(
                block_col, pmod(xxhash64("vec_id", "vector"), col(f"{block_col}s"))
            )
            assigned = assigned.withColumn(
                other_block_col,
                explode(sequence(lit(0), col(f"{other_block_col}s") - 1)),
            )
            return assigned.select(
                *CELL_KEY,
                "vec_id",
                "vector",
                lit(block_col == "query_block").alias("asks"),
            )

        def rerank(cell: pa.Table) -> pa.Table:
            return _rerank(cell, k)

        cell_rows = assign_cells(query_probes, "query_block", "row_block").union(
            assign_cells(self.rows, "row_block", "query_block")
        )
        candidates = cell_rows.groupBy(*CELL_KEY).applyInArrow(
            rerank, from_arrow_schema(RESULT_SCHEMA)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.withColumn("rank", rank).where(col("rank") <= k)


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < math.inf

    rows = vectors.select(
        named(id_col).cast("long").alias("vec_id"), named(vector_col).alias("vector")
    )
    is_valid_vector = forall("vector", is_finite) & exists("vector", lambda x: x != 0)
    return rows.where(isnotnull("vec_id") & is_valid_vector).distinct()


def _route_to_partitions(
    df: DataFrame,
    router: Router,
    probes: int,
    sizes: np.ndarray | None = None,
    min_rows: int = 0,
) -> DataFrame:
    """Add each row's top ``probes`` ``partitions`` in rank order, or more if needed to cover ``min_rows`` rows."""
    dim = len(router.weights)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranked_partitions = router.ranked(
                _l2_normalize(_to_scaled_matrix(batch["vector"], dim))[:, :dim]
            )
            is_probed = (
                np.zeros(ranked_partitions.shape, bool)
                if sizes is None
                else sizes[ranked_partitions].cumsum(axis=1) - sizes[ranked_partitions]
                < min_rows
            )
            is_probed[:, :probes] = True
            offsets = lengths_to_offsets(is_probed.sum(axis=1)).astype(np.int32)
            yield batch.append_column(
                "partitions",
                pa.ListArray.from_arrays(offsets, ranked_partitions[is_probed]),
            )

    return df.mapInArrow(route, f"{df.schema.toDDL()}, partitions array<int>")


def _to_scaled_matrix(vectors: pa.ListArray, min_dim: int = 1) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix with at least ``min_dim`` columns.

    Each row is scaled by a power of two, which is exact and prevents overflow.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _first_n_per_group(groups: np.ndarray, order: np.ndarray, n: int) -> np.ndarray:
    """Return the first ``n`` indices of each group. ``order`` must sort by group first."""
    return order[
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) < n
    ]


def _rerank(cell: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` indexed rows by exact cosine similarity for each query in a cell."""
    ids, is_query, partition = (
        cell[name].to_numpy() for name in ("vec_id", "asks", "partition")
    )
    query_rows = np.flatnonzero(is_query)
    indexed_rows = np.flatnonzero(~is_query)
    if not len(query_rows) or not len(indexed_rows):
        return RESULT_SCHEMA.empty_table()
    matrix = _to_scaled_matrix(cell["vector"].combine_chunks())
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    unit_vectors = matrix / norms[:, None]

    # Among duplicate vectors, only the smallest ids can make the top k. Keep one extra in case of a self-match.
    _, duplicate_groups = np.unique(
        matrix[indexed_rows].view(f"V{8 * matrix.shape[1]}").ravel(),
        return_inverse=True,
    )
    indexed_rows = indexed_rows[
        _first_n_per_group(
            duplicate_groups, np.lexsort((ids[indexed_rows], duplicate_groups)), k + 1
        )
    ]

    results = []
    candidates = unit_vectors[indexed_rows].T
    effective_k = min(k, len(indexed_rows))
    batch_size = max(1, SCORES_PER_BATCH // len(indexed_rows))
    for query_batch in np.split(
        query_rows, range(batch_size, len(query_rows), batch_size)
    ):
        approx_scores = np.where(
            ids[query_batch, None] == ids[indexed_rows],
            -np.inf,
            unit_vectors[query_batch] @ candidates,
        )
        cutoff = np.partition(approx_scores, -effective_k, axis=1)[
            :, -effective_k, None
        ]
        query_idx, row_idx = np.nonzero(
            (approx_scores >= cutoff - ROUNDING_TOLERANCE) & (approx_scores > -np.inf)
        )
        query_idx, row_idx = query_batch[query_idx], indexed_rows[row_idx]

        chunks = (
            slice(start, start + PAIRS_PER_BATCH)
            for start in range(0, len(row_idx) + 1, PAIRS_PER_BATCH)
        )
        dot_products = np.concatenate(
            [
                (matrix[query_idx[chunk]] * matrix[row_idx[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )
        scores = dot_products / (norms[query_idx] * norms[row_idx])
        top_k = _first_n_per_group(
            query_idx, np.lexsort((ids[row_idx], -scores, query_idx)), k
        )
        results.append(
            pa.table(
                [
                    ids[query_idx[top_k]],
                    ids[row_idx[top_k]],
                    scores[top_k],
                    partition[row_idx[top_k]],
                ],
                schema=RESULT_SCHEMA,
            )
        )
    return pa.concat_tables(results)

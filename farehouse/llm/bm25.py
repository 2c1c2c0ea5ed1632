"""BM25 scoring over token ids, using corpus-wide statistics and a per-shard inverted index."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.batches import (
    to_bytes_and_offsets,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    sliced,
)

K1, B = 1.2, 0.75
ID_BYTES_PER_BATCH = 1 << 19
# A term is common if over 1/N of a shard's documents contain it, so its dense row is at most N times its posting list.
COMMON_TERM_DIVISOR = 16


@dataclass(frozen=True)
class Postings:
    """Distinct terms and their weights per document, in CSR layout. Entries for document d begin at ``starts[d]``."""

    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def strongest_terms(self) -> np.ndarray:
        """Return the highest-weighted term of each document."""
        # Positive floats sort in the same order as their bit patterns.
        sort_keys = self.weights.view(np.int32).astype(np.int64) << 32 | self.terms
        return (np.maximum.reduceat(sort_keys, self.starts[:-1]) & 0xFFFFFFFF).astype(
            np.int32
        )


@dataclass(frozen=True)
class Bm25:
    """Corpus statistics for BM25 scoring. Memory use is proportional to the vocabulary size."""

    idf: np.ndarray
    mean_length: float
    id_type: np.dtype

    @classmethod
    def fit(cls, tokenized: DataFrame, vocab_size: int, id_type: np.dtype) -> Bm25:
        """Compute each term's inverse document frequency and the mean document length over the corpus."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_freqs = np.zeros(vocab_size, np.int64)
            num_docs = 0
            num_tokens = 0
            for batch in sliced(batches, "ids", ID_BYTES_PER_BATCH):
                _, term_ids, _, doc_lengths = _term_counts(batch["ids"], id_type)
                doc_freqs += np.bincount(term_ids, minlength=vocab_size)
                num_docs = num_docs + len(doc_lengths)
                num_tokens = num_tokens + doc_lengths.sum()
            counts = np.append(doc_freqs, [num_docs, num_tokens])
            yield pa.record_batch(
                {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        partial_counts = tokenized.select("ids").mapInArrow(
            count_partition, "slot long, count long"
        )
        counts = np.zeros(vocab_size + 2)
        for slot, total in partial_counts.groupBy("slot").agg(F.sum("count")).collect():
            counts[slot] = total
        doc_freqs, (num_docs, num_tokens) = counts[:vocab_size], counts[vocab_size:]
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(
            idf.astype(np.float32), float(num_tokens / max(num_docs, 1)), id_type
        )

    def postings(self, token_ids: pa.Array) -> Postings:
        """Compute BM25 term weights per document. Each document must have at least one token."""
        sizes, terms, weights = [], [], []
        for batch in sliced(
            [pa.record_batch({"ids": token_ids})], "ids", ID_BYTES_PER_BATCH
        ):
            num_terms, term_ids, term_freqs, doc_lengths = _term_counts(
                batch["ids"], self.id_type
            )
            length_norm = np.repeat(
                (K1 * (1 - B + B * doc_lengths / self.mean_length)).astype(np.float32),
                num_terms,
            )
            sizes.append(num_terms)
            terms.append(term_ids)
            weights.append(
                self.idf.take(term_ids)
                * term_freqs
                * (K1 + 1)
                / (term_freqs + length_norm)
            )
        return Postings(
            lengths_to_offsets(np.concatenate(sizes)),
            np.concatenate(terms),
            np.concatenate(weights),
        )


class InvertedIndex:
    """Inverted index of one shard, with posting lists for rare terms and dense weight rows for common terms.

    Batched queries share one pass over the dense rows, making it practical to query with every term of a document.
    """

    def __init__(self, postings: Postings) -> None:
        self.by_doc = postings
        self.size = len(postings.starts) - 1
        doc_indices = np.repeat(
            np.arange(self.size, dtype=np.int32), np.diff(postings.starts)
        )
        doc_freqs = np.bincount(postings.terms)
        is_common = doc_freqs * COMMON_TERM_DIVISOR > self.size

        # All rare terms map to row 0, which is zeroed out.
        self.row_of = np.cumsum(is_common, dtype=np.int32) * is_common
        self.rows = np.zeros((is_common.sum() + 1, self.size), np.float32)
        row_indices = self.row_of.take(postings.terms)
        self.rows[row_indices, doc_indices] = postings.weights
        self.rows[0] = 0

        rare_indices = np.flatnonzero(row_indices == 0)
        rare_indices = rare_indices.take(
            np.argsort(postings.terms.take(rare_indices), kind="stable")
        )
        self.docs = doc_indices.take(rare_indices)
        self.weights = postings.weights.take(rare_indices)
        self.lengths = doc_freqs * ~is_common
        self.starts = lengths_to_offsets(self.lengths)

    def scores(self, seeds: Sequence[int]) -> np.ndarray:
        """Score every document against each seed document, using the seed's distinct terms as the query."""
        query_matrix = np.zeros((len(seeds), len(self.rows)), np.float32)
        rare_scores = np.empty((len(seeds), self.size), np.float32)
        for i, seed in enumerate(seeds):
            query_terms = self.by_doc.terms[
                self.by_doc.starts[seed] : self.by_doc.starts[seed + 1]
            ]
            query_matrix[i, self.row_of.take(query_terms)] = 1
            posting_indices = concat_ranges(
                self.starts.take(query_terms), self.lengths.take(query_terms)
            )
            rare_scores[i] = np.bincount(
                self.docs.take(posting_indices),
                self.weights.take(posting_indices),
                self.size,
            )
        return rare_scores + query_matrix @ self.rows


def _term_counts(token_ids: pa.Array, id_type: np.dtype) -> tuple[np.ndarray, ...]:
    """Return each document's distinct term count, distinct term ids, term frequencies and length, as flat arrays."""
    data, offsets = to_bytes_and_offsets(token_ids)
    doc_lengths = np.diff(offsets) // id_type.itemsize
    shift = 8 * id_type.itemsize
    doc_prefixes = (
        np.arange(
            len(doc_lengths) + 1, dtype=np.min_scalar_type(len(doc_lengths) << shift)
        )
        << shift
    )
    doc_term_keys = np.repeat(doc_prefixes[:-1], doc_lengths) | data.view(id_type)
    doc_term_keys.sort()
    run_starts = np.flatnonzero(is_run_start(doc_term_keys))
    distinct_keys = doc_term_keys.take(run_starts)
    term_freqs = np.diff(run_starts, append=len(doc_term_keys)).astype(np.float32)
    return (
        np.diff(np.searchsorted(distinct_keys, doc_prefixes)),
        distinct_keys.astype(id_type),
        term_freqs,
        doc_lengths,
    )

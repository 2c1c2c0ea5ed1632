"""Pack documents into training sequences so that related documents share a context window.

Documents are sharded by their highest-weighted term to co-locate likely neighbours. Each shard builds a BM25
inverted index, weighted by corpus-wide statistics, and queries it to fill its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from farehouse.llm.batches import (
    binary_column,
    to_bytes_and_offsets,
    lengths_to_offsets,
    sliced,
    limit_arrow_batch_size,
)
from farehouse.llm.bm25 import ID_BYTES_PER_BATCH, Bm25, InvertedIndex
from farehouse.llm.rows import select_keyed_texts
from farehouse.llm.tokens import Vocabulary, tokenize
from farehouse.session import materialize

PIECE_SCHEMA = "doc_id long, row_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Fixed per-document cost in tokens when sizing shards, which limits the number of tiny documents per shard.
DOCUMENT_OVERHEAD = 256
SEEDS_PER_BATCH = 64
# Sentinel scores for duplicate and already packed documents. Both are lower than any BM25 score.
COPY_SCORE, USED_SCORE = -1.0, -2.0


def pack_by_retrieval(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 2048,
    shard_tokens: int = 3_000_000,
) -> DataFrame:
    """Tokenize documents, split them into pieces and pack the pieces into sequences of ``window`` tokens.

    Each window starts with a seed document and is filled with its best unused neighbours, scored on all its terms.
    The remainder of an overflowing document seeds a later window, so only a shard's last sequence needs padding.
    Duplicates within a window would teach a model to copy, so they are added only if the shard has nothing else left.

    Returns per piece: ``doc_id``; ``row_id``, which uniquely identifies the input row; its ``start`` and ``length``
    within the ``doc_tokens``; its ``sequence_id`` and ``offset`` in that sequence; and ``ids``, as little-endian
    32-bit integers.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only the end
    token, and a long text spans as many sequences as needed. Ties go to the smaller id.
    Other columns are ignored, and an empty input returns no rows.
    """
    if min(window, shard_tokens) < 1:
        raise ValueError("Windows and shards cannot be empty")
    id_type = vocabulary.id_type
    tokenized = tokenize(select_keyed_texts(docs, id_col, text_col), vocabulary)
    with limit_arrow_batch_size(docs.sparkSession):
        tokenized = materialize(
            tokenized.withColumn("row_id", monotonically_increasing_id()), "tokens"
        )
        bm25 = Bm25.fit(tokenized, vocabulary.size, id_type)
        sharded = _shard_by_topic(tokenized, bm25, shard_tokens)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("row_id", "ascending")])
        token_ids = shard["ids"].combine_chunks()
        data, offsets = to_bytes_and_offsets(token_ids)
        lengths = np.diff(offsets) // id_type.itemsize
        duplicate_groups = token_ids.dictionary_encode().indices.to_numpy()
        pieces = _fill_windows(
            InvertedIndex(bm25.postings(token_ids)), lengths, duplicate_groups, window
        )
        doc_idx, start, length, sequence, offset = np.array(sorted(pieces), np.int64).T
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(doc_idx),
                "row_id": shard["row_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": lengths[doc_idx],
                "sequence_id": (shard["shard"][0].as_py() << 32) + sequence,
                "offset": offset,
                "ids": binary_column(
                    data.view(id_type).astype("<u4"), lengths_to_offsets(length)
                ),
            }
        )

    return sharded.groupBy("shard").applyInArrow(pack_shard, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``sequence_id``, ``n_tokens`` and ``ids``.

    Sequences are padded to ``window`` unless their length is a power of two, which forms its own batch shape.
    """
    ordered_pieces = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(
        ordered_pieces, lit(b""), lambda acc, piece: concat(acc, piece)
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated_ids.alias("ids")
    )
    padded_ids = rpad("ids", 4 * window, lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded_ids)
    )


def _shard_by_topic(tokenized: DataFrame, bm25: Bm25, shard_tokens: int) -> DataFrame:
    """Range-partition documents by topic into evenly loaded shards. A large topic spans several shards."""

    def with_topics(keep_cols: list[str]) -> DataFrame:
        def assign_topics(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches, "ids", ID_BYTES_PER_BATCH):
                load = (
                    np.diff(to_bytes_and_offsets(batch["ids"])[1])
                    // bm25.id_type.itemsize
                    + DOCUMENT_OVERHEAD
                )
                topic = bm25.postings(batch["ids"]).strongest_terms()
                yield pa.record_batch(
                    {name: batch[name] for name in keep_cols}
                    | {"topic": topic, "load": load}
                )

        return tokenized.mapInArrow(
            assign_topics,
            tokenized.select(*keep_cols)
            .schema.add("topic", "integer")
            .add("load", "long"),
        )

    # Each topic is a term, so the vocabulary size bounds both this unpartitioned window and the broadcast.
    topic_load = F.sum("load")
    topic_offset = F.sum(topic_load).over(Window.orderBy("topic")) - topic_load
    topic_ranges = (
        with_topics([])
        .groupBy("topic")
        .agg(topic_load.alias("span"), topic_offset.alias("before"))
    )
    position = col("before") + pmod(xxhash64("doc_id", "row_id"), col("span"))
    docs_with_ranges = with_topics(tokenized.columns).join(
        broadcast(materialize(topic_ranges, "topics")), "topic"
    )
    sharded = docs_with_ranges.select(
        *tokenized.columns, floor(position / shard_tokens).cast("int").alias("shard")
    )
    # Assign shards to partitions round-robin, since hash partitioning would load the tasks unevenly.
    return sharded.repartitionById(
        int(tokenized.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard"
    )


def _fill_windows(
    index: InvertedIndex, lengths: np.ndarray, duplicate_groups: np.ndarray, window: int
) -> Iterator[tuple]:
    """Yield a shard's pieces as (document, start, length, sequence, offset).

    Identical documents share a value in ``duplicate_groups``.
    """
    remaining_tokens = lengths.copy()
    packed_tokens = 0
    for seed_idx, scores in _iter_seed_documents(index, lengths, remaining_tokens):
        doc_idx = seed_idx
        while remaining_tokens[doc_idx]:
            sequence, offset = divmod(packed_tokens, window)
            length = min(remaining_tokens[doc_idx], window - offset)
            yield doc_idx, lengths[doc_idx] - remaining_tokens[
                doc_idx
            ], length, sequence, offset
            remaining_tokens[doc_idx] -= length
            packed_tokens += length
            if packed_tokens % window:
                np.minimum(
                    scores,
                    COPY_SCORE,
                    out=scores,
                    where=duplicate_groups == duplicate_groups[doc_idx],
                )
                scores[doc_idx] = USED_SCORE
                doc_idx = scores.argmax()
            elif doc_idx != seed_idx:
                break


def _iter_seed_documents(
    index: InvertedIndex, lengths: np.ndarray, remaining_tokens: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each document with unpacked tokens and its neighbours' scores, partially packed documents first."""
    while len(pending_docs := np.flatnonzero(remaining_tokens)):
        seed_indices = pending_docs[
            np.argsort(
                remaining_tokens[pending_docs] == lengths[pending_docs], kind="stable"
            )[:SEEDS_PER_BATCH]
        ]
        for seed_idx, scores in zip(
            seed_indices, index.scores(seed_indices), strict=True
        ):
            if remaining_tokens[seed_idx]:
                yield seed_idx, np.where(remaining_tokens > 0, scores, USED_SCORE)

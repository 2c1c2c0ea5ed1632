"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from farehouse.llm.batches import binary_column, sliced

TEXT_BYTES_PER_BATCH = 4 << 20
ENCODE_BATCH_BYTES = 16 << 10
MAX_CACHED_WORDS = 1_500_000
# Uncached words are concatenated for encoding, each followed by a delimiter that rarely occurs in text.
WORDS_PER_STRING = 128
WORD_END = "\x07"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document token id.

    Set ``by_word`` if the tokenizer drops whitespace and no token spans it. Each distinct
    word is then encoded only once, which gives the same ids several times faster.
    """

    definition: str
    size: int
    end_id: int
    by_word: bool

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> Vocabulary:
        """Load a tokenizer file. The file only needs to exist on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(definition, size, end_id, by_word)

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype, uint16 or uint32, that fits every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")


def tokenize(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text``, returning ``doc_id`` and ``ids``, the raw bytes of a ``vocabulary.id_type`` array."""
    broadcast_state = texts.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )
    id_type = vocabulary.id_type
    end_id = vocabulary.end_id
    encoder_cls = _WordEncoder if vocabulary.by_word else _Encoder

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse the broadcast value across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = encoder_cls(
                broadcast_state.value["definition"], id_type
            )
        for batch in sliced(batches, "text", TEXT_BYTES_PER_BATCH):
            id_lists = broadcast_state.value["encoder"].encode(batch["text"])
            offsets = id_lists.offsets.to_numpy()
            ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id)
            yield batch.select(["doc_id"]).append_column(
                "ids", binary_column(ids, offsets + np.arange(len(offsets)))
            )
        pa.default_memory_pool().release_unused()

    return texts.select("doc_id", "text").mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )


class _Encoder:
    """Encodes whole texts."""

    def __init__(self, definition: str, id_type: np.dtype) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.list_type = pa.list_(pa.from_numpy_dtype(id_type))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], self.list_type)]
        for batch in sliced(
            [pa.record_batch({"text": texts})], "text", ENCODE_BATCH_BYTES
        ):
            encodings = self.tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self.list_type)
            )
        return pa.concat_arrays(chunks)


class _WordEncoder(_Encoder):
    """Caches token ids per word and encodes only cache misses."""

    def __init__(self, definition: str, id_type: np.dtype) -> None:
        super().__init__(definition, id_type)
        self.words, self.ids = pa.chunked_array([], pa.string()), pa.chunked_array(
            [], self.list_type
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        match_idx = pc.index_in(self.words, distinct_words)
        hit_idx = match_idx.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(distinct_words)), hit_idx)
        new_words = distinct_words.take(miss_idx)
        new_ids = self._encode_new(new_words)
        ids = pa.concat_arrays([*self.ids.filter(match_idx.is_valid()).chunks, new_ids])
        # Frequent words tend to appear early, so cache the first words seen and never evict.
        if len(self.words) < MAX_CACHED_WORDS:
            self.words = pa.chunked_array([*self.words.chunks, new_words])
            self.ids = pa.chunked_array([*self.ids.chunks, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_idx, miss_idx])))

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode words as delimited strings to amortize the tokenizer's per-call overhead.

        Falls back to encoding each word separately if the delimiters cannot be identified in the output.
        """
        delimiter_ids = self.tokenizer.encode(WORD_END, add_special_tokens=False).ids
        group_offsets = np.append(
            np.arange(0, len(words), WORDS_PER_STRING), len(words)
        ).astype(np.int32)
        delimited_words = pc.binary_join_element_wise(words, WORD_END, " ")
        ids = (
            super()
            .encode(
                pc.binary_join(
                    pa.ListArray.from_arrays(group_offsets, delimited_words), " "
                )
            )
            .values.to_numpy()
        )
        delimiter_positions = np.flatnonzero(np.isin(ids, delimiter_ids))
        if len(delimiter_ids) != 1 or len(delimiter_positions) != len(words):
            return super().encode(words)
        offsets = np.append(
            0, delimiter_positions - np.arange(len(delimiter_positions))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, delimiter_positions))

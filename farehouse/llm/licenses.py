"""Detect licence notices with an exact set-similarity join of text blocks and templates (Xiao et al., 2008).

Each text is scanned once and reduced to the positions of in-vocabulary words, since no other word can
contribute to an overlap. Words are ordered by ascending document frequency for prefix filtering: a block
and a template with enough overlap must share a token in their prefixes, which serves as the join key.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_sort,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from farehouse.llm.batches import (
    binary_column,
    to_bytes_and_offsets,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    sliced,
    limit_arrow_batch_size,
)
from farehouse.llm.license_texts import PHRASES, TEMPLATES
from farehouse.llm.rows import select_keyed_texts
from farehouse.session import materialize
from farehouse.sources.literals import create_literal_df

# Lowercases A-Z and maps every non-alphanumeric ASCII byte to a space.
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits else 0x20
    for byte in range(256)
).lower()

# An occurrence of an in-vocabulary word: its word position in the text and its vocabulary id.
WORD_OCCURRENCE_DTYPE = np.dtype([("place", "<i4"), ("word", "<i4")])
SCAN_SCHEMA = "doc_id long, n_words long, phrases array<struct<word: long, label: string>>, known binary, words array<int>"

BYTES_PER_BATCH = 2 << 20
# Limits the size of the broadcast index and of the word counts collected to the driver.
MAX_INDEX_WORDS = 5_000_000


@dataclass(frozen=True)
class _Template:
    label: str
    words: frozenset[str]
    stride: int
    overlap: int

    @property
    def prefix(self) -> int:
        """The prefix length. A block missing this many template words cannot reach the required overlap."""
        return len(self.words) - self.overlap + 1


def license_words(text: str) -> list[str]:
    """Tokenize a text as the scan does, into normalized runs of letters, digits and non-ASCII characters."""
    return [
        word.decode() for word in text.encode().translate(NORMALIZATION_TABLE).split()
    ]


def scan_licenses(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Find every block that contains at least a ``threshold`` fraction of a template's distinct words.

    ``templates`` and ``phrases`` map texts to labels. A template's stride is its word count rounded up to a
    power of two. Blocks are two strides long and start at every stride, so a notice fits entirely within one
    block regardless of line breaks. A phrase matches only where its words are consecutive.

    Returns per row: ``doc_id``; ``n_words``; ``phrases``, each with its starting ``word`` (0-based) and ``label``;
    ``blocks``, each with the same fields plus ``containment``; the sorted distinct ``labels`` of both; and
    ``score``, the highest containment, where a phrase match counts as 1 and no match as 0.

    Null and empty texts have no words. Each row is scanned independently, including duplicates and rows with a
    null id. Other columns are ignored, and an empty input returns no rows.
    """
    if not 0 < threshold <= 1 or not all(map(license_words, [*templates, *phrases])):
        raise ValueError(
            "The threshold must be in (0, 1], and every template and phrase needs a word"
        )
    parsed_templates = [
        _parse_template(text, label, threshold) for text, label in templates.items()
    ]
    if (
        sum(len(template.words) * template.prefix for template in parsed_templates)
        > MAX_INDEX_WORDS
    ):
        raise ValueError(
            "The templates are too large to broadcast; scan for them in several runs"
        )
    vocabulary = sorted(
        {word for text in [*templates, *phrases] for word in license_words(text)}
    )
    word_to_id = {word: i for i, word in enumerate(vocabulary)}
    encoded_phrases = [
        ([word_to_id[word] for word in license_words(phrase)], label)
        for phrase, label in phrases.items()
    ]

    texts = select_keyed_texts(docs, id_col, text_col).select("doc_id", "text")
    scanned = texts.mapInArrow(
        partial(_scan, pa.array(vocabulary, pa.string()), encoded_phrases), SCAN_SCHEMA
    )
    with limit_arrow_batch_size(docs.sparkSession):
        scanned = materialize(
            scanned.withColumn("row_id", monotonically_increasing_id()), "known-words"
        )

    doc_freqs = dict(scanned.select(explode("words")).groupBy("col").count().collect())
    word_to_rank = {
        word: i
        for i, word in enumerate(
            sorted(vocabulary, key=lambda word: doc_freqs.get(word_to_id[word], 0))
        )
    }
    matches = _containment_join(
        _build_candidate_blocks(
            scanned,
            parsed_templates,
            np.array([word_to_rank[word] for word in vocabulary]),
        ),
        parsed_templates,
        word_to_rank,
    )
    sorted_matches = sort_array(collect_list(struct("word", "label", "containment")))
    results = scanned.join(
        matches.groupBy("row_id").agg(sorted_matches.alias("found")), "row_id", "left"
    )

    blocks = coalesce("found", array())
    labels = array_sort(array_union("phrases.label", blocks["label"]))
    score = greatest(
        array_max(blocks["containment"]), (size("phrases") > 0).cast("double")
    )
    return results.select(
        "doc_id",
        "n_words",
        "phrases",
        blocks.alias("blocks"),
        labels.alias("labels"),
        score.alias("score"),
    )


def _parse_template(text: str, label: str, threshold: float) -> _Template:
    words = license_words(text)
    min_overlap = math.ceil(Fraction(str(threshold)) * len(set(words)))
    return _Template(
        label, frozenset(words), 1 << (len(words) - 1).bit_length(), min_overlap
    )


def _containment_join(
    blocks: DataFrame, templates: list[_Template], word_to_rank: Mapping[str, int]
) -> DataFrame:
    """Return the (block, template) pairs that meet the template's minimum overlap."""
    index_rows = []
    for template in templates:
        ranks = sorted(word_to_rank[word] for word in template.words)
        index_rows += [
            (template.stride, token, position, ranks, template.overlap, template.label)
            for position, token in enumerate(ranks[: template.prefix])
        ]
    schema = "stride int, token int, template_at int, template array<int>, overlap int, label string"
    prefix_index = create_literal_df(
        blocks.sparkSession, StructType.fromDDL(schema), index_rows
    )

    def get_preceding_tokens(tokens_col: str, position_col: str) -> Column:
        return F.slice(tokens_col, 1, col(position_col))

    n_tokens = size("tokens")
    min_overlap = col("overlap")
    prefix = F.slice("tokens", 1, n_tokens - col("least_overlap") + 1)
    probes = blocks.select("*", posexplode(prefix).alias("block_at", "token"))
    length_filter = n_tokens >= min_overlap
    positional_filter = (
        least(n_tokens - col("block_at"), size("template") - col("template_at"))
        >= min_overlap
    )
    candidates = probes.join(broadcast(prefix_index), ["stride", "token"]).filter(
        length_filter & positional_filter
    )

    # Verify each pair only at its first shared token, which deduplicates pairs without a shuffle.
    has_earlier_match = arrays_overlap(
        get_preceding_tokens("tokens", "block_at"),
        get_preceding_tokens("template", "template_at"),
    )
    overlap = size(array_intersect("tokens", "template"))
    verified = candidates.filter(~has_earlier_match & (overlap >= min_overlap))
    return verified.select(
        "row_id", "word", "label", (overlap / size("template")).alias("containment")
    )


def _build_candidate_blocks(
    scanned: DataFrame, templates: list[_Template], ranks: np.ndarray
) -> DataFrame:
    """Return each stride's blocks as sorted word ranks, skipping those with too few in-vocabulary words to match."""
    strides = {template.stride for template in templates}
    min_overlap_by_stride = {
        stride: min(t.overlap for t in templates if t.stride == stride)
        for stride in strides
    }

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "known", BYTES_PER_BATCH):
            data, offsets = to_bytes_and_offsets(batch["known"])
            occurrences = data.view(WORD_OCCURRENCE_DTYPE)
            row_indices = np.repeat(
                np.arange(len(batch)),
                np.diff(offsets) // WORD_OCCURRENCE_DTYPE.itemsize,
            )
            for stride, min_overlap in min_overlap_by_stride.items():
                block_offsets = lengths_to_offsets(
                    batch["n_words"].to_numpy() // stride + 1
                )
                pairs = (
                    block_offsets[row_indices] + occurrences["place"] // stride
                ) * len(ranks) + ranks[occurrences["word"]]
                pairs = np.sort(
                    np.concatenate(
                        [pairs, pairs[occurrences["place"] >= stride] - len(ranks)]
                    )
                )
                block_ids, tokens = np.divmod(pairs[is_run_start(pairs)], len(ranks))

                starts = np.flatnonzero(is_run_start(block_ids))
                sizes = np.diff(starts, append=len(block_ids))
                starts = starts[sizes >= min_overlap]
                sizes = sizes[sizes >= min_overlap]
                block_rows = (
                    np.searchsorted(block_offsets, block_ids[starts], side="right") - 1
                )
                yield pa.record_batch(
                    {
                        "row_id": batch["row_id"].take(block_rows),
                        "word": (block_ids[starts] - block_offsets[block_rows])
                        * stride,
                        "stride": np.full(len(starts), stride, np.int32),
                        "least_overlap": np.full(len(starts), min_overlap, np.int32),
                        "tokens": _to_list_array(
                            lengths_to_offsets(sizes),
                            tokens[concat_ranges(starts, sizes)].astype(np.int32),
                        ),
                    }
                )

    schema = "row_id long, word long, stride int, least_overlap int, tokens array<int>"
    return scanned.select("row_id", "n_words", "known").mapInArrow(
        split_into_blocks, schema
    )


def _scan(
    vocabulary: pa.Array, phrases: list, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's word count, phrase matches, in-vocabulary word occurrences and distinct word ids."""
    for batch in sliced(batches, "text", BYTES_PER_BATCH):
        data, offsets = to_bytes_and_offsets(batch["text"])
        normalized = binary_column(
            np.frombuffer(data.tobytes().translate(NORMALIZATION_TABLE), np.uint8),
            offsets,
        ).view(pa.string())
        normalized = pc.ascii_trim_whitespace(normalized)
        # Replace empty strings with null, since they would otherwise split into one empty word.
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(normalized, ""), None, normalized)
        )
        word_offsets = word_lists.offsets.to_numpy()
        word_ids = pc.index_in(word_lists.values, vocabulary).fill_null(-1).to_numpy()

        in_vocab_indices = np.flatnonzero(word_ids >= 0)
        occurrence_offsets = np.searchsorted(in_vocab_indices, word_offsets)
        row_indices = np.repeat(np.arange(len(batch)), np.diff(occurrence_offsets))
        occurrences = np.rec.fromarrays(
            [in_vocab_indices - word_offsets[row_indices], word_ids[in_vocab_indices]],
            WORD_OCCURRENCE_DTYPE,
        )
        distinct_word_rows, distinct_word_ids = np.divmod(
            np.unique(row_indices * len(vocabulary) + word_ids[in_vocab_indices]),
            len(vocabulary),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(word_offsets).astype(np.int64),
                "phrases": _find_phrases(word_ids, word_offsets, phrases),
                "known": binary_column(occurrences, occurrence_offsets),
                "words": _to_list_array(
                    np.searchsorted(distinct_word_rows, np.arange(len(word_offsets))),
                    distinct_word_ids.astype(np.int32),
                ),
            }
        )


def _find_phrases(
    word_ids: np.ndarray, word_offsets: np.ndarray, phrases: list
) -> pa.Array:
    """Return the (position, label) phrase matches per text. ``word_offsets`` delimits the texts in ``word_ids``."""
    matches = [[] for _ in word_offsets[1:]]
    for phrase, label in phrases:
        starts = np.flatnonzero(word_ids == phrase[0])
        rows = np.searchsorted(word_offsets, starts, side="right") - 1
        is_match = starts + len(phrase) <= word_offsets[rows + 1]
        for i, word_id in enumerate(phrase):
            is_match &= word_ids.take(starts + i, mode="clip") == word_id
        for row, start in zip(rows[is_match], starts[is_match], strict=True):
            matches[row].append((start - word_offsets[row], label))
    return pa.array(
        list(map(sorted, matches)),
        pa.list_(pa.struct({"word": pa.int64(), "label": pa.string()})),
    )


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

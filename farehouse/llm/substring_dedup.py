"""Exact substring deduplication: remove long byte sequences that occur more than once in a corpus (Lee et al., 2022).

The suffix index finds candidate anchors whose suffixes share a prefix. Texts are compared byte for byte only around
those candidates. The unit of comparison is a segment: the bytes of consecutive windows that share the same anchor.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from farehouse.llm.batches import (
    to_bytes_and_offsets,
    is_run_start,
    concat_ranges,
    sliced,
    limit_arrow_batch_size,
    rebatch_by_group,
)
from farehouse.llm.rows import KEY, select_keyed_texts
from farehouse.llm.suffix_index import TEXT_BYTES_PER_BATCH, SuffixIndex
from farehouse.llm.suffixes import find_anchors, strings_at
from farehouse.operators.joins import union_all
from farehouse.session import (
    estimate_size_bytes,
    round_up_to_core_multiple,
    materialize,
    create_temp_folder,
)

# ``start`` is the first window's offset in the text, and ``lead`` is the anchor's offset in that window. A segment
# already confirmed as a full duplicate has a negative ``lead`` and null ``content``.
SEGMENT_SCHEMA = (
    "owner long, digest long, start long, windows long, lead long, content binary"
)
SPANS_TYPE = "array<struct<start: long, end: long>>"

# The index is about a third of the input size, so this gives reasonably sized files. Spark caps the bucket count.
INPUT_BYTES_PER_BUCKET = 128 << 20
MAX_BUCKETS = 100_000

SEGMENTS_PER_BATCH = 10_000
MAX_CACHED_SEGMENTS = 100_000
COMPARISON_BATCH_SIZE = 128
WINDOWS_IN_A_TURN = 16_384
# Successive segment widths, in windows, used to split the segments of a hot anchor.
SPLIT_WIDTHS = (32, 6, 1)


def remove_repeated_strings(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 200,
    depth: int = 32,
    batches: int = 4,
    crowd: int = 1024,
) -> DataFrame:
    """Index a corpus in ``batches`` of roughly equal size, then run :func:`remove_indexed_repeats` on all of it."""
    if batches < 1:
        raise ValueError("A corpus comes in at least one batch")
    spark = docs.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = round_up_to_core_multiple(
        spark,
        min(estimate_size_bytes(docs) // INPUT_BYTES_PER_BUCKET, shuffle_partitions),
    )
    index = SuffixIndex(
        spark,
        create_temp_folder(spark, "suffix-index"),
        length,
        depth,
        min(num_buckets, MAX_BUCKETS),
    )
    texts = _select_texts_with_owner(docs, id_col, text_col)
    for batch_id in range(batches):
        index.add(texts.filter(pmod(xxhash64("owner"), batches) == batch_id))
    return remove_indexed_repeats(
        docs, index, id_col=id_col, text_col=text_col, crowd=crowd
    )


def index_batch(
    docs: DataFrame,
    index: SuffixIndex,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Add a batch of new documents to a persistent index."""
    index.add(_select_texts_with_owner(docs, id_col, text_col))


def remove_indexed_repeats(
    docs: DataFrame,
    index: SuffixIndex,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    crowd: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a duplicate window, across all documents in the index.

    Matching runs on the original UTF-8 bytes. All occurrences are removed, including the first. They may overlap
    or fall within one document, but never cross a document boundary. To mitigate skew, an anchor shared by more
    than ``crowd`` segments has its comparison split across several tasks.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (maximal removed ranges, end exclusive) and
    ``kept`` (the remaining bytes, which may start or end mid-character). Null text is treated as empty. Identical
    rows count as duplicates of each other, and ids may be null or non-unique. Other columns are ignored, and empty
    input returns no rows.
    """
    length, depth = index.length, index.depth
    texts = _select_texts_with_owner(docs, id_col, text_col)
    anchors = (
        index.matches().groupBy("owner").agg(collect_set("position").alias("positions"))
    )
    candidates = texts.drop("doc_id").join(materialize(anchors, "anchors"), "owner")
    segments = candidates.mapInArrow(
        lambda batches: _mark_duplicate_segments(
            _extract_segments(length, depth, batches)
        ),
        SEGMENT_SCHEMA,
    )

    with limit_arrow_batch_size(docs.sparkSession):
        partitioned = (
            _assign_route_keys(segments, length, depth, crowd)
            .repartition("route")
            .sortWithinPartitions("route")
        )
        spans = partitioned.mapInArrow(
            partial(_find_repeated_spans, length),
            "owner long, digest long, start long, end long",
        )
        sorted_spans = sort_array(collect_set(struct("start", "end")))
        spans = materialize(
            spans.groupBy("owner", "digest").agg(sorted_spans.alias("spans")), "spans"
        )
    texts_with_spans = texts.join(spans, ["owner", "digest"], "left").select(
        "doc_id", "text", "spans"
    )
    return texts_with_spans.mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary"
    )


def _select_texts_with_owner(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select texts with their index key, ``owner``: the id, or the digest if null. Equal ids share candidates."""
    return select_keyed_texts(docs, id_col, text_col).withColumn(
        "owner", coalesce(*KEY)
    )


def _assign_route_keys(
    segments: DataFrame, length: int, depth: int, crowd: int
) -> DataFrame:
    """Add a ``route`` partition key that co-locates identical windows while limiting skew.

    The key is a hash of the bytes common to all windows in a segment. Narrower segments have more bytes in
    common, so splitting the segments of a hot key spreads them over many keys.
    """
    non_skewed_dfs, max_width = [], length - depth + 1
    widths = [max_width, *(width for width in SPLIT_WIDTHS if width < max_width)]
    for width, next_width in zip(widths, [*widths[1:], None], strict=True):
        common_bytes = substring(
            "content", (col("lead") % width + 1).cast("int"), length - width + 1
        )
        route = when(
            isnull("content"), xxhash64("owner", "start", spark_partition_id())
        )
        segments = materialize(
            segments.withColumn("route", route.otherwise(xxhash64(common_bytes))),
            "stretches",
        )
        if next_width is None:
            break
        key_counts = segments.filter("lead >= 0").groupBy("route").count()
        hot_keys = materialize(
            key_counts.filter(col("count") > crowd).select("route"), "crowded-routes"
        )
        if hot_keys.isEmpty():
            break
        non_skewed_dfs.append(segments.join(hot_keys, "route", "left_anti"))
        subsegments = _split_segments(
            segments.join(hot_keys, "route", "left_semi"), next_width, length
        )
        segments = subsegments.mapInArrow(_mark_duplicate_segments, SEGMENT_SCHEMA)
    return union_all([*non_skewed_dfs, segments])


def _split_segments(segments: DataFrame, width: int, length: int) -> DataFrame:
    """Split segments wherever the anchor's offset in the window crosses a multiple of ``width``."""
    lead = col("lead")
    last_lead = expr("lead - windows + 1")
    banded = segments.withColumn(
        "band", explode(sequence(floor(lead / width), floor(last_lead / width)))
    )
    max_lead = least(lead, col("band") * width + width - 1)
    num_windows = max_lead - greatest(last_lead, col("band") * width) + 1

    def slice_content(start: Column, size: Column) -> Column:
        return substring("content", start.cast("int") + 1, size.cast("int"))

    return banded.select(
        "owner",
        "digest",
        (col("start") + lead - max_lead).alias("start"),
        num_windows.alias("windows"),
        max_lead.alias("lead"),
        slice_content(lead - max_lead, num_windows + length - 1).alias("content"),
    )


def _extract_segments(
    length: int, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the segment for each anchor listed in its text's ``positions``."""
    for batch in sliced(batches, "text", TEXT_BYTES_PER_BATCH):
        data, offsets = to_bytes_and_offsets(batch["text"])
        text, anchors = data.tobytes(), find_anchors(data, offsets, length, depth)
        positions = batch["positions"]
        candidate_positions = (
            np.repeat(offsets[:-1], positions.value_lengths())
            + positions.flatten().to_numpy()
        )
        matched = np.flatnonzero(np.isin(anchors.place, candidate_positions))
        for chunk_start in range(0, len(matched), SEGMENTS_PER_BATCH):
            anchor_idx = matched[chunk_start : chunk_start + SEGMENTS_PER_BATCH]
            row_idx = anchors.row[anchor_idx]
            starts = anchors.first[anchor_idx]
            window_counts = anchors.windows[anchor_idx]
            bounds = zip(
                starts.tolist(),
                (starts + window_counts + length - 1).tolist(),
                strict=True,
            )
            yield pa.record_batch(
                {
                    "owner": batch["owner"].take(row_idx),
                    "digest": batch["digest"].take(row_idx),
                    "start": starts - offsets[row_idx],
                    "windows": window_counts,
                    "lead": anchors.place[anchor_idx] - starts,
                    "content": pa.array(
                        [text[start:end] for start, end in bounds], pa.binary()
                    ),
                }
            )


def _mark_duplicate_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep at most two copies of a segment per task. Mark the rest as confirmed duplicates and null their content."""
    content_counts = Counter()
    for batch in batches:
        if len(content_counts) > MAX_CACHED_SEGMENTS:
            content_counts = Counter(
                dict(content_counts.most_common(MAX_CACHED_SEGMENTS // 2))
            )
        is_duplicate = np.zeros(len(batch), bool)
        for i, content in enumerate(batch["content"].to_pylist()):
            content_counts[content] += 1
            is_duplicate[i] = content_counts[content] > 2

        owners, digests, starts, window_counts = (
            batch[name].to_numpy() for name in ("owner", "digest", "start", "windows")
        )
        extends_previous = (
            is_duplicate
            & np.roll(is_duplicate, 1)
            & (starts == np.roll(starts + window_counts, 1))
        )
        run_starts = np.flatnonzero(
            ~extends_previous | is_run_start(owners) | is_run_start(digests)
        )
        columns = {name: batch[name].take(run_starts) for name in batch.column_names}
        columns["windows"] = np.add.reduceat(window_counts, run_starts)
        columns["lead"] = pc.if_else(is_duplicate[run_starts], -1, columns["lead"])
        columns["content"] = pc.if_else(
            is_duplicate[run_starts], None, columns["content"]
        )
        yield pa.record_batch(columns)


def _find_repeated_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the byte spans covered by duplicate windows among segments with the same ``route`` key."""
    for batch in rebatch_by_group(batches, "route", COMPARISON_BATCH_SIZE):
        starts = batch["start"].to_numpy()
        window_counts = batch["windows"].to_numpy()
        data, offsets = to_bytes_and_offsets(batch["content"])
        is_duplicate = batch["content"].is_null().to_numpy(zero_copy_only=False)
        duplicate_idx = np.flatnonzero(is_duplicate)
        candidate_idx = np.flatnonzero(~is_duplicate)

        positions = concat_ranges(offsets[candidate_idx], window_counts[candidate_idx])
        # Identical windows have the same anchor offset, so large groups can be compared in passes split by offset.
        num_passes = len(positions) // WINDOWS_IN_A_TURN + 1
        pass_ids = (
            concat_ranges(
                -batch["lead"].to_numpy()[candidate_idx], window_counts[candidate_idx]
            )
            % num_passes
        )
        positions = np.sort(
            np.concatenate(
                [
                    _find_duplicate_positions(data, positions[pass_ids == i], length)
                    for i in range(num_passes)
                ]
            )
        )

        run_starts = np.flatnonzero(is_run_start(positions - np.arange(len(positions))))
        row_idx = np.searchsorted(offsets, positions[run_starts], side="right") - 1
        span_starts = np.concatenate(
            [
                starts[row_idx] + positions[run_starts] - offsets[row_idx],
                starts[duplicate_idx],
            ]
        )
        span_ends = (
            span_starts
            + np.concatenate(
                [
                    np.diff(run_starts, append=len(positions)),
                    window_counts[duplicate_idx],
                ]
            )
            + length
            - 1
        )
        spans = batch.select(["owner", "digest"]).take(
            np.concatenate([row_idx, duplicate_idx])
        )
        yield spans.append_column("start", pa.array(span_starts)).append_column(
            "end", pa.array(span_ends)
        )


def _find_duplicate_positions(
    data: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return the positions whose ``length``-byte window also occurs at another of the given positions."""
    window_buffer = pa.py_buffer(strings_at(data, positions, length).ravel())
    codes = (
        pa.Array.from_buffers(pa.binary(length), len(positions), [None, window_buffer])
        .dictionary_encode()
        .indices
    )
    return positions[np.bincount(codes)[codes] > 1]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's sorted spans where they overlap or are adjacent, and remove the bytes they cover."""
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in sliced(batches, "text", TEXT_BYTES_PER_BATCH):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        spans_per_text, deduplicated_texts = [], []
        for text, spans in zip(texts, batch["spans"].to_pylist(), strict=True):
            merged = []
            for span in spans or ():
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(span)
            gaps = zip(
                [0, *(s["end"] for s in merged)],
                [*(s["start"] for s in merged), len(text)],
                strict=True,
            )
            deduplicated_texts.append(b"".join(text[start:end] for start, end in gaps))
            spans_per_text.append(merged)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans_per_text, span_type),
                "kept": pa.array(deduplicated_texts, pa.binary()),
            }
        )

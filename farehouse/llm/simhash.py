"""Near-duplicate detection using SimHash and the pigeonring filter (Qin and Xiao, 2018).

The 64 bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there is a starting
segment from which every chain of l consecutive segments differs in at most l * d / m bits. When m > d, the first
segment of that chain matches exactly, so fingerprints are bucketed by matching segments. The longer chains then
prune each bucket's candidate pairs before the full Hamming distance check. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    signum,
    when,
    xxhash64,
)

from farehouse.llm.batches import limit_arrow_batch_size, rebatch_by_group
from farehouse.llm.components import connected_components, local_connected_components
from farehouse.llm.rows import (
    KEY,
    join_results,
    corpus_order,
    join_summary,
    select_keyed_texts,
    unique_column_name,
)
from farehouse.session import materialize

BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 16
# Bucket keys use enough segments that at most about this many fingerprints collide by chance.
MAX_RANDOM_COLLISIONS = 64
MAX_KEY_SEGMENTS = 5
# The index of the matching segment combination, and the bits of those segments.
BUCKET_KEY = ["key", "bits"]


@dataclass(frozen=True)
class SegmentScheme:
    """A split into ``distance + equal`` segments, so near-duplicate fingerprints match in at least ``equal``."""

    distance: int
    equal: int

    @classmethod
    def sized_for(cls, n_fingerprints: int, distance: int) -> SegmentScheme:
        """Return the scheme with the fewest buckets per fingerprint that still keeps buckets small."""
        rings = [cls(distance, n_equal) for n_equal in range(1, MAX_KEY_SEGMENTS + 1)]
        eligible = (
            ring
            for ring in rings
            if n_fingerprints
            <= MAX_RANDOM_COLLISIONS * 2 ** (BITS * ring.equal / ring.segments)
        )
        return next(eligible, rings[-1])

    @property
    def segments(self) -> int:
        return self.distance + self.equal

    @property
    def keys(self) -> list[tuple[int, ...]]:
        """All combinations of ``equal`` segments on which two fingerprints can match."""
        return list(combinations(range(self.segments), self.equal))

    def mask(self, segments: tuple[int, ...] | range) -> np.uint64:
        """Return the bitmask for the given segments. Segment indices wrap around."""
        selected = {segment % self.segments for segment in segments}
        return np.uint64(
            sum(
                1 << bit
                for bit in range(BITS)
                if bit * self.segments // BITS in selected
            )
        )

    def chain(self, start: int) -> list[tuple[np.uint64, int]]:
        """Return each chain's mask and distance threshold, from a matching segment up to just over half the ring."""
        lengths = range(2, min(self.segments // 2 + 2, self.segments))
        return [
            (self.mask(range(start, start + n)), n * self.distance // self.segments)
            for n in lengths
        ]


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 1024,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected component is identified
    by its smallest document id. Fingerprints are deduplicated before the search, and buckets with more than
    ``block_rows`` rows are split into blocks that are searched by separate tasks.

    Text that is null or has no words gets fingerprint zero and is matched normally. Rows with a null id are
    included, and a component containing only such rows has a null id. A shared id does not connect two rows.
    Other columns are ignored, and empty input returns no rows.
    """
    df = _assign_component_roots(
        docs, id_col, text_col, shingle_words, max_distance, block_rows
    )
    component_ids = df.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return join_summary(df, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the :func:`near_duplicate_groups`.

    The canonical row is the one with the smallest id, nulls last. Ties are broken by text hash, and
    arbitrarily among rows with the same id and hash.
    """
    df = _assign_component_roots(
        docs, id_col, text_col, shingle_words, max_distance, block_rows
    )
    canonical = (
        df.groupBy("root", *KEY)
        .count()
        .groupBy("root")
        .agg(F.min(corpus_order("count")).alias("leader"))
    )
    count_col = unique_column_name(docs, "copies")
    canonical = canonical.select(
        "leader.doc_id", "leader.digest", col("leader.count").alias(count_col)
    )
    canonical = materialize(canonical, "leaders")

    def get_docs(keys: DataFrame) -> DataFrame:
        return (
            join_results(docs, keys, id_col, text_col)
            .filter(col(count_col).isNotNull())
            .drop(count_col)
        )

    # Only the rare canonical rows that have exact duplicates need a second shuffle.
    unique, duplicated = (
        get_docs(canonical.filter(cond))
        for cond in (col(count_col) == 1, col(count_col) > 1)
    )
    if canonical.filter(col(count_col) > 1).isEmpty():
        return unique
    return unique.union(duplicated.dropDuplicates([id_col, text_col]))


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half of the shingles' XXH64 hashes, after ASCII lowercasing.

    Text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def build_similarity_edges(
    fingerprints: DataFrame, ring: SegmentScheme, block_rows: int
) -> DataFrame:
    """Build ``(node, other)`` edges between distinct fingerprints, preserving the similarity graph's connectivity.

    Skewed buckets are split into blocks, and each block is first searched on its own. This connects most of
    a large near-duplicate group, so those members do not need to be compared with each other again.
    """
    fingerprint = col("fingerprint")
    masked = array(
        *(
            fingerprint.bitwiseAND(lit(int(ring.mask(key).view(np.int64))))
            for key in ring.keys
        )
    )
    entries = fingerprints.select(fingerprint, posexplode(masked).alias(*BUCKET_KEY))
    block_counts = entries.groupBy(BUCKET_KEY).agg(
        ceil(F.count("*") / block_rows).alias("blocks")
    )
    skewed = materialize(block_counts.filter("blocks > 1"), "crowded-buckets")

    block = pmod(xxhash64(fingerprint, "key"), coalesce("blocks", lit(1)))
    edges = _search_tiles(
        entries.join(skewed, BUCKET_KEY, "left").withColumns(
            {"block": block, "partner": block}
        ),
        ring,
    )
    if skewed.isEmpty():
        return edges
    roots = connected_components(edges)
    members = entries.join(skewed, BUCKET_KEY, "left_semi").join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    members = materialize(
        members.withColumn("root", coalesce("root", fingerprint)),
        "crowded-fingerprints",
    )
    return roots.toDF("node", "other").union(
        _search_tiles(expand_pending_tiles(members, block_rows), ring)
    )


def expand_pending_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Assign each bucket member a ``block`` and emit one row per ``partner`` block still to be compared with it.

    Members with the same ``root`` are already connected. A bucket's largest component is compared only with the
    remaining (loose) members, which are also compared with each other.
    """
    max_size = F.max("count")
    layout = members.groupBy(*BUCKET_KEY, "root").count().groupBy(BUCKET_KEY)
    layout = layout.agg(
        max_by("root", "count").alias("main_root"),
        ceil(max_size / block_rows).alias("main_blocks"),
        ceil((F.sum("count") - max_size) / block_rows).alias("loose_blocks"),
    )
    is_main = col("root") == col("main_root")
    n_main = col("main_blocks")
    n_loose = col("loose_blocks")
    row_hash = xxhash64("fingerprint")
    block = when(is_main, n_loose + pmod(row_hash, n_main)).otherwise(
        pmod(row_hash, n_loose)
    )
    partners = sequence(lit(0), when(is_main, n_loose).otherwise(n_loose + n_main) - 1)
    pending = join_summary(members, layout.filter(n_loose > 0), BUCKET_KEY)
    return pending.select(
        *BUCKET_KEY,
        "fingerprint",
        block.alias("block"),
        explode(partners).alias("partner"),
    )


def _search_tiles(entries: DataFrame, ring: SegmentScheme) -> DataFrame:
    """Find the edges within each tile. A tile pairs one ``block`` of a bucket with its ``partner`` block."""
    tile = xxhash64(
        *BUCKET_KEY, least("block", "partner"), greatest("block", "partner")
    )
    side = signum(col("block") - col("partner")).cast("byte")
    tiles = entries.select(tile.alias("tile"), "key", side.alias("side"), "fingerprint")
    tiles = tiles.repartition("tile").sortWithinPartitions("key", "tile")
    return tiles.mapInArrow(
        partial(_build_spanning_forests, ring), "node long, other long"
    )


def _assign_component_roots(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    max_distance: int,
    block_rows: int,
) -> DataFrame:
    """Return each row's key, fingerprint and ``root``, the smallest fingerprint in its connected component."""
    if shingle_words < 1 or not 0 <= max_distance <= BITS - MAX_KEY_SEGMENTS:
        raise ValueError(
            "A shingle needs a word, and the distance must leave some bits equal"
        )

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                simhash(text.as_buffer().to_pybytes(), shingle_words)
                for text in batch["text"]
            ]
            yield batch.select(KEY).append_column(
                "fingerprint", pa.array(values, pa.int64())
            )

    df = select_keyed_texts(docs, id_col, text_col).mapInArrow(
        hash_texts, "doc_id long, digest long, fingerprint long"
    )
    with limit_arrow_batch_size(docs.sparkSession):
        df = materialize(df, "fingerprints")
    distinct = materialize(df.select("fingerprint").distinct(), "distinct-fingerprints")
    edges = build_similarity_edges(
        distinct, SegmentScheme.sized_for(distinct.count(), max_distance), block_rows
    )
    df = df.join(
        connected_components(edges).withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    return materialize(
        df.withColumn("root", coalesce("root", "fingerprint")), "fingerprint-groups"
    )


def _build_spanning_forests(
    ring: SegmentScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each tile's similarity graph, so dense components emit fewer edges than nodes."""
    chains = [[ring.chain(start) for start in key] for key in ring.keys]
    for batch in rebatch_by_group(batches, "tile", 4096):
        keys = batch["key"].to_numpy()
        for key in np.unique(keys):
            tiles, sides, values = (
                batch[name].to_numpy()[keys == key]
                for name in ("tile", "side", "fingerprint")
            )
            roots = local_connected_components(
                len(values),
                *_find_similar_pairs(
                    tiles, sides, values.view(np.uint64), chains[key], ring.distance
                ),
            )
            is_non_root = roots != np.arange(len(values))
            yield pa.record_batch(
                {"node": values[is_non_root], "other": values[roots[is_non_root]]}
            )


def _find_similar_pairs(
    tiles: np.ndarray,
    sides: np.ndarray,
    values: np.ndarray,
    chains: list,
    max_distance: int,
) -> np.ndarray:
    """Return index pairs within ``max_distance``, comparing each row with those at offsets 1, 2, ... in its tile."""
    pairs = [np.empty((2, 0), np.int32)]
    indices = np.arange(len(values), dtype=np.int32)
    for offset in count(1):
        indices = indices[indices + offset < len(values)]
        indices = indices[tiles[indices] == tiles[indices + offset]]
        if not len(indices):
            return np.concatenate(pairs, axis=1)
        candidates = indices[sides[indices] == -sides[indices + offset]]
        for chain in chains:
            left = candidates
            diff_bits = values[candidates] ^ values[candidates + offset]
            for mask, threshold in chain:
                within_threshold = np.bitwise_count(diff_bits & mask) <= threshold
                left = left[within_threshold]
                diff_bits = diff_bits[within_threshold]
            left = left[np.bitwise_count(diff_bits) <= max_distance]
            pairs.append(np.stack([left, left + offset]))

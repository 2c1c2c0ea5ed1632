"""Jobs that run the operators with production settings on the ``documents``, ``pages`` and ``embeddings`` tables.

Each job takes a SparkSession and the directory containing those tables, and reports on every row of its input.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from farehouse.llm.flows import Source
from farehouse.llm.licenses import scan_licenses
from farehouse.llm.line_dedup import drop_repeated_runs
from farehouse.llm.mixing import mix_sources
from farehouse.llm.neighbours import PartitionIndex
from farehouse.llm.packing import pack_by_retrieval
from farehouse.llm.quality import SIGNALS, evaluate_quality
from farehouse.llm.sharding import assign_shards, write_shards
from farehouse.llm.simhash import near_duplicate_groups
from farehouse.llm.substring_dedup import remove_repeated_strings
from farehouse.llm.tokens import Vocabulary
from farehouse.llm.warc import read_archives, write_archives
from farehouse.session import new_scratch_path
from farehouse.sources.inputs import input_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
WEIGHT_CYCLE = (5, 2, 1)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(input_path(data_dir, name))


def training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the packing tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_file(
        os.path.join(folder, TOKENIZER_FILE), END_ID, by_word=True
    )


def cycled_weights(sources: list[Source]) -> dict[Source, int]:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return dict(zip(sources, cycle(WEIGHT_CYCLE)))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and report each document's removal counts and a hash of the remainder."""
    return remove_repeated_strings(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three or more lines that appear earlier in the corpus from each document."""
    return drop_repeated_runs(read_table(spark, data_dir)).select(
        "doc_id",
        "n_removed_lines",
        size("removed_runs").cast("long").alias("n_removed_runs"),
        "text",
    )


def shard_placement(
    spark: SparkSession, data_dir: str, *, shards: int = 256, folder: str | None = None
) -> DataFrame:
    """Write the documents to shards, by default in the shared scratch directory, and return their assignments."""
    sharded = assign_shards(read_table(spark, data_dir), shards)
    stored = write_shards(sharded, folder or new_scratch_path(spark, "shards"))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return stored.select("doc_id", "slot", "shard", n_bytes.alias("n_bytes"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document names or quotes. The base columns cover name matches only."""

    def format_labels(labels_col: str) -> Column:
        return array_join(array_sort(array_distinct(labels_col)), ",")

    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        format_labels("phrases.label").alias("base_labels"),
        format_labels("labels").alias("labels"),
        "score",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_by_retrieval(
        read_table(spark, data_dir), training_vocabulary(tokenizer_dir)
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "ids",
    )


def nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    query_every: int = 50,
    recall: float = 0.98,
) -> DataFrame:
    """Find the nearest neighbours of vectors whose id is a multiple of ``query_every``, at the target ``recall``."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = PartitionIndex.build(vectors)
    return index.search(
        vectors.filter(col("vec_id") % query_every == 0), k, index.probes_for(recall, k)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mixture, along with its source's target."""
    mixture = mix_sources(
        read_table(spark, data_dir).select("doc_id", "text", "source"), cycled_weights
    )
    documents = mixture.documents
    sources = mixture.sources
    # Safe to broadcast: mix_sources rejects inputs with too many sources.
    joined = documents.join(
        broadcast(sources), documents["source"].eqNullSafe(sources["source"])
    )
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        expr("size * copies").alias("taken"),
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals, how much per-source boilerplate was removed, and whether it is kept."""
    n_removed_lines = size("removed_lines").cast("long").alias("n_removed_lines")
    evaluated = evaluate_quality(read_table(spark, data_dir))
    return evaluated.select(
        "doc_id", *SIGNALS, "base_failed", "kept", n_removed_lines, "n_removed_words"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, by default in the shared scratch directory, and read back record metadata."""
    folder = folder or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    records = read_archives(spark, folder, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    groups = near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))

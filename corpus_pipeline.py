"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes a session, the previous stage's output and the input table directory. Its result is
checkpointed to Parquet, which truncates the lineage so that executor loss never recomputes earlier stages.
Every stage except the last preserves its input columns, including extra columns of any name.

All stages accept full texts of any length and return empty output for empty input. Ids may be null (sorted
last) or duplicated, and a null source is treated as a regular source. Duplicate rows get the same outcome
in the first two stages and are reduced to one row in the third.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from farehouse.llm.columns import WORD
from farehouse.llm.line_dedup import drop_repeated_runs
from farehouse.llm.mixing import mix_sources
from farehouse.llm.packing import pack_by_retrieval
from farehouse.llm.quality import evaluate_quality
from farehouse.llm.queries import (
    cycled_weights,
    read_table,
    training_vocabulary,
    with_checksums,
)
from farehouse.llm.rows import named
from farehouse.llm.simhash import drop_near_duplicates
from farehouse.session import build_session, shuffle_cleanup, new_scratch_path
from farehouse.sources.folders import Folder
from farehouse.sources.inputs import input_path

INPUT_MARKER_FILE = "_input"


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Strip per-source boilerplate lines and drop rejected documents, including null and empty texts."""
    return _restore_columns(
        evaluate_quality(_stash_columns(docs)).filter("kept"),
        docs,
        was_cut=size("removed_lines") > 0,
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate runs of three or more lines, keeping the first, and drop documents left with no words.

    Texts that were already null or blank are retained.
    """
    was_cut = col("n_removed_lines") > 0
    return _restore_columns(
        drop_repeated_runs(_stash_columns(docs)).filter(
            ~was_cut | col("text").rlike(WORD)
        ),
        docs,
        was_cut,
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled rows are exact copies, including the id.

    Texts with no words do not count toward a share and are dropped.
    """
    return _restore_columns(
        mix_sources(_stash_columns(docs), cycled_weights).rows(),
        docs,
        was_cut=lit(False),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack each row's token ids as segments of 2048-token sequences. ``row_id`` distinguishes a document's copies.

    A null or empty text is packed as just the end token.
    """
    return with_checksums(pack_by_retrieval(docs, training_vocabulary()))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Stages write under ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    Rerunning with the same ``output_dir`` resumes after the last completed stage, or raises
    ``ValueError`` if the input documents have been replaced or modified.
    """
    output = Folder(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = read_table(spark, data_dir)
    if output_dir:
        _bind_output_to_input(
            output, Folder(spark, input_path(data_dir, "documents")).describe()
        )
    for name, stage in STAGES:
        attempts = [
            Folder(spark, f"{output.path}/{attempt}")
            for attempt in output.names(f"{name}-*")
        ]
        path = next(
            (attempt.path for attempt in attempts if attempt.count("_SUCCESS")), None
        )
        if path is None:
            path = f"{output.path}/{name}-{len(attempts) + 1}"
            result = stage(spark, docs, data_dir)
            with shuffle_cleanup(spark):
                result.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _bind_output_to_input(output: Folder, input_fingerprint: str) -> None:
    """Record or verify the input fingerprint in the output directory so reruns cannot reuse stale stage output."""
    if not output.count(INPUT_MARKER_FILE):
        output.publish_text(INPUT_MARKER_FILE, input_fingerprint)
    elif output.read_text(INPUT_MARKER_FILE) != input_fingerprint:
        raise ValueError(
            f"{output.path} holds the stages of other documents; choose a new output folder"
        )


def _stash_columns(docs: DataFrame) -> DataFrame:
    """Select the operator input columns and copy all but ``text`` into a struct so they cannot be overwritten."""
    passthrough = struct(*(named(name) for name in docs.columns if name != "text"))
    return docs.select("doc_id", "text", "source", passthrough.alias("others"))


def _restore_columns(result: DataFrame, docs: DataFrame, was_cut: Column) -> DataFrame:
    """Project ``result`` back to the columns of ``docs``, recomputing ``n_chars`` where text was removed."""
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(was_cut, length("text")).otherwise(columns["n_chars"])
    return result.select(*(column.alias(name) for name, column in columns.items()))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run(
        build_session("corpus-pipeline"),
        arguments.data_dir,
        output_dir=arguments.output_dir,
    )

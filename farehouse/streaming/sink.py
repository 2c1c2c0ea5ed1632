"""Exactly-once streaming sinks for versioned tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, desc, lit, xxhash64

from farehouse.operators.joins import lookup_join
from farehouse.operators.ranking import top_per_group
from farehouse.sources.tables import CommitMetadata, Table

# Force a compaction once a table has accumulated this many batches.
MAX_UNCOMPACTED_BATCHES = 1000


def process_available_batches(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, CommitMetadata], object],
    output_mode: str = "append",
) -> DataFrame:
    """Pass each available micro-batch to ``write_batch``, and return the resulting table contents.

    ``write_batch`` must commit to ``table`` with the metadata it is given. After a failure, Spark replays
    the last batch, and the committed batch ID shows whether the table already contains it.
    """

    def write_idempotently(batch: DataFrame, batch_id: int) -> None:
        if batch_id > table.version().marks.get("batch", -1):
            write_batch(batch, {"batch": batch_id})
        else:
            # Spark's state store advances only if the batch is evaluated.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{table.path}/stream"
    )
    query = writer.foreachBatch(write_idempotently).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


def merge_batches(
    stream: DataFrame, table: Table, combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Upsert each batch so that ``table`` equals ``combine`` of all rows so far. The table is the only state.

    ``combine`` must return one row per key and preserve the schema, so it can also merge its own results.
    """
    table.create(stream.schema)
    return process_available_batches(
        stream,
        table,
        lambda batch, marks: table.upsert(combine(batch), combine, marks=marks),
    )


def append_and_compact(
    stream: DataFrame, table: Table, combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge-on-read variant of :func:`merge_batches`, for batches whose keys span the whole table.

    Batches are appended, and ``combine`` is applied on read. The table is compacted when its row count has doubled,
    so the amortized cost of a batch is proportional to its size.
    """

    def compact(df: DataFrame, marks: CommitMetadata) -> None:
        observation = Observation()
        compacted_df = combine(df).observe(
            observation, count("*").alias("rows"), count("*").alias("rows_folded")
        )
        table.replace(compacted_df, marks=marks, observed=observation)

    def append_batch(batch: DataFrame, marks: CommitMetadata) -> None:
        snapshot = table.version()
        observation = Observation()
        if not snapshot.metrics:
            return compact(table.read().unionByName(batch), marks)
        total_count = count("*") + snapshot.metrics["rows"]
        compacted_count = snapshot.metrics["rows_folded"]
        observed_df = combine(batch).observe(
            observation,
            total_count.alias("rows"),
            lit(compacted_count).alias("rows_folded"),
        )
        table.append(observed_df, marks=marks, observed=observation)
        if (
            observation.get["rows"] > 2 * compacted_count
            or len(snapshot.parts) >= MAX_UNCOMPACTED_BATCHES
        ):
            compact(table.read(), marks)

    table.create(stream.schema)
    stored_df = process_available_batches(stream, table, append_batch)
    latest_snapshot = table.version()
    return (
        stored_df
        if latest_snapshot.action == "replace" and latest_snapshot.metrics
        else combine(stored_df)
    )


def append_unseen(
    table: Table, batch: DataFrame, marks: CommitMetadata | None = None
) -> None:
    """Deduplicate a batch and append the rows that are not already in a partitioned table.

    Only the batch's partitions are read, and only stored rows whose hash matches a batch row are shuffled.
    """
    new_df = batch.distinct()
    if table.version().parts:
        partitions = {
            label
            for (label,) in batch.select(table.partition_by.cast("string"))
            .distinct()
            .collect()
        }
        row_hash = xxhash64(*batch.columns).alias("_hash")
        stored_df = table.read(partitions=partitions).select("*", row_hash)
        candidates_df = lookup_join(
            stored_df, batch.select(row_hash).distinct(), ["_hash"], "left_semi"
        )
        new_df = new_df.subtract(candidates_df.drop("_hash"))
    rebalanced_df = (
        new_df.withColumn("_label", table.partition_by)
        .hint("rebalance", "_label")
        .drop("_label")
    )
    table.append(rebalanced_df, marks=marks)


def upsert_aggregate(
    aggregate: DataFrame, table: Table, keys: Sequence[str]
) -> DataFrame:
    """Materialize a streaming aggregate in ``table`` by upserting the groups that each batch changes.

    Each stored row also records the ID of the batch that last updated it.
    """

    def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("changed_in_batch", lit(batch_id).cast("bigint"))

    def get_latest_records(df: DataFrame) -> DataFrame:
        return top_per_group(df, keys, [desc("changed_in_batch")], 1).drop("position")

    def upsert_batch(updates_df: DataFrame, marks: CommitMetadata) -> None:
        table.upsert(
            add_batch_id(updates_df, marks["batch"]), get_latest_records, marks=marks
        )

    table.create(add_batch_id(aggregate, 0).schema)
    return process_available_batches(aggregate, table, upsert_batch, "update").select(
        aggregate.columns
    )

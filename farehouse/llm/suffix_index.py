"""An incremental index of suffix arrays, built with the logarithmic method (Bentley and Saxe, 1980).

Each level is a sparse suffix array (see :mod:`farehouse.llm.suffixes`), stored as a Parquet table bucketed and
sorted by prefix. All levels use the same bucketing, so Spark scans and merges them with shuffle-free
sort-merge joins. Each suffix is shuffled only once, when its batch is ingested.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lead,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from farehouse.llm.batches import (
    binary_column,
    to_bytes_and_offsets,
    is_run_start,
    sliced,
    limit_arrow_batch_size,
)
from farehouse.llm.suffixes import find_anchors, strings_at
from farehouse.operators.joins import union_all
from farehouse.session import changed_setting, shuffle_cleanup
from farehouse.sources.folders import Folder

# Among suffixes with the same prefix, ``leads`` marks the one that represents the group in later joins.
LEVEL_SCHEMA = (
    "prefix binary, owner long, position int, repeated boolean, leads boolean"
)
MATCH_SCHEMA = "owner long, position int"

TEXT_BYTES_PER_BATCH = 2 << 20
# Two levels are merged unless the older is more than this many times the size of the newer.
LEVEL_GROWTH_FACTOR = 1.5
# Without this setting, Spark re-sorts already sorted buckets before a sort-merge join.
BUCKET_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"


class SuffixIndex:
    """A suffix index persisted in a folder. It is created by the first batch and reopened with its original settings.

    It detects every repeat of ``length`` bytes and sorts suffixes by their first ``depth`` bytes. A batch is committed
    only once its small state file is written, so an interrupted job should be rerun. Merged levels are not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: int = 200,
        depth: int = 32,
        buckets: int | None = None,
    ) -> None:
        if not 8 <= depth <= length <= 1 << 20:
            raise ValueError(
                "The depth must be at least 8 bytes, and the length between it and a megabyte"
            )
        self._spark = spark
        self._folder = Folder(spark, folder)
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._state = {
            "length": length,
            "depth": depth,
            "buckets": buckets,
            "levels": [],
            "matches": [],
        }
        for latest_file in self._folder.names("state/*.json")[-1:]:
            self._state = json.loads(self._folder.read_text(f"state/{latest_file}"))
        self.length, self.depth = self._state["length"], self._state["depth"]

    @property
    def level_sizes(self) -> list[int]:
        """The number of suffixes ingested into each level, oldest and largest first."""
        return [size for _, size in self._state["levels"]]

    def add(self, texts: DataFrame) -> None:
        """Index a batch of ``owner`` and ``text`` rows, match it against every level, and compact the levels."""
        with limit_arrow_batch_size(self._spark):
            level_name = self._write_level(self._suffix_array(texts))
        batch_df = self._read_level(level_name)
        levels = list(self._state["levels"])
        matches_name = f"matches-{uuid.uuid4().hex}"
        size = batch_df.count()

        with changed_setting(self._spark, BUCKET_ORDERING_CONF, "true"):
            batch_matches = batch_df.filter("repeated").select("owner", "position")
            level_matches = [
                _merge_scan(batch_df, self._read_level(older_name))
                for older_name, _ in levels
            ]
            union_all([batch_matches, *level_matches]).write.parquet(
                f"{self._folder.path}/{matches_name}", compression="zstd"
            )

            while levels and levels[-1][1] <= LEVEL_GROWTH_FACTOR * size:
                older_name, older_size = levels.pop()
                level_name = self._write_level(
                    _merge_levels(
                        self._read_level(level_name), self._read_level(older_name)
                    )
                )
                size += older_size

        state = self._state | {
            "levels": [*levels, (level_name, size)],
            "matches": [*self._state["matches"], matches_name],
        }
        self._folder.publish_text(
            f"state/{len(state['matches']):09}.json", json.dumps(state)
        )
        self._state = state

    def matches(self) -> DataFrame:
        """Return ``owner`` and ``position`` for every indexed suffix with a shared prefix. May contain duplicates."""
        paths = [f"{self._folder.path}/{name}" for name in self._state["matches"]]
        return self._spark.read.schema(MATCH_SCHEMA).parquet(*paths)

    def _suffix_array(self, texts: DataFrame) -> DataFrame:
        sort_suffixes = partial(_sorted_suffixes, self.length, self.depth)
        suffixes = texts.select("owner", "text").mapInArrow(sort_suffixes, LEVEL_SCHEMA)
        # Salt non-representative suffixes to avoid bucket skew. They still sort right after their representative.
        salted_prefix = concat(
            "prefix", unhex(F.hex(xxhash64("owner", "position", spark_partition_id())))
        )
        suffixes = suffixes.withColumn(
            "prefix", when(col("leads"), col("prefix")).otherwise(salted_prefix)
        )

        # Partition by the bucket id that Spark's writer will assign, so each task writes one file.
        num_buckets = self._state["buckets"]
        bucketed = suffixes.withColumn(
            "bucket", pmod(F.hash("prefix"), num_buckets)
        ).repartitionById(num_buckets, "bucket")
        prefix_window = Window.partitionBy("prefix", "bucket").orderBy(
            "owner", "position"
        )
        is_first = row_number().over(prefix_window) == 1
        has_duplicate = ~is_first | lead("position").over(prefix_window).isNotNull()
        flagged = bucketed.withColumns(
            {
                "repeated": col("repeated") | has_duplicate,
                "leads": col("leads") & is_first,
            }
        )
        return flagged.drop("bucket")

    def _write_level(self, suffixes: DataFrame) -> str:
        name = f"level_{uuid.uuid4().hex}"
        writer = suffixes.write.bucketBy(self._state["buckets"], "prefix").sortBy(
            "prefix"
        )
        with shuffle_cleanup(self._spark):
            writer.saveAsTable(
                name, "parquet", path=f"{self._folder.path}/{name}", compression="zstd"
            )
        self._spark.sql(f"DROP TABLE {name}")
        return name

    def _read_level(self, name: str) -> DataFrame:
        """Read a level through a short-lived external table.

        Spark only gets bucketing metadata from its catalog. Dropping the table leaves the files in place.
        """
        location = json.dumps(f"{self._folder.path}/{name}", ensure_ascii=False)
        bucket_spec = f"CLUSTERED BY (prefix) SORTED BY (prefix) INTO {self._state['buckets']} BUCKETS"
        self._spark.sql(
            f"CREATE TABLE {name} ({LEVEL_SCHEMA}) USING parquet {bucket_spec} LOCATION {location}"
        )
        level_df = self._spark.table(name)
        self._spark.sql(f"DROP TABLE {name}")
        return level_df


def _sorted_suffixes(
    length: int, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a suffix array for every few megabytes of text, with duplicate prefixes flagged."""
    for batch in sliced(batches, "text", TEXT_BYTES_PER_BATCH):
        data, offsets = to_bytes_and_offsets(batch["text"])
        anchors = find_anchors(data, offsets, length, depth)
        prefixes = strings_at(data, anchors.place, depth).view(f"S{depth}").ravel()
        order = np.argsort(prefixes, kind="stable")
        prefixes = prefixes[order]
        row_idx = anchors.row[order]
        is_first = is_run_start(prefixes)
        yield pa.record_batch(
            {
                "prefix": binary_column(prefixes, np.arange(len(order) + 1)),
                "owner": batch["owner"].take(row_idx),
                "position": (anchors.place[order] - offsets[row_idx]).astype(np.int32),
                "repeated": ~is_first | ~np.roll(is_first, -1),
                "leads": is_first,
            }
        )


def _join_on_prefix(new_df: DataFrame, old_df: DataFrame, how: str) -> DataFrame:
    return (
        new_df.filter("leads")
        .alias("new")
        .join(old_df.filter("leads").alias("old").hint("merge"), "prefix", how)
    )


def _merge_scan(batch_df: DataFrame, level_df: DataFrame) -> DataFrame:
    """Return the suffixes from both sides whose prefixes match, excluding those already flagged as repeated."""

    def suffix_struct(side: str) -> Column:
        return struct(f"{side}.owner", f"{side}.position", f"{side}.repeated")

    matched = _join_on_prefix(batch_df, level_df, "inner").select(
        inline(array(suffix_struct("new"), suffix_struct("old")))
    )
    return matched.filter("NOT repeated").drop("repeated")


def _merge_levels(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    return _join_on_prefix(new_df, old_df, "full").selectExpr(
        "prefix",
        "coalesce(old.owner, new.owner) AS owner",
        "coalesce(old.position, new.position) AS position",
        "coalesce(old.leads AND new.leads, old.repeated, new.repeated) AS repeated",
        "true AS leads",
    )

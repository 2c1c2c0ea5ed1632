"""Versioned tables: immutable Parquet directories tracked by numbered manifest files.

``mode("overwrite")`` deletes a table's data before the new rows are written. Here every write goes to
a new directory, and is then committed by a small manifest listing the directories in the table::

    marts/fct_trips/data/<id>/part-*.parquet
    marts/fct_trips/versions/00000001.json

As a result, a failed job leaves the last version readable, earlier versions support time travel,
and clone, delete and drop are metadata-only operations. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from farehouse.sources.conditions import require_deterministic
from farehouse.sources.folders import Folder
from farehouse.sources.literals import create_literal_df

log = logging.getLogger(__name__)

# Job progress, such as the last batch ID. It is committed atomically with the rows, so a
# restarted job can tell exactly what the table already contains.
CommitMetadata = Mapping[str, int]

PARTITION_COLUMN = "partition_label"


class TableNotFoundError(LookupError):
    """The table was never created, has been dropped, or is not readable at the requested version or time."""


@dataclass(frozen=True)
class Part:
    """A directory of Parquet files, excluding rows that match any of the ``deleted`` predicates."""

    folder: str
    partition: str | None = None
    deleted: list[str] = field(default_factory=list)
    has_folders: bool = False

    @property
    def kept_rows(self) -> str:
        """The SQL predicate that filters out deleted rows."""
        return (
            " AND ".join(f"({condition}) IS NOT TRUE" for condition in self.deleted)
            or "true"
        )


@dataclass(frozen=True)
class Version:
    """A snapshot of a table after one commit. ``schema`` is None if the table does not exist."""

    number: int = 0
    action: str = ""
    committed_at: str = ""
    schema: dict | None = None
    parts: list[Part] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    metrics: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The names of the table's columns."""
        return (
            [column["name"] for column in self.schema["fields"]] if self.schema else []
        )


class Table:
    """A versioned Parquet table.

    ``partition_by`` splits the rows into partitions that can be read and overwritten independently. Its
    values must be non-null dates or integers; a partition's label is that value as a string.
    ``on_commit`` is called after every commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        on_commit: Callable[[Table], None] | None = None,
    ) -> None:
        self.spark = spark
        self._on_commit = on_commit
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, by default the latest."""
        number = self._folder.count("versions/*.json") if number is None else number
        if number == 0:
            return Version()
        manifest = json.loads(self._folder.read_text(f"versions/{number:08d}.json"))
        return Version(
            **{**manifest, "parts": [Part(**part) for part in manifest["parts"]]}
        )

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [self.version(number) for number in range(1, self.version().number + 1)]

    def exists(self) -> bool:
        """Return whether the table has been created and not dropped."""
        return self.version().schema is not None

    def read(
        self, version: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot, by default all partitions of the latest version. Later commits do not affect the result."""
        snapshot = self._existing(version)
        parts = [
            part
            for part in snapshot.parts
            if partitions is None or part.partition in partitions
        ]
        return self._scan(StructType.fromJson(snapshot.schema), parts)

    def read_versions(
        self, versions: Mapping[int, int]
    ) -> dict[tuple[int, ...], DataFrame]:
        """Read several versions, scanning the parts they share only once.

        ``versions`` maps labels to version numbers. Each DataFrame is keyed by the labels of all versions containing it.
        """
        snapshots = {
            label: self._existing(number) for label, number in versions.items()
        }
        parts, labels_by_part = {}, defaultdict(list)
        for label, snapshot in snapshots.items():
            for part in snapshot.parts:
                parts[part.folder, part.kept_rows] = part
                labels_by_part[part.folder, part.kept_rows].append(label)
        parts_by_labels = {
            (label,): [] for label, snapshot in snapshots.items() if not snapshot.parts
        }
        for key, labels in labels_by_part.items():
            parts_by_labels.setdefault(tuple(labels), []).append(parts[key])
        schemas = {
            label: StructType.fromJson(snapshot.schema)
            for label, snapshot in snapshots.items()
        }
        return {
            labels: self._scan(schemas[labels[0]], group)
            for labels, group in parts_by_labels.items()
        }

    def read_as_of(self, timestamp: datetime) -> DataFrame:
        """Read the table as of a timestamp. A naive timestamp is interpreted in the system time zone."""
        snapshot = self.version()
        while (
            snapshot.number
            and datetime.fromisoformat(snapshot.committed_at) > timestamp.astimezone()
        ):
            snapshot = self.version(snapshot.number - 1)
        return self.read(snapshot.number)

    def as_sql(self) -> str:
        """Return a Spark SQL query for the latest version. Any session can run it, with or without this library."""
        snapshot = self._existing()
        schema = StructType.fromJson(snapshot.schema)
        columns = ", ".join(f"`{name}`" for name in schema.names)
        nulls = ", ".join(
            f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in schema
        )
        scans = [f"SELECT {nulls} WHERE false"]
        for part in snapshot.parts:
            scans.append(
                f"SELECT {columns} FROM parquet.`{self._locate(part)}` WHERE {part.kept_rows}"
            )
        return " UNION ALL ".join(scans)

    def create(self, schema: StructType, files: str | None = None) -> None:
        """Create the table if it does not exist, either empty or referencing external Parquet ``files`` in place."""
        snapshot = self.version()
        if snapshot.schema is None:
            parts = [Part(Folder(self.spark, files).path)] if files else []
            self._commit(
                Version(snapshot.number, schema=schema.jsonValue(), parts=parts),
                "create",
            )

    def replace(
        self,
        df: DataFrame,
        *,
        marks: CommitMetadata | None = None,
        options: Mapping[str, str] | None = None,
        folders_by: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
        observed: Observation | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows. Earlier commit metadata is discarded.

        ``check`` validates the written rows before the commit, and rejects them by raising.
        ``observed`` supplies metrics of ``df`` to record with the version. ``options`` go to the Parquet writer.
        ``folders_by`` partitions the files by a column, so that filters on it can prune directories.
        """
        snapshot = Version(
            self.version().number,
            schema=df.schema.jsonValue(),
            parts=self._write(df, options, folders_by),
        )
        written_df = self._scan(df.schema, snapshot.parts)
        if check:
            check(written_df)
        self._commit(snapshot, "replace", marks, observed)
        return written_df

    def append(
        self,
        df: DataFrame,
        *,
        marks: CommitMetadata | None = None,
        options: Mapping[str, str] | None = None,
        folders_by: str | None = None,
        observed: Observation | None = None,
    ) -> DataFrame:
        """Append rows without rewriting existing data, and return the appended rows as stored."""
        snapshot = self._accepting(df)
        new_parts = self._write(df, options, folders_by)
        self._commit(
            replace(snapshot, parts=snapshot.parts + new_parts),
            "append",
            marks,
            observed,
        )
        return self._scan(df.schema, new_parts)

    def upsert(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        *,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key; ``combine`` merges existing and new rows by key.

        Only partitions that contain both existing and new rows are read and rewritten.
        """
        snapshot = self._accepting(df)
        new_parts = self._write(df)
        parts = snapshot.parts + new_parts
        if parts_to_merge := _overlapping_parts(
            parts, _overlapping_parts(new_parts, snapshot.parts)
        ):
            parts = _exclude_parts(parts, parts_to_merge) + self._write(
                combine(self._scan(df.schema, parts_to_merge))
            )
        self._commit(replace(snapshot, parts=parts), "upsert", marks)

    def replace_partitions(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite the given partitions with ``df``, leaving the others unchanged."""
        snapshot = self._accepting(df)
        new_parts = self._write(df)
        if unexpected_partitions := {part.partition for part in new_parts} - set(
            partitions
        ):
            raise ValueError(
                f"Rows for {self.path} fall outside the partitions to replace: {unexpected_partitions}"
            )
        retained_parts = [
            part for part in snapshot.parts if part.partition not in partitions
        ]
        self._commit(
            replace(snapshot, parts=retained_parts + new_parts), "replace partitions"
        )

    def delete(self, condition: str) -> None:
        """Soft-delete the existing rows for which a SQL condition is true (not null).

        The condition is re-evaluated on every later read, so non-deterministic conditions are rejected.
        """
        snapshot = self._existing()
        parts = [
            replace(part, deleted=[*part.deleted, condition]) for part in snapshot.parts
        ]
        require_deterministic(self.read(snapshot.number), condition)
        self._commit(replace(snapshot, parts=parts), "delete")

    def clone(self, source: Table) -> None:
        """Replace this table with a shallow clone that references the directories of ``source``."""
        source_snapshot = source._existing()
        parts = [
            replace(part, folder=source._locate(part)) for part in source_snapshot.parts
        ]
        self._commit(
            Version(self.version().number, schema=source_snapshot.schema, parts=parts),
            "clone",
        )

    def drop(self) -> None:
        """Mark the table as dropped, so that reads fail. Files are retained for :meth:`restore` and for clones."""
        self._commit(Version(self._existing().number), "drop")

    def restore(self, version: int | None = None) -> None:
        """Roll back to a version, by default the one before the last commit (which undoes a drop)."""
        latest = self.version().number
        snapshot = self._existing(max(latest - 1, 0) if version is None else version)
        self._commit(replace(snapshot, number=latest), "restore")

    def close_history(self) -> None:
        """Permanently expire all versions before the latest, so that their files can be removed."""
        self._folder.publish_text(f"opens/{self.version().number:08d}", "")

    def readable_folders(self) -> list[str]:
        """Return the directories referenced by unexpired versions."""
        versions = self.history()[self._first_readable() - 1 :]
        return sorted(
            {self._locate(part) for version in versions for part in version.parts}
        )

    def _first_readable(self) -> int:
        return max(map(int, self._folder.names("opens/*")), default=1)

    def _existing(self, number: int | None = None) -> Version:
        snapshot = self.version(number)
        if (
            snapshot.schema is None
            or number is not None
            and number < self._first_readable()
        ):
            raise TableNotFoundError(
                f"No table at {self.path} in version {snapshot.number}"
            )
        return snapshot

    def _accepting(self, df: DataFrame) -> Version:
        """Return the latest version after validating that the write matches its schema and partitioning."""
        snapshot = self.version()
        if snapshot.schema is None:
            return replace(snapshot, schema=df.schema.jsonValue())
        expected_schema = StructType.fromJson(snapshot.schema).simpleString()
        if df.schema.simpleString() != expected_schema:
            raise ValueError(
                f"{self.path} holds {expected_schema}, not {df.schema.simpleString()}"
            )
        if any(
            (part.partition is None) != (self.partition_by is None)
            for part in snapshot.parts
        ):
            raise ValueError(f"{self.path} was written with another partitioning")
        return snapshot

    def _write(
        self,
        df: DataFrame,
        options: Mapping[str, str] | None = None,
        folders_by: str | None = None,
    ) -> list[Part]:
        folder = f"data/{uuid.uuid4().hex}"
        if self.partition_by is None:
            df.write.options(**options or {}).parquet(
                f"{self.path}/{folder}", partitionBy=folders_by
            )
            is_empty = folders_by and not self._folder.count(f"{folder}/{folders_by}=*")
            return [] if is_empty else [Part(folder, has_folders=bool(folders_by))]
        labelled_df = df.withColumn(PARTITION_COLUMN, self.partition_by)
        labelled_df.write.options(**options or {}).partitionBy(
            PARTITION_COLUMN
        ).parquet(f"{self.path}/{folder}")
        subdirs = self._folder.names(f"{folder}/{PARTITION_COLUMN}=*")
        return [
            Part(f"{folder}/{subdir}", subdir.removeprefix(f"{PARTITION_COLUMN}="))
            for subdir in subdirs
        ]

    def _locate(self, part: Part) -> str:
        """Resolve a part's path. Managed paths are relative so the table can be moved; external ones are URIs."""
        return part.folder if ":" in part.folder else f"{self.path}/{part.folder}"

    def _scan(self, schema: StructType, parts: Iterable[Part]) -> DataFrame:
        path_groups = defaultdict(list)
        for part in parts:
            # Spark's partition discovery supports only one root path per read.
            path_groups[part.kept_rows, part.has_folders and part.folder].append(
                self._locate(part)
            )
        scans = [
            self.spark.read.schema(schema).parquet(*paths).filter(predicate)
            for (predicate, _), paths in path_groups.items()
        ]
        return (
            reduce(DataFrame.unionByName, scans).select(schema.names)
            if scans
            else create_literal_df(self.spark, schema)
        )

    def _commit(
        self,
        snapshot: Version,
        action: str,
        marks: CommitMetadata | None = None,
        observed: Observation | None = None,
    ) -> None:
        """Commit ``snapshot`` under the next version number. Fails if a concurrent writer already committed it."""
        version = replace(
            snapshot,
            number=snapshot.number + 1,
            action=action,
            committed_at=datetime.now(timezone.utc).isoformat(),
            marks={**snapshot.marks, **(marks or {})},
            metrics=observed.get if observed else {},
        )
        self._folder.publish_text(
            f"versions/{version.number:08d}.json",
            json.dumps(asdict(version), default=str),
        )
        log.info(
            "%s: version %d (%s) %s",
            self.path,
            version.number,
            action,
            version.metrics or "",
        )
        if self._on_commit:
            self._on_commit(self)


def _overlapping_parts(parts: list[Part], other_parts: list[Part]) -> list[Part]:
    """Return the parts that share a partition with any of ``other_parts``."""
    partitions = {part.partition for part in other_parts}
    return [part for part in parts if part.partition in partitions]


def _exclude_parts(parts: list[Part], excluded_parts: list[Part]) -> list[Part]:
    folders = {part.folder for part in excluded_parts}
    return [part for part in parts if part.folder not in folders]

"""File operations for stored tables on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Renames are I/O-bound and dominated by storage latency.
MAX_CONCURRENT_RENAMES = 32


class Folder:
    """A folder on a Hadoop file system, created on first write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def _matching(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path_class(self.path))

    def describe(self) -> str:
        """Return a string with the path, modification time, file count and total size in bytes."""
        hadoop_path = self._path_class(self.path)
        summary = self._files.getContentSummary(hadoop_path)
        status = self._files.getFileStatus(hadoop_path)
        return f"{self.path} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob pattern such as ``versions/*.json``."""
        return len(self._matching(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries matching a glob pattern."""
        return sorted(entry.getPath().getName() for entry in self._matching(pattern))

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Rename Spark's output part files so that their suffix matches their actual format."""

        def rename(name: str) -> None:
            if not self._files.rename(
                self._child(name),
                self._child(name.removesuffix(old_suffix) + new_suffix),
            ):
                raise OSError(f"{self.path}/{name} could not be renamed")

        with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(rename, self.names(f"part-*{old_suffix}")))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._child(f"draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

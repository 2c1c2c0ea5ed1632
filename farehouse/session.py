"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # A full build exceeds the default codegen cache size of 100 classes, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # ICU case mappings take seconds to initialize on each executor and are not needed for field names.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Listing all zone or day partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "farehouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run in any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="farehouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/farehouse/{label}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary subfolder of the shared folder. The subfolder is deleted when the application exits."""
    folder = new_scratch_path(spark, label)
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if fs.exists(path) or not fs.mkdirs(path):
        raise FileExistsError(f"{folder} could not be made as a new folder")
    fs.deleteOnExit(path)
    return folder


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a small DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # When concurrent threads set the same value, only the first needs to restore the original.
        if previous_value != value:
            spark.conf.set(name, previous_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each write instead of waiting for garbage collection."""
    return changed_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet files, giving downstream steps accurate size statistics."""
    folder = f"{create_temp_folder(df.sparkSession, label)}/rows"
    with shuffle_cleanup(df.sparkSession):
        df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate from the input files. It ignores filters and so overestimates."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def round_up_to_core_multiple(spark: SparkSession, num_tasks: float) -> int:
    """Round a task count up to a multiple of the core count so that no core is idle in the last wave."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(num_tasks / num_cores))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small jobs do not leave the cluster idle."""
    wrap_thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(steps) or 1) as pool:
        futures = [pool.submit(wrap_thread_target(step)) for step in steps]
        return [future.result() for future in futures]

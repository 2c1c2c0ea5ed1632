"""Tests for intermediate result storage and concurrent step execution."""

import threading
from pathlib import Path
from types import SimpleNamespace

import pytest

from farehouse.session import (
    checkpoint_result,
    materialize,
    run_concurrently,
    get_shared_folder,
)
from farehouse.sources.warehouse import Warehouse
from tests.support import Stopped


def session_without_shared_folder(master):
    """Return a stub session without ``spark.checkpoint.dir``, since the real test session has it set."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(shared_dir).rglob("rdd-*"))
    assert checkpoint_result(spark.range(3)).count() == 3
    assert set(Path(shared_dir).rglob("rdd-*")) > existing_checkpoints
    assert all(
        shared_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )
    assert Warehouse(spark).root.startswith(shared_dir)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_shared_folder("yarn"))


def test_local_session_falls_back_to_temp_dir():
    assert Path(get_shared_folder(session_without_shared_folder("local[2]"))).is_dir()


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def step(result):
        barrier.wait()
        return result

    assert run_concurrently(spark, lambda: step("first"), lambda: step("second")) == [
        "first",
        "second",
    ]


def test_step_exception_propagates_to_caller(spark):
    def fail():
        raise Stopped

    with pytest.raises(Stopped):
        run_concurrently(spark, lambda: 1, fail)

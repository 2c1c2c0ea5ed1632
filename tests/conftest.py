"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from farehouse.session import build_session
from farehouse.sources.folders import Folder
from farehouse.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_inputs
from tests.support import Stopped, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A time zone with daylight saving time exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    # Eight threads, with up to two attempts per task.
    session = build_session("farehouse-tests", "local[8,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over typical, edge-case and empty inputs."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Inject a one-time failure just before or just after a job commits a given table version."""
    original_publish = Folder.publish_text

    def inject_failure(table, version, when="before"):
        def publish_or_fail(folder, name, text):
            if not (
                folder.path.endswith(table.replace(".", "/"))
                and int(Path(name).stem) == version
            ):
                return original_publish(folder, name, text)
            monkeypatch.setattr(Folder, "publish_text", original_publish)
            if when == "after":
                original_publish(folder, name, text)
            raise Stopped

        monkeypatch.setattr(Folder, "publish_text", publish_or_fail)

    return inject_failure

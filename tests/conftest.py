import os
import uuid
from pathlib import Path

import pytest

from churnworks.session import build_session
from churnworks.sources.folders import Folder
from churnworks.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables, write_dataset

# Test jobs are short and small, so favor fast JIT compilation over full optimization.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
# The tests read only task metrics from the event log, and query plans would make it huge.
_PLAN_EVENTS = [
    f"org.apache.spark.sql.execution.ui.SparkListenerSQL{name}"
    for name in ("ExecutionStart", "AdaptiveExecutionUpdate")
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.checkpoint.dir": str(root / "checkpoints"),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(_PLAN_EVENTS),
            "spark.sql.warehouse.dir": str(root / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def namespace():
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def warehouse(folder, namespace):
    return Warehouse(folder / "tables", namespace)

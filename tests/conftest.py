"""Shared fixtures. ``TEST_DATA_DIR`` is the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from brackish.runtime import CHECKPOINT_SETTING, build_session
from tests.odd_archive import write_edge_case_archive

# The tests run many short jobs, which do not benefit from the JVM's optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xms2g"
)
SPARK_CONF = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session("brackish-tests", "local[*]", **SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of sf0.01 tables with added edge-case values, duplicates and hot keys."""
    data_dir = tmp_path_factory.mktemp("odd-archive")
    write_edge_case_archive(data_root / "sf0.01", data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[dict[str, str]], None]) -> None:
    """Keep small datasets split across multiple tasks and Arrow batches to mimic large inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )

from __future__ import annotations

import os
from pathlib import Path

import pytest

from staycast.model import blocks, validation
from staycast.model.churn_model import ChurnModel
from staycast.operators import joins, ranking, splits
from staycast.session import build_session
from staycast.sources import tables
from staycast.sources.folders import Folder

# Thousands of tiny jobs run faster without the optimizing JIT compiler and the concurrent GC.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "staycast-tests",
        local_cores=4,
        conf={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time to verify that no result depends on it.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def export(spark, tiny_dir):
    return tables.load(spark, tiny_dir, "subscribers_raw")


@pytest.fixture(scope="session")
def model(spark, tiny_dir) -> ChurnModel:
    return ChurnModel.load(spark, tables.load(spark, tiny_dir, "saved_models"))


@pytest.fixture
def output(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def as_if_large(monkeypatch):
    shrink_limits(monkeypatch)


def shrink_limits(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so that small inputs exercise the large-table code paths."""
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 20)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(splits, "COPIES_PER_TASK", 7)
    monkeypatch.setattr(tables, "CHANGES_PER_SNAPSHOT", 2)
    monkeypatch.setattr(blocks, "MIN_BLOCK_ROWS", 20)
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 100)
    monkeypatch.setattr(blocks, "MAX_SUM_BYTES", 0)
    monkeypatch.setattr(validation, "SCORES_PER_RANGE", 30)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)

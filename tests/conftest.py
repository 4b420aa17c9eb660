"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedscope.session import create_session
from feedscope.sources import storage
from tests.awkward import CAMPAIGNS, EXPERIMENTS, generate_edge_case_logs
from tests.support import create_data_folder


def realistic_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "2000",
            # Match cluster behavior: Python workers must not import the package from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # A half-hour offset with daylight saving exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def steps(
    tmp_path_factory: pytest.TempPathFactory, monkeypatch: pytest.MonkeyPatch
) -> Path:
    """An isolated folder for this test's intermediate tables, since other sessions may write to the shared one."""
    folder = tmp_path_factory.mktemp("steps")
    monkeypatch.setattr(storage, "shared_folder", lambda spark: str(folder))
    return folder


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Realistic logs with about 100,000 feed rows."""
    return realistic_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Realistic logs with about a million feed rows, for testing the accuracy of estimates."""
    return realistic_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    feed, messages = generate_edge_case_logs()
    return create_data_folder(
        tmp_path_factory.mktemp("awkward"),
        feed,
        messages,
        experiments=EXPERIMENTS,
        campaigns=CAMPAIGNS,
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return create_data_folder(
        tmp_path_factory.mktemp("empty"), experiments=EXPERIMENTS, campaigns=CAMPAIGNS
    )

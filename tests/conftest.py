"""Shared fixtures: a session-scoped SparkSession and the sample data directories."""

import math
import os
from itertools import count
from pathlib import Path

import pytest

from shelfcast import schemas
from shelfcast.session import build_session
from shelfcast.sources.folders import Folder
from tests.odd_tables import write_edge_case_tables
from tests.support import SimulatedJobFailure, make_series_rows, write_table

# Thousands of tiny jobs run faster with only the C1 JIT compiler and a small young generation.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=384m -XX:+UseParallelGC -Xmn400m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": SHORT_RUN_JVM_OPTIONS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that contains the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in vars(schemas).values():
        if isinstance(table, schemas.Table):
            write_table(folder, table, [])
    return str(folder)


@pytest.fixture
def stop_at_write(monkeypatch):
    """Return a function that makes the job fail after staging its n-th table, just before the commit rename."""
    original_rename = Folder.rename_to

    def inject_failure(fail_at: int) -> None:
        write_counter = count(1)

        def rename_or_fail(staging_dir: Folder, target: Folder) -> None:
            if next(write_counter) == fail_at:
                raise SimulatedJobFailure
            original_rename(staging_dir, target)

        monkeypatch.setattr(Folder, "rename_to", rename_or_fail)

    return inject_failure


@pytest.fixture
def upload(tmp_path) -> str:
    """Write three series: a valid one, one with synthetic infinite values that fail the models, and one too short."""
    invalid_rows = make_series_rows(
        [3] * 30 + [math.inf] + [3] * 9, test_days=5, store_id=2, tavg=math.inf
    )
    rows = (
        make_series_rows(range(40), test_days=5)
        + invalid_rows
        + make_series_rows([3] * 6, test_days=5, store_id=3)
    )
    return write_table(tmp_path, schemas.MODEL_INPUT, rows)

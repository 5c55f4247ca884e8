import os
from pathlib import Path

import pytest

from riskloom.cli import get_all_jobs
from riskloom.session import build_session
from tests import awkward_tables
from tests.support import LARGE_DATA_CONF, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "riskloom tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return awkward_tables.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def run_job(spark, tmp_path_factory):
    """Provide a function that runs a named job on the given tables and returns sorted rows."""

    def run(job_name, **tables):
        rows = get_all_jobs()[job_name](
            spark, write_tables(tmp_path_factory.mktemp(job_name), **tables)
        ).collect()
        return sorted(rows, key=lambda row: [(value is None, value) for value in row])

    return run

import os
from pathlib import Path

import pytest

from laborlake.session import build_session
from laborlake.storage import Lake
from tests.awkward import write_edge_case_snapshot
from tests.comparing import open_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset so that tests fail if a result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_snapshot() -> str:
    """Return the path to a snapshot of about 1,000 counties with realistic histories and data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_snapshot(sample_snapshot, tmp_path_factory) -> str:
    """Write a copy of the sample snapshot with edge-case values and hot keys added."""
    return write_edge_case_snapshot(sample_snapshot, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def sample_db(sample_snapshot):
    return open_duckdb(sample_snapshot)


@pytest.fixture(scope="session")
def awkward_db(awkward_snapshot):
    return open_duckdb(awkward_snapshot)


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"))

"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from tests import samples
from tripmill.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Spark session in a time zone with a large UTC offset and DST, since results must not depend on the zone."""
    session = build_session(
        "tripmill-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Sydney",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    """Path to one month of generated mobility data. Dependent tests are skipped if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the generated tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to small tables consisting mostly of edge-case values."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.awkward_tables()
    )


@pytest.fixture(scope="session")
def delivered(tmp_path_factory) -> str:
    """Path to the edge-case tables written as raw feeds, in daily directories and their source file formats."""
    return samples.write_raw_feeds(
        tmp_path_factory.mktemp("delivered"), **samples.awkward_tables()
    )


@pytest.fixture(params=["awkward", "tables"])
def root(request) -> str:
    return request.getfixturevalue(request.param)

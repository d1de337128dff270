"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from quayside.session import build_session
from tests import odd_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("quayside-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


def _sample_folder(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def shop_dir():
    """Return the path to a realistic dataset with a few thousand orders."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_shop_dir():
    """Return the path to a realistic dataset large enough to evaluate models and sketches."""
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small edge-case dataset with nulls, duplicates, hot keys and unusual strings."""
    return odd_shop.write(tmp_path_factory.mktemp("odd"), odd_shop.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset in which every table is empty."""
    return odd_shop.write(tmp_path_factory.mktemp("empty"), {})

"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os

import pytest

from tests.awkward_data import write_edge_case_tables
from tests.builders import write_tables
from tests.model.dataset import Dataset
from trackloom import build_session


def pytest_generate_tests(metafunc):
    """Parametrize ``data`` from ``TEST_DATASETS``: ``awkward``, ``empty`` or directories under ``TEST_DATA_DIR``."""
    if "data" in metafunc.fixturenames:
        names = os.environ.get("TEST_DATASETS", "awkward,sf0.001").split(",")
        metafunc.parametrize("data", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with a DST transition in March.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("trackloom-tests", options)
    session.sparkContext.setLogLevel("OFF")
    return session


def stored_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def stored_dataset(name: str) -> Dataset:
    return Dataset(stored_folder(name))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Dataset:
    return Dataset(write_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Dataset:
    return Dataset(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session")
def data(request) -> Dataset:
    name = request.param
    return (
        request.getfixturevalue(name)
        if name in ("awkward", "empty")
        else stored_dataset(name)
    )


@pytest.fixture(scope="session")
def traffic() -> Dataset:
    """Return a realistic traffic dataset large enough for training."""
    return stored_dataset("sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so small shuffles use all partitions, as large ones do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")

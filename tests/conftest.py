"""Shared pytest fixtures for the Spark session and input datasets."""

import os
from pathlib import Path

import pytest

from cohortsmith.session import build_session
from tests import odd_rows, planted_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.sql.crossJoin.enabled": "false",
        # Use a time zone with daylight saving to expose accidental time zone conversions.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles stay partitioned like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _sample_data_path(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small():
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows.TABLES)


@pytest.fixture(scope="session")
def clear_cut(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("clear_cut"), planted_rows.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def alike(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("alike"), odd_rows.IDENTICAL_USERS)


@pytest.fixture(scope="session")
def extreme(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("extreme"), odd_rows.EXTREME_VALUES)


@pytest.fixture
def source(request):
    """Resolve a dataset fixture by name through indirect parametrization."""
    return request.getfixturevalue(request.param)

"""Shared test fixtures."""

import os

import pytest

from orderloom.session import local_session
from orderloom.sources.warehouse import Warehouse
from tests import samples


def pytest_addoption(parser):
    parser.addoption(
        "--full-models", action="store_true", help="fit every tree of the models"
    )


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.sql.shuffle.partitions", 3)
    # Keep small inputs spread across several partitions, as large ones would be.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    # Use a large UTC offset to expose any dependence on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the input directories: two supplied samples, edge cases, and empty tables."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    samples.write_edge_case_tables(edge_case_dir)
    samples.write_empty_tables(empty_dir)
    return {
        "supplied": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
        "larger": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "awkward": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))

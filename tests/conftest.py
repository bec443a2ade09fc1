from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lanecast.session import build_session
from tests.made_up import make_dirty_marketplace


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("lanecast-tests", "local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample marketplaces sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Path to a marketplace dataset with about 6,000 orders."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_sample(data_root) -> str:
    """Path to a marketplace dataset with about 600 orders."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a synthetic marketplace dataset with invalid values, duplicates, ties and key skew."""
    return make_dirty_marketplace().write(tmp_path_factory.mktemp("awkward"))

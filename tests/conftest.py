from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from offblock.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with DST transitions; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small() -> str:
    """Path to a dataset of 1,000 typical flights and their weather."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Path to a dataset of 10,000 typical flights, enough to evaluate a model."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset of a few hundred rows with hot keys and every known data quality issue."""
    return made_up.write_source_files(
        tmp_path_factory.mktemp("messy"), **made_up.generate_messy_sources()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_source_files(tmp_path_factory.mktemp("empty"))

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from offblock.llm.pieces import PieceModel
from offblock.llm.tables import read_table


@pytest.fixture(scope="session")
def pieces() -> PieceModel:
    return PieceModel()


@pytest.fixture(scope="session")
def documents(spark, medium) -> DataFrame:
    """A thousand typical documents."""
    return read_table(spark, medium, "documents")

"""Shared fixtures for the corpus operator tests."""

import pytest

from tillroll.llm.subwords import Subwords


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        }
    )


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins to exercise the code paths for large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def subwords() -> Subwords:
    return Subwords.load()

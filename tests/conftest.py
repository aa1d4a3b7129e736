"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os

import pytest

from claimwise.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = build_session("local[4]", "claimwise-tests", shuffle_partitions=4,
                            **{"spark.sql.warehouse.dir": str(root / "warehouse"),
                               "spark.checkpoint.dir": str(root / "checkpoints")})
    yield session
    session.stop()

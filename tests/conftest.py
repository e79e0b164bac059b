"""Shared fixtures: one local Spark session and the archive table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from presskeep.session import build_session


def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("local[8]", conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="presskeep-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(tables_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(tables_root(), "odd")

"""Shared fixtures: a local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders (and the small ``odd`` copy with nulls and repeated keys)."""

from __future__ import annotations

import os
import tempfile

import pytest

from lastmile.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("lastmile-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()

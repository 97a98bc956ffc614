"""Shared fixtures: one local Spark session and the folder holding the test tables.

The tables live under ``$TEST_DATA_DIR/sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from gridlens.session import build_session
    scratch = tempfile.mkdtemp(prefix="gridlens-tests-")
    session = build_session(
        "gridlens-tests", master="local[8]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()

"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from fabkpi.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="fabkpi-test-catalog-"),
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fabkpi-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture
def scratch():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="fabkpi-test-")

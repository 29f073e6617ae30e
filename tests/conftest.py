"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01, sf0.1 and odd table
folders; it must be set.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01, sf0.1 and odd tables")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("vesselflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vesselflow-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    return data_root()


@pytest.fixture()
def work_dir():
    """A fresh folder for the files one test writes."""
    return tempfile.mkdtemp(prefix="vesselflow-test-")

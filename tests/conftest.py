"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("paylake-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paylake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="paylake-test-")

"""Shared fixtures: one local SparkSession and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from salience.session import with_recommended


@pytest.fixture(scope="session")
def spark():
    session = with_recommended(
        SparkSession.builder.master("local[8]")
        .appName("salience-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
    ).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salience-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="salience-test-")

"""Shared fixtures: a local Spark session and the folder of test data sets.

The data folder comes from the environment variable TEST_DATA_DIR, which holds
the data sets sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cartwise-tests-")
    builder = (SparkSession.builder.master("local[8]").appName("cartwise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.memory", "8g"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_root():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="cartwise-case-")

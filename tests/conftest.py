"""Fixtures shared by all tests."""

import os

import pytest

from spokeflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Provide a local SparkSession in a non-UTC time zone to catch timezone-dependent results."""
    session = build_session(
        "spokeflow tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Disable the optimising JIT compiler; it is not worth the overhead on small tables.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def home(tmp_path):
    """Return an empty temporary directory for the test's tables."""
    return str(tmp_path)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles use all partitions, as large ones do."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)

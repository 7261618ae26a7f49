"""Shared fixtures for the Spark session, sample tables and job results."""

import os
from pathlib import Path

import duckdb
import pytest

from tests.support import JobRunner
from wearcast.session import build_session

# Tests run many short jobs, which finish faster with only the JVM's C1 compiler enabled.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder in TEST_DATA_DIR to run jobs on"
    )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_dir(request):
    return Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables")


@pytest.fixture(scope="session")
def database(data_dir):
    """Return a DuckDB connection with each sample table registered as a view."""
    connection = duckdb.connect()
    for table_path in data_dir.glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return connection


@pytest.fixture(scope="session")
def runs(request, spark, data_dir, tmp_path_factory):
    """Provide job results, eagerly starting the jobs in the selected tests' ``jobs`` markers."""
    with JobRunner(spark, data_dir, tmp_path_factory.mktemp("outputs")) as runner:
        for item in request.session.items:
            for marker in item.iter_markers("jobs"):
                runner.start(*marker.args[0])
        yield runner


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a session without AQE partition coalescing, to mimic large shuffles on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session

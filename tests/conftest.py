"""Fixtures. ``TEST_DATA_DIR`` must name the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.java_gateway import ensure_callback_server_started

from clubstats.operators.skew import MAX_GROUP_ROWS_CONF
from clubstats.session import build_session, prepare
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables

# Each Hypothesis example runs Spark jobs, so keep the example count low and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    phases=[Phase.explicit, Phase.generate],
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# The tests compile thousands of short-lived plans, which the optimizing JIT only slows down.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also check every exact job on a further input",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """A session that treats any group of more than eight rows as skewed and splits it into slices."""
    session = prepare(spark.newSession())
    session.conf.set(MAX_GROUP_ROWS_CONF, "8")
    return session


@pytest.fixture(scope="session")
def pool(spark):
    """A thread pool for running jobs concurrently; on small tables, each spends most of its time waiting for Spark."""
    # PySpark starts the callback server on a session's first foreachBatch, which is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")

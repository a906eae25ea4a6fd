"""Shared fixtures for the Spark session and input data directories."""

import os

import pytest

from tests.odd_tables import write_edge_case_tables
from tickerframe.session import build_session

HAND_MADE = "hand-made"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"{HAND_MADE},sf0.001",
        help=f"comma-separated input tables to check the queries on: {HAND_MADE}, or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # The tests run many short jobs, which finish before the JVM's optimising JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Listing a few hundred local directories is faster on the driver than in a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small input tables containing edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def data_dir(request):
    """Return the input data directory, parametrized by ``--tables``."""
    if request.param == HAND_MADE:
        return request.getfixturevalue("odd_dir")
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def spark_settings(spark):
    """Yield a function that overrides Spark session settings, and restore the original values on teardown."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)

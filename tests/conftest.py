"""Shared fixtures: a single Spark session and the datasets that jobs are tested against."""

from __future__ import annotations

import os
from contextlib import suppress

import pytest

from boxtally.session import build_session
from boxtally.sources.warehouse import Warehouse
from tests import edge_tables
from tests.tables import write_tables

EDGE_DATASET = "edge"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"a folder under TEST_DATA_DIR to try every job on, or '{EDGE_DATASET}'; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables") or [EDGE_DATASET]
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


def _test_data_path(dataset_name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


@pytest.fixture(scope="session")
def local_dir(tmp_path_factory):
    """Create the directory for Spark's shuffle files."""
    return tmp_path_factory.mktemp("local")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, local_dir):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.local.dir": str(local_dir),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory):
    """Write the small edge-case tables and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp(EDGE_DATASET), **edge_tables.build_tables()
    )


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to a realistic dataset large enough to evaluate estimates and models."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to a dataset ten times the size of ``medium_dir``."""
    return _test_data_path("sf0.1")


@pytest.fixture
def data_dir(request):
    """Return the dataset directory for the current test parameter."""
    return (
        request.getfixturevalue("edge_dir")
        if request.param == EDGE_DATASET
        else _test_data_path(request.param)
    )


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def shuffled_mb(spark, local_dir):
    """Return a function that measures the shuffle files written since the test began, in MB."""

    def get_shuffle_file_sizes() -> dict[str, int]:
        file_sizes = {}
        for path in local_dir.glob("*/*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                file_sizes[path.name] = path.stat().st_size
        return file_sizes

    existing_files = get_shuffle_file_sizes()
    return (
        lambda: sum(
            size
            for name, size in get_shuffle_file_sizes().items()
            if name not in existing_files
        )
        / 1e6
    )


@pytest.fixture
def bytes_read(spark, settings):
    """Return a function that runs an action and reports how many bytes it read from files."""
    # Disable vectored reads, which Hadoop's FileSystem statistics do not count.
    settings({"parquet.hadoop.vectored.io.enabled": "false"})

    def get_total_bytes_read() -> int:
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    def measure(action) -> int:
        bytes_before = get_total_bytes_read()
        action()
        return get_total_bytes_read() - bytes_before

    return measure


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_settings = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

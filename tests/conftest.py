"""Fixtures for the shared Spark session and the datasets used in end-to-end query tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from fleetroll.registry import all_queries
from fleetroll.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.datasets import Dataset, write_tables

DEFAULT_DATASETS = ["sf0.01", "awkward", "empty"]


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help="awkward, empty, or a folder in TEST_DATA_DIR; repeatable",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--dataset") or DEFAULT_DATASETS
        metafunc.parametrize("dataset", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Allow the per-query sessions to share generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A zone with daylight saving time exposes any step that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def open_dataset(spark, tmp_path_factory):
    cache = {}

    def open_by_name(name):
        if name not in cache:
            if name == "empty":
                data_dir = write_tables(tmp_path_factory.mktemp(name), {})
            elif name.startswith("awkward"):
                data_dir = write_tables(
                    tmp_path_factory.mktemp(name), generate_edge_case_tables(seed=name)
                )
            elif "TEST_DATA_DIR" in os.environ:
                data_dir = Path(os.environ["TEST_DATA_DIR"]) / name
            else:
                pytest.fail(
                    f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
                )
            cache[name] = Dataset(spark, data_dir)
        return cache[name]

    return open_by_name


@pytest.fixture(scope="session")
def dataset(request, open_dataset):
    """Yield a dataset with the selected tests' queries running concurrently, as one query leaves most cores idle."""
    data = open_dataset(request.param)
    queries = all_queries()
    pool = ThreadPoolExecutor(os.cpu_count())
    for test in request.session.items:
        if (
            "dataset" in test.fixturenames
            and test.callspec.params["dataset"] == request.param
        ):
            query_name = test.callspec.params.get(
                "name", test.originalname.removeprefix("test_")
            )
            if query_name in queries:
                data.start(query_name, pool)
    yield data
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample(open_dataset):
    return open_dataset("sf0.01")


@pytest.fixture(scope="session")
def small(open_dataset):
    return open_dataset("sf0.001")


@pytest.fixture
def settings(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so that small shuffles behave like large ones."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def shuffled_joins(settings):
    """Disable automatic broadcasts so that small joins shuffle both sides, as large ones do."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_source import write_edge_case_source
from tests.support.rows import write_source
from tracklake.session import build_session
from tracklake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local SparkSession in a time zone far from UTC to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tracklake tests", "local[8]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def _test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_source() -> str:
    """Return the path to a four-week sample of both feeds with realistic data quality issues."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_source() -> str:
    """Return the path to a dataset ten times the sample size, large enough for model evaluation."""
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return write_edge_case_source(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def each_source(request) -> str:
    return request.getfixturevalue(f"{request.param}_source")


@pytest.fixture
def deliver(tmp_path) -> Callable[..., str]:
    """Provide a function that appends rows to the test's source tables and returns the source directory."""
    return partial(write_source, tmp_path / "source")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))

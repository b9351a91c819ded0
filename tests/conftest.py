import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.marketplace import generate_edge_case_exports, write_exports
from tests.support import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the root directory of the sample datasets, or skip the test if TEST_DATA_DIR is not set."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    """Return the directory of the smallest sample dataset."""
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write the synthetic marketplace's edge-case exports and return their directory."""
    return write_exports(generate_edge_case_exports(), tmp_path_factory.mktemp("odd"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(dict(original_settings))

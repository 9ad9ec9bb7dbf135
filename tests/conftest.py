import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from siftmill.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def untidy_data(data) -> str:
    """Return the path of the dataset with extra nulls and duplicates, falling back to ``data`` if it is missing."""
    dirty_path = Path(data).with_name("odd")
    return str(dirty_path) if dirty_path.exists() else data


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing so that small inputs span multiple tasks, as large inputs would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")

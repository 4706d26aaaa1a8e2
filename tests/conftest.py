"""Shared fixtures for the Spark session and shop datasets."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.odd_shop import generate_edge_case_tables
from tests.support import write_shop
from tillstone.session import build_session
from tillstone.sources.warehouse import Warehouse

# The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        "tillstone tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{TEST_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a year of synthetic shop data, enough to train and evaluate the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_dir(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def data_dir(tmp_path):
    """Create an empty shop dataset for a test to populate."""
    return write_shop(tmp_path / "in")


@pytest.fixture
def run(spark, data_dir, warehouse_dir):
    return lambda job, **options: job(spark, data_dir, warehouse_dir, **options)


@pytest.fixture
def failing_write(monkeypatch):
    """Return a context manager that makes writes to one table fail and expects the error."""
    original_write = Warehouse.write

    @contextmanager
    def expect_write_failure(failing_table):
        def write_or_fail(self, table, df):
            if table == failing_table:
                raise OSError("the disk is full")
            return original_write(self, table, df)

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="the disk is full"
        ):
            patch.setattr(Warehouse, "write", write_or_fail)
            yield

    return expect_write_failure


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for one test."""
    overridden_keys = []

    def set_conf(overrides):
        for key, value in overrides.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so keys are spread across tasks even for small inputs."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

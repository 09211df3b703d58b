"""Fixtures shared by all tests."""

import os
from contextlib import contextmanager

import pytest

from tests import awkward
from tillhouse.session import build_session
from tillhouse.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(settings)
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides a Spark session config value."""

    @contextmanager
    def override_conf(key, value):
        original_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, original_value)

    return override_conf


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    tables = {name: table.slice(0, 0) for name, table in awkward.tables().items()}
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), tables)

"""Shared fixtures: a local Spark session and test data directories."""

import logging
import os

import pytest
from pyspark.sql import SparkSession

from claimrisk.plans.feature_tables import build_scoring_table, build_training_table
from tests import awkward_data

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.codegen.useIdInClassName", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for one test: ``settings({name: value})``."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def report(caplog):
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, "claimrisk")
    return caplog


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def training_path(spark, sample_dir, tmp_path_factory):
    """Build the training table from the sample data and return its path."""
    output_dir = str(tmp_path_factory.mktemp("training-table"))
    build_training_table(spark, sample_dir, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def scoring_path(spark, sample_dir, tmp_path_factory):
    """Build the scoring table from the sample data and return its path."""
    output_dir = str(tmp_path_factory.mktemp("scoring-table"))
    build_scoring_table(spark, sample_dir, output_dir)
    return output_dir

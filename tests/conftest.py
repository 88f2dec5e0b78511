"""Shared pytest fixtures: a local SparkSession and the test data folders."""

import os
from pathlib import Path

import pytest

from ballotlink.jobs import JOBS
from ballotlink.layouts import PERSON_ID
from ballotlink.session import build_session
from ballotlink.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Each plan runs once on a few rows, so the optimising JIT compiler would only waste CPU.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Fail on a missing join condition instead of running a Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configured(spark):
    """Yield a function that overrides session config, and restore the original values on teardown."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_data():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def store(spark, out_dir):
    return Store(spark, out_dir)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables (row IDs start at 1) and selects columns."""

    def run_job(job, columns, **tables):
        result_df = JOBS[job](spark, write_tables(tmp_path / job, tables))
        return result_df.select(columns.replace("ID", PERSON_ID).split())

    return run_job

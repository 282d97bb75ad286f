"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from moodmill.models.classifiers import LOGREG, MODEL_NAMES
from moodmill.plans.inputs import load_scorer
from moodmill.runtime import build_session
from tests import awkward

# These options speed up runs with many short jobs. Huge pages are Linux-only, so unrecognized options are ignored.
JVM_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark():
    # A time zone with a fractional-hour offset exposes code that should use UTC but does not.
    settings = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("moodmill-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, tiny_dir) -> str:
    return awkward.write_data_folder(
        tmp_path_factory.mktemp("awkward"), tiny_dir, awkward.TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, tiny_dir) -> str:
    return awkward.write_data_folder(
        tmp_path_factory.mktemp("empty"), tiny_dir, dict.fromkeys(awkward.TABLES, ())
    )


@pytest.fixture(params=["tiny_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the typical, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def scorer(spark, tiny_dir):
    return load_scorer(spark, tiny_dir, MODEL_NAMES)


@pytest.fixture(scope="session")
def logreg_scorer(spark, tiny_dir):
    return load_scorer(spark, tiny_dir, [LOGREG])

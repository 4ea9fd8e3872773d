import os

import pytest

from tests import exports
from tests.deployment import Deployment
from tests.session import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_folder():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_export(data_folder):
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def small_export(data_folder):
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory):
    tables = exports.make_edge_case_tables(seed=1)
    return exports.write_export(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return exports.write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def deployment(spark, tmp_path):
    return Deployment(spark, tmp_path)


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

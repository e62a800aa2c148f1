"""Shared fixtures for the Spark session and test data directories."""

import os

import duckdb
import pytest

from tests import made_up
from topicmill.queries.tables import SCHEMAS
from topicmill.session import local_session

SHORT_JOB_JVM_OPTIONS = ["-XX:TieredStopAtLevel=1", "-XX:ReservedCodeCacheSize=256m"]


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run all query tests on this folder of TEST_DATA_DIR, such as sf0.01",
    )


def pytest_generate_tests(metafunc):
    """By default, run query tests on synthetic tables, and marked fast tests on sf0.001 too."""
    if "folder" in metafunc.fixturenames:
        marker = metafunc.definition.get_closest_marker("also_on_given_tables")
        selected_dataset = metafunc.config.getoption("--tables")
        datasets = (
            [selected_dataset]
            if selected_dataset
            else ["made_up", *(["sf0.001"] if marker else [])]
        )
        metafunc.parametrize("folder", datasets, indirect=True)


def pytest_configure(config):
    config.addinivalue_line("markers", "also_on_given_tables: run on sf0.001 as well")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start Spark in a temp directory so tasks cannot import the package from the cwd."""
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("spark"))
        patch.setenv("JAVA_TOOL_OPTIONS", " ".join(SHORT_JOB_JVM_OPTIONS), prepend=" ")
        return local_session(cores=2)


@pytest.fixture(scope="session")
def made_up_folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    made_up.write_tables(path)
    return str(path)


@pytest.fixture
def folder(request, made_up_folder):
    if request.param == "made_up":
        return made_up_folder
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def database(folder):
    """Yield a DuckDB connection with a view for each table in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture
def fetch(database):
    return lambda statement: database.sql(statement).fetchall()


@pytest.fixture
def configure(spark):
    """Yield a setter for Spark session options and restore the original values after the test."""
    original_conf = {}

    def set_option(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)

"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import create_large_input_session, write_data_folder
from tillstream.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    # The tests are too short to benefit from the JVM's optimising JIT compiler.
    java_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    java_options += f" -Dderby.stream.error.file={tmp_dir}/derby.log"
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": java_options,
        # Prevent tasks from importing from the working directory, as on a cluster.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillstream-tests", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    return create_large_input_session(spark)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the root directory of the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))

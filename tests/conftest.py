"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from surgeline import build_session
from tests.awkward_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": "8",
            # DST used to skip midnight here, so any use of the session zone would shift readings.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(path)
    return path


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)

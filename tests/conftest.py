"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from streetflux.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    # Use a zone with daylight saving and a large UTC offset to expose any dependence on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


def _data_folder(scale: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(data_dir) / scale)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return _data_folder("sf0.01")

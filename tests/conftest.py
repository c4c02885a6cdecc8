"""Shared fixtures for the Spark session and input table directories."""

from __future__ import annotations

import pytest

from passagelab.session import build_session
from passagelab.sources.scratch import SHARED_FOLDER_SETTING
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with nulls, ties, duplicates and hot keys."""
    return write_tables(make_edge_case_tables(), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory of empty standard tables."""
    return write_tables({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated", "awkward"])
def tables_dir(request, awkward_dir) -> str:
    """Parametrize a test over the smallest generated tables and the edge-case tables."""
    return data_dir("sf0.001") if request.param == "generated" else awkward_dir


@pytest.fixture
def folder(tmp_path) -> str:
    """Return an empty directory for test output."""
    return str(tmp_path)

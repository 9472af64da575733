"""Shared fixtures for the Spark session and sample tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from subtally.operators.skew import HOT_KEY_ROWS_SETTING
from subtally.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "subtally tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST, because results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with many ties, nulls and duplicates."""
    return write_edge_case_tables(spark, tmp_path_factory.mktemp("awkward"), seed=0)


@pytest.fixture
def every_big_key_hot(spark):
    """Detect hot keys by their share of rows alone, with no minimum row count."""
    spark.conf.set(HOT_KEY_ROWS_SETTING, "1")
    yield
    spark.conf.unset(HOT_KEY_ROWS_SETTING)


@pytest.fixture(params=["ordinary", "hot"])
def either_path(request):
    """Run a test on both the default code path for small inputs and the hot-key code path."""
    if request.param == "hot":
        request.getfixturevalue("every_big_key_hot")

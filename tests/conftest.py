"""Shared fixtures. The session time zone observes DST so that time-zone-dependent results fail the tests."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from martspark.operators.slicing import SMALL_GROUP_SETTING
from martspark.runtime import SHARED_DIR_SETTING, literal_table, session_setting
from martspark.session import build_session
from martspark.sources.warehouse import Warehouse
from tests.awkward_inputs import generate_edge_case_tables, write_inputs

pytest.register_assert_rewrite("tests.comparison")

# These settings only reduce the fixed overhead of the thousands of tiny Spark jobs that the tests run.
LOW_OVERHEAD_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        SHARED_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings | LOW_OVERHEAD_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def inputs(spark, tmp_path_factory):
    """Return a function that writes the given tables to a new data directory, leaving all other inputs empty."""
    return lambda **tables: write_inputs(tmp_path_factory.mktemp("inputs"), tables)


@pytest.fixture
def frame(spark):
    """Return a function that builds a DataFrame from tuples and a schema."""
    return partial(literal_table, spark)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse(spark)


@pytest.fixture
def tiny_slices(spark):
    """Allow hot groups of six or more rows to be sliced, so that small inputs exercise the skew-handling path."""
    with session_setting(spark, SMALL_GROUP_SETTING, "5"):
        yield


@pytest.fixture
def full_plans(spark):
    """Prevent file scan filters and schemas from being truncated in explain output."""
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "10000"):
        yield

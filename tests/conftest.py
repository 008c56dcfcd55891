"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from siltworks import Lake, build_session
from siltworks.sources.inline import inline_frame
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST to expose unintended time zone conversions."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), seed=1, rows=0)


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and row tuples."""

    def create_df(schema: str, *rows: tuple):
        columns = inline_frame(spark, [], schema).columns
        return inline_frame(
            spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
        )

    return create_df


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

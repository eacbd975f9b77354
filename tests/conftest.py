"""Shared fixtures for the Spark session and input table directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from orderloom.operators.skew import HOT_KEY_ROWS_SETTING
from orderloom.session import build_session, setting
from orderloom.sources.tables import TABLE_SCHEMAS
from orderloom.workspace import SHARED_FOLDER_SETTING
from tests import worked_example
from tests.awkward_tables import generate_edge_case_rows
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to catch naive timestamps being treated as instants.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.log.level": "OFF",
        },
    )
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "shared"))
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(setting(spark, key, value))


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    """Force large-table code paths: disable auto-broadcast, trigger skew handling and use multiple partitions."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 4)
    configure(HOT_KEY_ROWS_SETTING, 8)


def _get_sample_tables_path(scale_factor: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(data_dir, scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _get_sample_tables_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture(scope="session")
def example_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), worked_example.INPUT_TABLES)

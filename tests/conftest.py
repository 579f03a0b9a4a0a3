"""Shared fixtures for the Spark session and source data folders."""

import logging
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from dockflow.session import get_or_create_session
from tests.odd_rows import generate_edge_case_rows
from tests.support import assert_scalable_plan, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving time to check that results do not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_or_create_session("dockflow tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=7))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tables(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given rows for each table to a new source folder."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), rows_by_table
    )


@pytest.fixture(autouse=True)
def scalable_writes(monkeypatch) -> None:
    """Check the query plan of every Parquet write, as a job's result omits materialized steps."""
    original_write = DataFrameWriter.parquet

    def write_with_plan_check(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_plan_check)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def reported(caplog) -> Callable[[str], list[dict]]:
    """Return a function that lists the metrics logged so far for a subject."""
    caplog.set_level(logging.INFO, "dockflow")
    return lambda subject: [
        record.figures
        for record in caplog.records
        if getattr(record, "subject", None) == subject
    ]

"""Shared fixtures for a local Spark session and the generated tables under TEST_DATA_DIR."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_rows
from tests.support import LARGE_INPUT_CONF, Tables, write_tables
from touchline.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # On small test inputs, compiling a plan takes longer than running it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> Tables:
    """Return the tables in the data directory named by TEST_TABLES (default: sf0.01)."""
    return Tables(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_TABLES", "sf0.01"))
    )


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Tables:
    """Write a small dataset made up mostly of edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)

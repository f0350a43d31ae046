"""Shared pytest fixtures for Spark sessions, stores and data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward_tables import write_edge_case_tables
from tieout.operators.skew import LIGHT_ROWS_SETTING
from tieout.session import get_session
from tieout.storage.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("tieout-tests", local_cores=4, **spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that forces large-table plans: no auto-broadcast, no partition coalescing, hot keys split."""
    session = spark.newSession()
    session.conf.set(LIGHT_ROWS_SETTING, "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def writes(monkeypatch) -> list[tuple[list[str], int]]:
    """Record the columns and row count of every Spark Parquet write during the test."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_parquet(writer, path)
        df = writer._df
        recorded_writes.append(
            (df.columns, df.sparkSession.read.schema(df.schema).parquet(path).count())
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return recorded_writes

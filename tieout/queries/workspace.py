"""Isolated temporary stores for the jobs run by the built-in queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tieout.plans.tables import register_external_tables
from tieout.schemas import Table
from tieout.sources.tables import table_path
from tieout.storage.scratch import get_scratch_folder
from tieout.storage.store import Store


def create_temp_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a session-scoped store and register the given tables from the data folder."""
    store = Store(
        spark, get_scratch_folder(spark).unused_path("store"), single_writer=True
    )
    register_external_tables(
        store, {table: table_path(data_dir, table.name) for table in tables}
    )
    return store

"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.sources.tables import INPUT_SCHEMAS, table_path

OPEN = "Plus Unreconciled Statement Lines"
CLOSE = "Total Unreconciled Statement Lines"


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from rows. `schema` is an input table name or a DDL string."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows, filling missing trailing values with null."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(tables.get(name, ()), name),
            table_path(str(folder), name),
        )
    return str(folder)


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def sheet(sheet_id: int, *rows: list) -> list[tuple]:
    return [(sheet_id, row_pos, cells) for row_pos, cells in enumerate(rows)]


def make_bank_sheet(sheet_id: int, *lines: tuple) -> list[tuple]:
    """A well-formed bank report around lines of (date, description, amount)."""
    section = ([date, None, description, amount] for date, description, amount in lines)
    return sheet(sheet_id, ["Date", None, "Text", "Amount"], [OPEN], *section, [CLOSE])


def has_negative_zero(table: pa.Table) -> bool:
    return "-0.0" in map(str, table["amount"].to_pylist())


def _to_hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(_to_hashable(item) for item in value)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(_to_hashable(row) for row in rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def difference(actual: pa.Table, expected: pa.Table) -> str | None:
    """Describe schema or row differences between two tables, or return None if they match."""
    if _get_column_types(actual) != _get_column_types(expected):
        return f"columns {_get_column_types(actual)} instead of {_get_column_types(expected)}"
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    if extra or missing:
        return f"{len(extra)} extra rows, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"
    return None


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = table_path(data_dir, name)
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    connection = connect_duckdb(data_dir)
    return connection.sql(sql).to_arrow_table()

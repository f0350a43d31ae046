"""Ingest source files into landing tables so that downstream jobs do not have to decode them again."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tieout.schemas import (
    FILE_ORIGIN_FIELDS,
    INT,
    LONG,
    STRING,
    Table,
    optional,
    required,
)
from tieout.sources.csv_exports import read_exports
from tieout.sources.files import Inbox, Reader
from tieout.sources.workbooks import read_workbooks, typed_cells
from tieout.storage.scratch import materialize
from tieout.storage.store import Snapshot, Store, Transaction

WORKBOOK_CELLS = Table(
    "workbook_cells",
    (
        *FILE_ORIGIN_FIELDS,
        required("col_pos", INT),
        required("kind", STRING),
        required("value", STRING),
    ),
)
CSV_RECORDS = Table(
    "csv_records", (*FILE_ORIGIN_FIELDS, required("cells", ArrayType(STRING)))
)

_FILE_FIELDS = (required("file_id", LONG), optional("path", STRING))


def landed_files_table(landing_table: Table) -> Table:
    """Return the companion table that records the path of every file processed, including skipped files."""
    return landing_table.companion("files", *_FILE_FIELDS)


def skipped_files_table(landing_table: Table) -> Table:
    """Return the companion table that records skipped files, with the reason in ``problem``."""
    return landing_table.companion(
        "skipped", *_FILE_FIELDS, required("problem", STRING)
    )


def _land_inbox(
    store: Store,
    landing_table: Table,
    inbox: Inbox,
    read: Reader,
    transform: Callable[[DataFrame], DataFrame],
) -> Snapshot:
    """Append the inbox's files to a landing table. File ids continue from previous runs unless the inbox has a listing."""

    def ingest_files(transaction: Transaction) -> None:
        last_id = (
            transaction.read(landed_files_table(landing_table))
            .agg(F.max("file_id"))
            .first()[0]
            or 0
        )
        rows = materialize(
            read(store.spark, replace(inbox, first_id=max(inbox.first_id, last_id + 1)))
        )
        transaction.append(landing_table, transform(rows.filter("problem IS NULL")))
        files = rows.filter("row_pos = 0").selectExpr(
            "sheet_id AS file_id", "path", "problem"
        )
        files = transaction.append(landed_files_table(landing_table), files)
        transaction.append(
            skipped_files_table(landing_table), files.filter("problem IS NOT NULL")
        )

    return store.transact(ingest_files)[0]


def land_workbooks(store: Store, inbox: Inbox) -> Snapshot:
    """Append the typed cells of each file's named sheet to `WORKBOOK_CELLS`."""
    return _land_inbox(store, WORKBOOK_CELLS, inbox, read_workbooks, typed_cells)


def land_csv_exports(store: Store, inbox: Inbox) -> Snapshot:
    """Append the records of each file to `CSV_RECORDS`."""

    def select_records(rows: DataFrame) -> DataFrame:
        return rows.selectExpr("sheet_id AS file_id", "row_pos", "cells")

    return _land_inbox(store, CSV_RECORDS, inbox, read_exports, select_records)

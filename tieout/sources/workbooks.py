"""Parse Excel workbooks into a single DataFrame of sheet rows."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, isnotnull, posexplode

from tieout.operators.tasks import map_rows, ship_with_tasks
from tieout.sources import xlsx
from tieout.sources.files import Inbox

ship_with_tasks(xlsx.__name__)


def workbook_rows(files: DataFrame) -> DataFrame:
    """Parse the named sheet of each file into rows, with ``file_id`` as ``sheet_id``.

    ``kinds`` holds the type of each value in ``cells``: text, number, date or boolean. A file that is
    unreadable or is missing the sheet produces one empty row with the error in ``problem``.
    """

    def parse_workbooks(workbooks: Iterator[tuple]) -> Iterator[tuple]:
        for file_id, path, sheet_name, content in workbooks:
            for row_pos, *row in xlsx.sheet_rows(content, sheet_name):
                yield file_id, row_pos, None if row_pos else path, *row

    schema = "sheet_id bigint, row_pos int, path string, cells array<string>, kinds array<string>, problem string"
    return map_rows(
        files.select("file_id", "path", "sheet_name", "content"),
        parse_workbooks,
        schema,
    )


def read_workbooks(spark: SparkSession, inbox: Inbox) -> DataFrame:
    """Read the workbooks in an inbox and parse them with `workbook_rows`."""
    return inbox.files(spark).decoded(workbook_rows)


def typed_cells(rows: DataFrame) -> DataFrame:
    """Explode the output of `workbook_rows` into one row per non-empty cell."""
    cells = rows.select(
        "sheet_id",
        "row_pos",
        posexplode(arrays_zip("kinds", "cells")).alias("col_pos", "cell"),
    )
    return cells.filter(isnotnull("cell.kinds")).selectExpr(
        "sheet_id AS file_id",
        "row_pos",
        "col_pos",
        "cell.kinds AS kind",
        "cell.cells AS value",
    )

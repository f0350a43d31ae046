"""Tests that loading from files matches loading the same cells from landed sheets."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from tests.awkward_tables import EdgeCaseTableGenerator
from tests.file_builders import RawCell, build_csv, corrupt_lzma_members, build_xlsx
from tests.support import (
    CLOSE,
    OPEN,
    difference,
    sheet,
    run_sql,
    read_table_rows,
    write_files,
    write_tables,
)
from tieout.plans.load_log import load_log_table
from tieout.plans.loads import load_summary, run_loads
from tieout.queries import loading, loading_sql
from tieout.schemas import BANK, CLIENT, LEDGER_TABLES
from tieout.sources import xlsx
from tieout.sources.csv_exports import read_exports
from tieout.sources.files import Inbox

DAY = datetime(2024, 1, 5, 10, 30)
CLIENT_HEADER = ["Date", "Description", "Amount", "Counterpart Coding"]


def build_bank_workbook(*lines: list) -> bytes:
    return build_xlsx(
        Cover=[["Report"]],
        Lines=[["Date", None, "Text", "Amount"], [OPEN], *lines, [CLOSE]],
    )


def test_workbook_load_parses_typed_cells_and_reports_rejections_and_counts(
    store, tmp_path
):
    bank_files = {
        "1.xlsx": build_bank_workbook(
            [DAY, None, " ACME ", 12.5],
            [45000, None, 77, True],
            ["1/6/2024", None, DAY, DAY],
        ),
        "2.xlsx": build_bank_workbook([DAY, None, "ACME", "12.50"]),
        "3.xlsx": build_bank_workbook(
            [DAY, None, "lost with its sheet", 1], [], [DAY, None, "too", 2]
        ),
        "4.xlsx": build_bank_workbook([True, None, "a", 1]),
        "5.xlsx": build_bank_workbook([DAY, None, "a", 1, "a fifth column"]),
        "6.xlsx": build_xlsx(Lines=[["Date", None, "Text", "Amount"], [OPEN]]),
        "7.xlsx": build_xlsx(Other=[["a"]]),
        "8.xlsx": b"",
        "9.xlsx": build_bank_workbook(),
        "10.xlsx": corrupt_lzma_members(build_bank_workbook()),
        "11.xlsx": build_bank_workbook(
            [RawCell('t="d"><v>9999-12-31T23:59:59.999</v>'), None, "a", 1]
        ),
        "_12.xlsx": build_bank_workbook(),
    }
    client_files = {
        "1.xlsx": build_xlsx(
            Sheet1=[CLIENT_HEADER, [DAY, 77, False, DAY], [DAY, True, None, " "]]
        ),
        "2.xlsx": build_xlsx(Sheet1=[CLIENT_HEADER[1:], ["a", 1]]),
    }
    bank_inbox = Inbox(write_files(tmp_path / "bank", bank_files), "Lines")
    bank_result, client_result = run_loads(
        store, bank_inbox, Inbox(write_files(tmp_path / "client", client_files))
    )

    assert sorted(bank_result.rows().collect()) == [
        (1, "1970-01-01", "nan", 1.0),
        (2, "2024-01-06", "nan", None),
        (3, "2024-01-05", "ACME", 12.5),
    ]
    assert sorted(client_result.rows().collect()) == [
        (1, "2024-01-05", "77", 0.0, "2024-01-05 10:30:00", None),
        (2, "2024-01-05", "True", None, None, None),
    ]
    rejections = store.read(load_log_table(BANK)).filter("status != 'ok'").collect()
    assert {row.path.rpartition("/")[2]: row.status for row in rejections} == {
        "3.xlsx": "bad_date",
        "4.xlsx": "bad_date",
        "5.xlsx": "bad_width",
        "6.xlsx": "no_markers",
        "7.xlsx": "missing_sheet",
        "8.xlsx": "unreadable",
        "10.xlsx": "unreadable",
        "11.xlsx": "bad_date",
        "_12.xlsx": "hidden_name",
    }
    assert load_summary(bank_result).first() == ("bankraw", 12, 9, 4, 3, 1, 3)
    assert load_summary(client_result).first() == ("clientraw", 2, 1, 2, 2, 1, 2)
    assert bank_result.snapshot.version < client_result.snapshot.version
    assert all(table in client_result.snapshot for table in LEDGER_TABLES)


def test_failed_client_load_does_not_roll_back_bank_load(store, tmp_path):
    bank_inbox = Inbox(
        write_files(
            tmp_path / "bank", {"1.xlsx": build_bank_workbook([DAY, None, "ACME", 1])}
        ),
        "Lines",
    )
    with pytest.raises(AnalysisException):
        run_loads(store, bank_inbox, Inbox(str(tmp_path / "nowhere")))
    assert (store.read(BANK).count(), store.read(CLIENT).count()) == (1, 0)


def test_failed_bank_load_blocks_client_load(store, tmp_path):
    client_inbox = Inbox(
        write_files(
            tmp_path / "client",
            {"1.xlsx": build_xlsx(Sheet1=[CLIENT_HEADER, [DAY, "a", 1]])},
        )
    )
    with pytest.raises(AnalysisException):
        run_loads(store, Inbox(str(tmp_path / "nowhere")), client_inbox)
    assert store.read(CLIENT).isEmpty()


def test_csv_export_load_matches_landed_sheet_load(store, tmp_path):
    generator = EdgeCaseTableGenerator(2)
    grids_by_side = {
        "bank": [generator.bank_grid(6) for _ in range(30)],
        "client": [generator.client_grid(6) for _ in range(30)],
    }
    inboxes, landed_tables = [], {}
    for side, grids in grids_by_side.items():
        exports = {
            f"{index:02d}.csv": build_csv(grid) for index, grid in enumerate(grids)
        }
        inboxes.append(Inbox(write_files(tmp_path / side, exports)))
        # CSV exports do not distinguish empty strings from nulls.
        normalized_grids = [
            [[cell or None for cell in cells] for cells in grid] for grid in grids
        ]
        landed_tables[f"{side}_sheet_rows"] = [
            row
            for index, grid in enumerate(normalized_grids)
            for row in sheet(index, *grid)
        ]
    bank_result, client_result = run_loads(store, *inboxes, read=read_exports)
    data_dir = write_tables(tmp_path, **landed_tables)
    assert (
        difference(
            bank_result.rows().toArrow(),
            run_sql(data_dir, loading_sql.BANK_AFTER_SHEETS),
        )
        is None
    )
    assert (
        difference(
            client_result.rows().toArrow(),
            run_sql(data_dir, loading_sql.CLIENT_AFTER_SHEETS),
        )
        is None
    )


def to_landed_sheet(workbook: dict) -> list[tuple]:
    """Return a workbook's rows with each typed cell replaced by text that parses to the same value."""
    rows = list(xlsx.sheet_rows(workbook["content"], workbook["sheet_name"]))
    column_names = ["date", None, "transaction", "amount"]
    if workbook["side"] == "client":
        column_names = [
            "".join(filter(str.isalnum, header or "")).lower() for header in rows[0][1]
        ]
    names_by_pos = dict(enumerate(column_names))

    def cell_to_text(
        col_pos: int, value: str | None, cell_type: str | None
    ) -> str | None:
        match names_by_pos.get(col_pos), cell_type:
            case "date", "number":
                return "1970-01-01"
            case "amount", "boolean":
                return "1" if value == "True" else "0"
            case "transaction", "number" | "boolean" | "date":
                return None
        return value

    grid = [
        [
            cell_to_text(col_pos, *cell)
            for col_pos, cell in enumerate(zip(row[1], row[2]))
        ]
        for row in rows
    ]
    return sheet(workbook["file_id"], *grid)


@pytest.mark.parametrize(
    "side, query, sql",
    [
        pytest.param(
            "bank",
            loading.bank_load_workbooks,
            loading_sql.BANK_AFTER_SHEETS,
            id="bank",
        ),
        pytest.param(
            "client",
            loading.client_load_workbooks,
            loading_sql.CLIENT_AFTER_SHEETS,
            id="client",
        ),
    ],
)
def test_sample_workbook_load_matches_landed_sheet_load(
    spark, sample_dir, tmp_path, side, query, sql
):
    workbooks = [
        workbook
        for workbook in read_table_rows(sample_dir, "workbook_files")
        if workbook["side"] == side
    ]
    tables = {
        f"{side}_sheet_rows": [
            row for workbook in workbooks for row in to_landed_sheet(workbook)
        ],
        f"{side}raw": [
            tuple(row.values()) for row in read_table_rows(sample_dir, f"{side}raw")
        ],
    }
    assert (
        difference(
            query(spark, sample_dir).toArrow(),
            run_sql(write_tables(tmp_path, **tables), sql),
        )
        is None
    )

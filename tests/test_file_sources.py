"""Round-trip tests for the XLSX and CSV readers. The corrupt files used here are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import datetime
from random import Random

import pytest

from tests.file_builders import RawCell, build_csv, corrupt_lzma_members, build_xlsx
from tests.support import to_multiset, create_df, read_table_rows, write_files
from tieout.operators.skew import LIGHT_ROWS_SETTING
from tieout.plans import landing
from tieout.sources import files as file_source
from tieout.sources import xlsx
from tieout.sources.csv_exports import csv_rows, read_exports
from tieout.sources.files import Inbox
from tieout.sources.tables import read_table
from tieout.sources.workbooks import typed_cells, workbook_rows


def files(spark, *contents, sheet_name="Lines"):
    rows = [
        (file_id, f"inbox/{file_id}", sheet_name, content)
        for file_id, content in enumerate(contents)
    ]
    return create_df(
        spark, rows, "file_id bigint, path string, sheet_name string, content binary"
    )


def make_inbox(folder, *contents) -> Inbox:
    """Create an inbox whose file names contain glob and URL-escape characters. File IDs are sequential from 1."""
    contents_by_name = {
        f"{index:03d} [a+b] 100%": content for index, content in enumerate(contents)
    }
    return Inbox(write_files(folder / "inbox", contents_by_name), "Lines")


@pytest.mark.parametrize("from_1904", [False, True])
def test_workbook_round_trip(spark, from_1904):
    rng = Random(1)
    cell_types = {
        " a <b> & é\n": "text",
        12: "number",
        -0.25: "number",
        True: "boolean",
        False: "boolean",
    }
    cell_types |= {
        datetime(2024, 2, 29): "date",
        datetime(2024, 12, 31, 23, 59, 59): "date",
    }
    grids = [
        [rng.choices([None, *cell_types], k=rng.randint(0, 5)) for _ in range(8)]
        for _ in range(20)
    ]
    contents = [
        build_xlsx(from_1904, Cover=[["not this one"]], Lines=grid) for grid in grids
    ]
    expected = (
        (file_id, row_pos, col_pos, cell_types[value], str(value))
        for file_id, grid in enumerate(grids)
        for row_pos, row in enumerate(grid)
        for col_pos, value in enumerate(row)
        if value is not None
    )
    assert to_multiset(
        typed_cells(workbook_rows(files(spark, *contents)))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "xml, kind, value",
    [
        (
            't="inlineStr"><is><r><t>AC</t></r><r><rPr/><t>ME</t></r><rPh><t>hint</t></rPh></is>',
            "text",
            "ACME",
        ),
        ('t="str"><f>A1</f><v>stored</v>', "text", "stored"),
        ("><f>1+1</f><v>2.50</v>", "number", "2.50"),
        ('s="2"><v>45000.9999999</v>', "date", "2023-03-16 00:00:00"),
        ('s="1"><v>1</v>', "date", "1900-01-01 00:00:00"),
        ('t="d"><v>2024-01-05T10:00:00</v>', "date", "2024-01-05 10:00:00"),
        ('t="d"><v>9999-12-31T23:59:59.999</v>', "date", "9999-12-31 23:59:59"),
        ('s="3"><v>45000</v>', "number", "45000"),
        ('t="e"><v>#N/A</v>', None, None),
        ('t="inlineStr"><is><t></t></is>', None, None),
        ("><f>A1</f>", None, None),
    ],
)
def test_parses_cell_types(xml, kind, value):
    content = build_xlsx(Lines=[[RawCell(xml), "end"]])
    assert to_multiset(xlsx.sheet_rows(content, None)) == to_multiset(
        [(0, [value, "end"], [kind, "text"], None)]
    )


def test_collapses_consecutive_blank_rows():
    content = build_xlsx(Lines=[[], ["a"], *[[]] * 100_000, ["stray"]])
    assert [row[:2] for row in xlsx.sheet_rows(content, None)] == [
        (0, []),
        (1, ["a"]),
        (2, []),
        (100_002, ["stray"]),
    ]


def test_corrupt_workbook_does_not_raise():
    rng = Random(2)
    content = build_xlsx(Lines=[["a", 1, datetime(2024, 1, 5)]])
    for _ in range(3000):
        corrupt_content = bytearray(content)
        corrupt_content[rng.randrange(len(content))] = rng.randrange(256)
        assert next(xlsx.sheet_rows(bytes(corrupt_content), "Lines"))[0] == 0


def test_landing_reports_skipped_workbooks(store, tmp_path):
    valid_workbook = build_xlsx(Lines=[["a"]])
    contents = (
        valid_workbook,
        valid_workbook[:-30],
        b"",
        build_xlsx(lines=[["a"]]),
        corrupt_lzma_members(valid_workbook),
    )
    snapshot = landing.land_workbooks(store, make_inbox(tmp_path, *contents))
    assert to_multiset(snapshot.read(landing.WORKBOOK_CELLS)) == to_multiset(
        [(1, 0, 0, "text", "a")]
    )
    skipped_df = snapshot.read(
        landing.skipped_files_table(landing.WORKBOOK_CELLS)
    ).select("file_id", "problem")
    assert to_multiset(skipped_df) == to_multiset(
        [(2, "unreadable"), (3, "unreadable"), (4, "missing_sheet"), (5, "unreadable")]
    )


def test_csv_round_trip_with_varied_line_endings_quoting_and_bom(spark):
    rng = Random(3)
    cells = [
        None,
        "a",
        " b ",
        'say "hi"',
        '"',
        "x,y",
        "two\nlines",
        "two\r\nlines",
        "é😀",
        "\\",
        "\ufeff.",
    ]
    grids = [
        [["h"], *(rng.choices(cells, k=rng.randint(1, 4)) for _ in range(6))]
        for _ in range(40)
    ]

    def serialize_grid(grid: list[list]) -> bytes:
        line_ending = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        content = build_csv(
            grid, lineterminator=line_ending * rng.randint(1, 2), quoting=quoting
        )
        return rng.choice([b"", b"\xef\xbb\xbf"]) + rng.choice(
            [content, content.removesuffix(line_ending.encode())]
        )

    result_df = csv_rows(files(spark, *map(serialize_grid, grids))).select(
        "sheet_id", "row_pos", "cells"
    )
    assert to_multiset(result_df) == to_multiset(
        (file_id, *row) for file_id, grid in enumerate(grids) for row in enumerate(grid)
    )


def test_csv_reader_matches_stdlib_on_sample_exports(spark, sample_dir):
    def parse_with_stdlib(content: bytes) -> list[list]:
        try:
            records = list(
                csv.reader(
                    io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
                )
            )
        except (UnicodeDecodeError, csv.Error):
            return []
        return [[field or None for field in record] for record in records if record]

    exports = read_table_rows(sample_dir, "csv_files")
    expected = [
        (export["file_id"], *row)
        for export in exports
        for row in enumerate(parse_with_stdlib(export["content"]))
    ]
    result_df = csv_rows(read_table(spark, sample_dir, "csv_files")).filter(
        "problem IS NULL"
    )
    assert to_multiset(result_df.select("sheet_id", "row_pos", "cells")) == to_multiset(
        expected
    )


def test_large_export_is_not_truncated(spark):
    grid = [['""' * 100_000], *([str(index), "x"] for index in range(100_000))]
    result_df = csv_rows(files(spark, build_csv(grid)))
    assert to_multiset(result_df.select("row_pos", "cells")) == to_multiset(
        enumerate(grid)
    )


@pytest.mark.parametrize(
    "line_breaks", [[], [b'"x\ny"', b'"\r\n\n"', b'"a"",\n,""b"', b'"x,\n"']]
)
def test_split_csv_read_matches_whole_file_read(spark, tmp_path, line_breaks):
    rng = Random(4)
    fields = [b"", b"a", b'5" nail', b'"b,c"', b'""', b'"d""e"', b"f\rg", *line_breaks]

    def generate_export(num_records: int) -> bytes:
        lines = (
            b",".join(rng.choices(fields, k=rng.randint(1, 3)))
            for _ in range(num_records)
        )
        return b"".join(line + rng.choice([b"\n", b"\r\n"]) for line in lines)

    corrupt_exports = [
        generate_export(30) + bad_bytes + b"a\n" * 30
        for bad_bytes in (b'"a"b', b"\xff", *(b'"a' for _ in line_breaks))
    ]
    contents = [
        generate_export(3000),
        b"\xef\xbb\xbf" + generate_export(50) + b"end",
        b"\r\n" * 20,
        b"tiny",
        b"",
        *corrupt_exports,
    ]
    inbox = make_inbox(tmp_path, *contents)
    session = spark.newSession()
    session.conf.set(LIGHT_ROWS_SETTING, "1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    whole_file_df = csv_rows(inbox.files(session).contents())
    assert to_multiset(
        read_exports(session, inbox, whole_file_bytes=10)
    ) == to_multiset(whole_file_df)


def test_landing_reports_skipped_exports(store, tmp_path):
    contents = [b'5" nail,a\rb', b'a,"b', b'"a"b', b"\xff", b"\r\n", b""]
    snapshot = landing.land_csv_exports(store, make_inbox(tmp_path, *contents))
    assert to_multiset(snapshot.read(landing.CSV_RECORDS)) == to_multiset(
        [(1, 0, ['5" nail', "a\rb"])]
    )
    skip_reasons = dict(
        snapshot.read(landing.skipped_files_table(landing.CSV_RECORDS))
        .select("file_id", "problem")
        .collect()
    )
    assert skip_reasons == {
        2: "unreadable",
        3: "unreadable",
        4: "unreadable",
        5: "empty",
        6: "empty",
    }


def test_repeated_landing_assigns_unique_file_ids_and_reports_hidden_files(
    store, tmp_path
):
    landing.land_csv_exports(
        store,
        Inbox(write_files(tmp_path / "first", {"jan.csv": b"a", "_SUCCESS": b""})),
    )
    write_files(
        tmp_path / "second", {"_feb.csv": b"b", "mar 10.csv": b"d", "mar 9.csv": b"c"}
    )
    write_files(tmp_path / "second" / "nested", {".apr.csv": b"e"})
    snapshot = landing.land_csv_exports(store, Inbox(str(tmp_path / "second")))
    assert to_multiset(snapshot.read(landing.CSV_RECORDS)) == to_multiset(
        [(1, 0, ["a"]), (3, 0, ["c"]), (4, 0, ["d"])]
    )
    landed_files = sorted(
        snapshot.read(landing.landed_files_table(landing.CSV_RECORDS)).collect()
    )
    file_names = [path.rpartition("/")[2] for _, path in landed_files]
    assert file_names == ["jan.csv", "_feb.csv", "mar 9.csv", "mar 10.csv", ".apr.csv"]
    skipped_df = snapshot.read(landing.skipped_files_table(landing.CSV_RECORDS)).select(
        "file_id", "problem"
    )
    assert to_multiset(skipped_df) == to_multiset(
        [(2, "hidden_name"), (5, "hidden_name")]
    )


@pytest.mark.parametrize("broadcast_files", [0, 100])
def test_inbox_orders_files_by_path_and_includes_empty_files(
    spark, tmp_path, monkeypatch, broadcast_files
):
    monkeypatch.setattr(file_source, "BROADCAST_FILES", broadcast_files)
    (tmp_path / "late").mkdir()
    for name, content in {
        "b 100%.csv": b"2",
        "a+é.csv": b"1",
        "c.csv": b"",
        "late/a.csv": b"4",
    }.items():
        (tmp_path / name).write_bytes(content)
    files_df = Inbox(str(tmp_path)).files(spark).contents().select("file_id", "content")
    assert to_multiset(files_df) == to_multiset(
        [(1, b"1"), (2, b"2"), (3, None), (4, b"4")]
    )

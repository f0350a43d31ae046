"""Tests for the closing checks, using synthetic ledger lines and hand-written expected rows."""

from __future__ import annotations

from datetime import date, datetime

from tests.support import to_multiset, make_bank_sheet, write_tables
from tieout.queries import closing, loading


def with_row_ids(*lines: tuple) -> list[tuple]:
    return [(id_, *line) for id_, line in enumerate(lines, start=1)]


def test_duplicate_payments(spark, tmp_path):
    bank_rows = with_row_ids(
        ("2024-03-01", "WIRE ACME 1000001", -50.0),
        ("2024-03-20", "ACME AGAIN INV-1000001", -50.0),
        # The references are swapped, and the second payment also includes the placeholder reference.
        ("2024-04-01", "WIRE 2000001 2000002", -70.0),
        ("2024-04-09", "WIRE 2000002 000000000 2000001", -70.0),
        # Only the first reference matches.
        ("2024-04-01", "WIRE 3000001 3000002", -70.0),
        ("2024-04-09", "WIRE 3000001 3000003", -70.0),
        # Paid, duplicated with different case and spacing, returned, then paid again.
        ("2024-05-01", "WIRE 4000001", -20.0),
        ("2024-05-01", "Wire  4000001", -20.0),
        ("2024-05-03", "RETURNED 4000001", 20.0),
        ("2024-05-06", "WIRE 4000001", -20.0),
        # One duplicate has a date that defaulted to the epoch; the other has a mistyped date.
        ("2024-05-22", "WIRE 5000001", -30.0),
        ("1970-01-01", "WIRE 5000001", -30.0),
        ("2024-05-22", "CREDIT 6000001", 30.0),
        ("2042-05-22", "CREDIT 6000001", 30.0),
        # Two instalments, both recorded in the client ledger.
        ("2024-06-01", "WIRE 7000001", -10.0),
        ("2024-07-01", "WIRE 7000001", -10.0),
    )
    client_rows = with_row_ids(
        ("2024-06-01", "part 7000001", -10.0), ("2024-07-01", "part 7000001", -10.0)
    )
    result_df = closing.duplicate_payments(
        spark, write_tables(tmp_path, bankraw=bank_rows, clientraw=client_rows)
    )
    assert sorted(result_df.collect()) == [
        ("1000001", -5000, "paid_twice", 2, 0, 0, 0, "2024-03-01", "2024-03-20", -5000),
        (
            "2000001 2000002",
            -7000,
            "paid_twice",
            2,
            0,
            0,
            0,
            "2024-04-01",
            "2024-04-09",
            -7000,
        ),
        ("5000001", -3000, "doubtful_date", 1, 0, 0, 1, "2024-05-22", "2024-05-22", 0),
        ("6000001", 3000, "doubtful_date", 1, 0, 0, 1, "2024-05-22", "2024-05-22", 0),
    ]


def test_booking_lag(spark, tmp_path):
    bank_rows = with_row_ids(
        ("2024-03-01", "WIRE 1000001 1000002", -50.0),
        ("2024-03-10", "WIRE 2000001", -60.0),
        ("1970-01-01", "WIRE 2000001", -60.0),
        ("2024-03-10", "WIRE 3000001", -70.0),
        ("2024-03-10", "WIRE 4000001", -80.0),
    )
    client_rows = with_row_ids(
        ("2024-03-04", "inv 1000002, 1000001", -50.0),
        ("2024-03-09", "inv 2000001", -60.0),
        ("2024-03-10", "inv 3000001", -70.01),
        ("2042-03-10", "inv 4000001", -80.0),
    )
    result_df = closing.booking_lag(
        spark, write_tables(tmp_path, bankraw=bank_rows, clientraw=client_rows)
    )
    assert sorted(result_df.collect()) == [(1, 1, 0, 0.5), (3, 1, 1, 1.0)]


def test_restated_months(spark, tmp_path):
    existing_line = ("2024-09-03", "RENT", -900.0)
    on_time = datetime(2024, 10, 15, 23)
    late = datetime(2024, 10, 16, 1)
    batch_rows = [
        (1, 1, on_time, "2024-09-04", "FEE", -1.0),
        (2, 1, late, "2024-09-04", "FEE", -1.0),
        (2, 2, late, *existing_line),
        (2, 3, late, "2024-09-30", "FORGOTTEN", -12.5),
        (3, 1, late, "2024-09-05", "REFUSED WITH ITS BATCH", -7.0),
        (3, 2, late, "NaT", "BAD", -7.0),
    ]
    result_df = closing.restated_months(
        spark,
        write_tables(
            tmp_path, bankraw=with_row_ids(existing_line), bank_batches=batch_rows
        ),
    )
    assert result_df.collect() == [("bank", "2024-09", 1, -1250, 16)]


def test_overdue_accounts(spark, tmp_path):
    days_by_account = {
        "silent": [1, 3, 5],
        "just in time": [2, 4, 6],
        "too new": [1, 2, 2],
        None: [1, 2, 3],
        "busy": [12],
    }
    loads = [
        ("bank", account, "a", "a", None, datetime(2024, 10, day))
        for account, days in days_by_account.items()
        for day in days
    ]
    result_df = closing.overdue_accounts(
        spark, write_tables(tmp_path, sheet_loads=with_row_ids(*loads))
    )
    assert result_df.collect() == [("bank", "silent", date(2024, 10, 5), 2.0, 7)]


def test_flags_coding_outliers(spark, tmp_path):
    codings_by_name = {
        "Acme": "X" + 9 * "A",
        "Too few": "X" + 8 * "A",
        "Not alone": "XX" + 9 * "A",
        "Mixed": "X" + 5 * "AB",
    }
    lines = [
        ("2024-01-05", f"{name} {index}", -1.0, coding, name)
        for name, codings in codings_by_name.items()
        for index, coding in enumerate(codings)
    ]
    result_df = closing.suspect_codings(
        spark, write_tables(tmp_path, clientraw=with_row_ids(*lines))
    )
    assert result_df.collect() == [(1, "Acme", -100, "X", "A", 0.9)]


def test_day_first_date_format_is_inferred_per_sheet(spark, tmp_path):
    sheet_rows = [
        *make_bank_sheet(
            1, ("3/4/2024", "proven", "1"), ("25/4/2024", "the proof", "2")
        ),
        *make_bank_sheet(
            2, ("3/4/2024", "unproven", "3"), ("12/4/2024", "no proof", "4")
        ),
    ]
    loaded_df = loading.bank_load_day_first(
        spark, write_tables(tmp_path, bank_sheet_rows=sheet_rows)
    )
    assert to_multiset(loaded_df) == to_multiset(
        with_row_ids(
            ("2024-04-03", "proven", 1.0),
            ("2024-04-25", "the proof", 2.0),
            ("2024-03-04", "unproven", 3.0),
            ("2024-12-04", "no proof", 4.0),
        )
    )

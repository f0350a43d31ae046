"""Test what the reconciliation jobs publish and when they must not publish. All test data is synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.support import to_multiset, create_df, write_tables
from tieout.cli import main
from tieout.plans import month_end, reconcile, withdrawals
from tieout.plans import rolling_reconciliation as rolling
from tieout.plans.load_log import load_log_table
from tieout.queries.workspace import create_temp_store
from tieout.schemas import BANK, CLIENT
from tieout.sources.tables import table_path

RENT = ("2024-01-31", "RENT 1000001", -900.0)
FEE = ("2024-02-10", "FEE", -1.0)
BOOKED_RENT = ("2024-02-02", "rent, invoice 1000001", -900.0)


@pytest.fixture
def ledger(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bankraw=[(5, *RENT), (9, *FEE)],
        clientraw=[(7, *BOOKED_RENT, "first")],
    )
    return create_temp_store(spark, data_dir, BANK, CLIENT)


def test_statement_reconciles_bank_and_client_balances(ledger):
    assert main(["statement", "--store", ledger.folder.uri]) == 0
    assert sorted(ledger.read(month_end.STATEMENT).collect()) == [
        ("2024-01", -90000, 0, -90000, 0, 0, 0, 1, 1, 0),
        ("2024-02", -90100, -90000, 0, 0, -100, 0, 1, 1, 1),
    ]
    assert sorted(ledger.read(month_end.RECONCILING_LINES).collect()) == [
        ("bank", 5, -90000, 7, "2024-01", "2024-02"),
        ("bank", 9, -100, None, "2024-02", None),
    ]


def test_unbalanced_statement_is_not_published(ledger, monkeypatch):
    original_func = month_end._reconciling_lines
    before = ledger.snapshot()
    monkeypatch.setattr(
        month_end, "_reconciling_lines", lambda df: original_func(df).filter("id != 9")
    )
    with pytest.raises(month_end.UnbalancedStatementError, match="2024-02"):
        month_end.publish_statement(ledger)
    assert ledger.snapshot() == before


def test_runs_carry_open_lines_forward_and_are_idempotent(spark, ledger):
    received_at = datetime(2024, 10, 1)
    batches = {
        "bank": create_df(
            spark,
            [(1, 1, received_at, *RENT), (2, 1, received_at, "NaT", "BAD", 1.0)],
            "bank_batches",
        ),
        "client": create_df(
            spark,
            [(1, 1, received_at, *FEE), (1, 2, received_at, *RENT)],
            "client_batches",
        ),
    }
    with pytest.raises(ValueError, match="Run 1 has to come first"):
        rolling.continue_reconciliation(ledger, 2, batches)
    rolling.start_reconciliation(ledger)
    snapshot = rolling.continue_reconciliation(ledger, 2, batches)
    lines_df = rolling.reconciled_lines(snapshot).select(
        "side", "line_no", "added_run", "paired_run", "partner_no"
    )
    assert sorted(lines_df.collect()) == [
        ("bank", 1, 1, 1, 1),
        ("bank", 2, 1, 2, 2),
        ("client", 1, 1, 1, 1),
        ("client", 2, 2, 2, 2),
        ("client", 3, 2, None, None),
    ]
    load_log_df = snapshot.read(load_log_table(rolling.FEED_BY_SIDE["bank"])).select(
        "source_id", "status"
    )
    assert sorted(load_log_df.collect()) == [(1, "ok"), (2, "bad_date")]
    assert (
        rolling.start_reconciliation(ledger)
        == rolling.continue_reconciliation(ledger, 2, batches)
        == snapshot
    )


def test_run_writes_each_line_once_for_numbering_and_once_for_publishing(
    ledger, writes
):
    snapshot = rolling.start_reconciliation(ledger)
    assert to_multiset(
        snapshot.read(rolling.PAIRED).select("description")
    ) == to_multiset([RENT[1:2], BOOKED_RENT[1:2]])
    assert to_multiset(
        snapshot.read(rolling.OPEN).select("description")
    ) == to_multiset([FEE[1:2]])
    assert to_multiset(snapshot.read(rolling.RUNS)) == to_multiset([(1, 1)])
    assert (
        sum(
            row_count
            for columns, row_count in writes
            if "description" in " ".join(columns)
        )
        == 2 * 3
    )


def test_lines_are_matched_within_accounts_then_across_accounts(store, tmp_path):
    sweeps = [
        (4, 1, 1, -500.0),
        (5, 2, 4, 500.0),
        (6, 1, 1, -70.0),
        (7, 2, 2, 70.0),
        (8, 3, 2, 70.0),
        (9, 1, 2, 500.0),
    ]
    bank = [(1, 1, *FEE), (2, 2, *FEE), (3, 1, *RENT)]
    bank += [
        (id_, account, f"2024-03-0{day}", "SWEEP", amount)
        for id_, account, day, amount in sweeps
    ]
    client = [(11, 2, *FEE), (12, 2, *BOOKED_RENT)]
    data_dir = write_tables(
        tmp_path, account_bank_lines=bank, account_client_lines=client
    )
    input_args = [
        f"--{side}={table_path(data_dir, f'account_{side}_lines')}"
        for side in ("bank", "client")
    ]
    assert main(["accounts", "--store", store.folder.uri, *input_args]) == 0
    assert sorted(
        store.read(reconcile.ACCOUNT_LINES)
        .select("id", "status", "partner_id")
        .collect()
    ) == [
        (1, "open", None),
        (2, "matched", 11),
        (3, "wrong_account", 12),
        (4, "transfer", 5),
        (5, "transfer", 4),
        *((id_, "possible_transfer", None) for id_ in (6, 7, 8)),
        (9, "open", None),
        (11, "matched", 2),
        (12, "wrong_account", 3),
    ]
    assert (1, "bank", "open", 2, 49900) in store.read(
        reconcile.ACCOUNT_TOTALS
    ).collect()


def test_withdrawals_restore_previous_row_versions_and_preserve_later_loads(
    spark, ledger
):
    def load_batch(batch_id: int, *lines: tuple) -> None:
        rows = [
            (batch_id, pos, datetime(2024, 10, batch_id), *line)
            for pos, line in enumerate(lines, start=1)
        ]
        withdrawals.load_with_lineage(ledger, create_df(spark, rows, "client_batches"))

    def withdraw(day: int) -> list:
        snapshot = withdrawals.withdraw_batches(
            ledger, date(2024, 10, day), date(2024, 10, day)
        )
        return sorted(
            snapshot.read(withdrawals.TRACED)
            .select("counterpart_coding", "restored")
            .collect()
        )

    load_batch(1, (*BOOKED_RENT, "mistake"), (*FEE, "mistake"))
    load_batch(2, (*FEE, "later"))
    assert withdraw(1) == [("first", True), ("later", False)]
    assert to_multiset(ledger.read(withdrawals.WITHDRAWN_ROWS)) == to_multiset(
        [(None, 1, 1, *BOOKED_RENT, "mistake", None)]
    )
    version = ledger.latest_version()
    assert (
        withdraw(1) == [("first", True), ("later", False)]
        and ledger.latest_version() == version
    )
    assert withdraw(2) == [("first", False)]
    assert to_multiset(
        ledger.read(withdrawals.WITHDRAWN).select("batch_id")
    ) == to_multiset([(1,), (2,)])

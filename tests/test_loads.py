"""Tests for load guarantees: reporting, atomicity, restartability and not rewriting unaffected files."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.support import (
    to_multiset,
    make_bank_sheet,
    create_df,
    sheet,
    run_sql,
    write_tables,
)
from tieout.operators.batches import batch_intake
from tieout.plans import (
    backfill,
    key_filter,
    loads,
    quarantine,
    reconcile,
    tables,
    upserts,
)
from tieout.plans.load_log import load_log_table
from tieout.queries import cleaning, loading, merging, merging_sql
from tieout.schemas import BANK, CLIENT, CLIENT_STAGING

RENT = ("2024-01-05", "RENT", -900.0)
FEE = ("2024-02-01", "FEE", -0.25)
UNKNOWN = ("2024-02-02", "UNKNOWN", None)
BAD = ("NaT", "LOST", 1.0)
CLIENT_HEADER = ["Date", "Description", "Amount"]


def batches(spark, *lines_per_batch: list[tuple], side: str = "bank"):
    rows = [
        (batch_id, row_pos, datetime(2024, 10, batch_id), *line)
        for batch_id, lines in enumerate(lines_per_batch, start=1)
        for row_pos, line in enumerate(lines, start=1)
    ]
    return create_df(spark, rows, f"{side}_batches")


def test_reload_assigns_ids_above_previous_max_id(spark, store):
    intake = batch_intake(batches(spark, [RENT, FEE, RENT, UNKNOWN], [FEE, BAD]))
    first_load = loads.load(store, BANK, intake)
    second_load = loads.load(store, BANK, intake)
    assert sorted(first_load.rows().collect()) == [(1, *FEE), (2, *RENT), (3, *UNKNOWN)]
    assert sorted(second_load.rows().collect()) == [
        (4, *UNKNOWN),
        (5, *FEE),
        (6, *RENT),
        (7, *UNKNOWN),
    ]
    assert (
        second_load.report.sources,
        second_load.report.rejected,
        second_load.report.inserted,
    ) == (2, 1, 4)
    assert second_load.report.rejections().select(
        "source_id", "status", "first_bad_pos"
    ).collect() == [(2, "bad_date", 2)]


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            merging.reload_twice, merging_sql.BANK_AFTER_TWO_LOADS, id="reload"
        ),
        pytest.param(
            merging.resume_stopped_load, merging_sql.CLIENT_AFTER_BATCHES, id="backlog"
        ),
    ],
)
def test_broadcast_merge_matches_reference_sql(
    spark, awkward_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(loads, "BROADCAST_ROWS", 300)
    monkeypatch.setattr(loads, "merge_few_lines", Mock(wraps=loads.merge_few_lines))
    assert to_multiset(query(spark, awkward_dir)) == to_multiset(
        run_sql(awkward_dir, sql)
    )
    assert loads.merge_few_lines.called


def test_load_deduplicates_table_again_after_external_write(spark, store, monkeypatch):
    monkeypatch.setattr(loads, "BROADCAST_ROWS", 0)
    rejected_intake = batch_intake(batches(spark, [BAD]))
    loads.load(store, BANK, batch_intake(batches(spark, [RENT])))
    assert loads.load(store, BANK, rejected_intake).rows().collect() == [(2, *RENT)]
    store.transact(
        lambda transaction: transaction.append(
            BANK, create_df(spark, [(9, *RENT)], "bankraw")
        )
    )
    assert loads.load(store, BANK, rejected_intake).rows().collect() == [(10, *RENT)]


def test_reload_with_null_safe_equality_adds_no_rows(spark, store):
    intake = batch_intake(batches(spark, [RENT, UNKNOWN]))
    assert [
        loads.load(store, BANK, intake, nulls_equal=True).rows().count()
        for _ in range(2)
    ] == [2, 2]


def test_constraint_violation_leaves_table_and_log_unchanged(spark, store):
    intake = batch_intake(batches(spark, [RENT]))
    initial_snapshot = loads.load(store, BANK, intake).snapshot
    with pytest.raises(PySparkException, match="needs a full date"):
        loads.load(
            store,
            BANK,
            replace(intake, lines=intake.lines.withColumn("date", lit("NaT"))),
        )
    assert store.snapshot() == initial_snapshot


def test_stale_staging_rows_are_not_loaded_into_client_table(spark, store):
    store.transact(
        lambda transaction: transaction.append(
            CLIENT_STAGING, create_df(spark, [(9, *FEE)], "clientraw")
        )
    )
    sheet_rows_df = create_df(
        spark,
        sheet(1, CLIENT_HEADER, ["1/5/2024", "RENT", "-900"]),
        "client_sheet_rows",
    )
    assert loads.load_client_sheets(store, sheet_rows_df).rows().collect() == [
        (1, *RENT, None, None)
    ]


def test_concurrent_loads_all_commit_to_same_table(spark, store):
    intakes = [
        batch_intake(batches(spark, [line, UNKNOWN])) for line in (RENT, FEE, RENT)
    ]
    results = loads.load_concurrently(store, BANK, intakes)
    assert sorted(result.snapshot.version for result in results) == [1, 2, 3]
    assert to_multiset(store.read(BANK).drop("id")) == to_multiset(
        [RENT, FEE, UNKNOWN, UNKNOWN, UNKNOWN]
    )
    ids = sorted(row.id for row in store.read(BANK).collect())
    assert ids == list(range(ids[0], ids[0] + 5))


def test_resumed_backfill_processes_each_batch_exactly_once(spark, store):
    backlog_df = batches(spark, [RENT, UNKNOWN], [BAD], [FEE, UNKNOWN], [RENT])
    next(backfill.pending_commits(store, BANK, backlog_df, commits=2))
    assert store.read(BANK).isEmpty()
    next(backfill.pending_commits(store, BANK, backlog_df, commits=2)).commit()
    assert to_multiset(store.read(BANK).drop("id")) == to_multiset([RENT, UNKNOWN])

    final_snapshot = backfill.load_backlog(store, BANK, backlog_df)
    assert [row[1:] for row in sorted(final_snapshot.read(BANK).collect())] == [
        UNKNOWN,
        FEE,
        UNKNOWN,
        RENT,
    ]
    assert sorted(
        row.source_id for row in final_snapshot.read(load_log_table(BANK)).collect()
    ) == [1, 2, 3, 4]
    assert backfill.load_backlog(store, BANK, backlog_df) == final_snapshot


def test_merge_by_month_rewrites_only_affected_partitions(spark, store):
    existing_df = create_df(spark, [(1, *RENT), (2, *RENT), (3, *FEE)], "bankraw")
    initial_snapshot = store.transact(
        lambda transaction: transaction.replace(BANK, existing_df, by_month=True)
    )[0]
    result = upserts.merge_by_month(
        store, BANK, batch_intake(batches(spark, [FEE], [RENT, BAD]))
    )
    assert sorted(result.rows().collect()) == [(1, *RENT), (2, *RENT), (4, *FEE)]
    assert [
        part["month"]
        for part in result.snapshot.parts(BANK)
        if part in initial_snapshot.parts(BANK)
    ] == ["2024-01"]
    assert result.snapshot.version == initial_snapshot.version + 1


def test_insert_if_absent_assigns_ids_above_existing_max_id(spark, store):
    store.transact(
        lambda transaction: transaction.append(
            BANK, create_df(spark, [(5, *RENT), (7, *RENT)], "bankraw")
        )
    )
    result = upserts.insert_if_absent(
        store, BANK, batch_intake(batches(spark, [UNKNOWN, RENT, FEE], [FEE]))
    )
    assert sorted(result.rows().collect()) == [
        (5, *RENT),
        (7, *RENT),
        (8, *UNKNOWN),
        (9, *FEE),
    ]


def test_upsert_commits_table_and_change_feed_atomically(spark, store):
    existing_df = create_df(
        spark, [(1, *RENT, "old"), (2, *RENT, "newer"), (3, *UNKNOWN)], "clientraw"
    )
    initial_snapshot = store.transact(
        lambda transaction: transaction.append(CLIENT, existing_df)
    )[0]
    result = upserts.upsert_client_batches(
        store, batches(spark, [(*RENT, "newest"), FEE], side="client")
    )
    table_df = result.rows().select("id", "description", "counterpart_coding")
    assert sorted(table_df.collect()) == [
        (3, "UNKNOWN", None),
        (4, "RENT", "newest"),
        (5, "FEE", None),
    ]
    changes_df = store.read(
        upserts.CLIENT_CHANGES, initial_snapshot.version + 1
    ).select("description", "change", "old_coding")
    assert sorted(changes_df.collect()) == [
        ("FEE", "insert", None),
        ("RENT", "update", "newer"),
    ]


def test_stale_key_filter_raises_until_rebuilt(spark, store):
    incoming_df = batches(spark, [RENT])
    assert (
        not key_filter.probe_key_filter(
            key_filter.build_key_filter(store, BANK), BANK, incoming_df
        )
        .first()
        .maybe_stored
    )
    with pytest.raises(LookupError, match="out of date"):
        key_filter.probe_key_filter(
            loads.load(store, BANK, batch_intake(incoming_df)).snapshot,
            BANK,
            incoming_df,
        )
    key_filter.build_key_filter(store, BANK)
    assert (
        key_filter.probe_key_filter(store.snapshot(), BANK, incoming_df)
        .first()
        .maybe_stored
    )


def test_quarantine_preserves_raw_cells_of_invalid_rows(spark, store):
    valid_row = ["1/5/2024", "RENT", "-900"]
    invalid_row = ["soon", " FEE ", None]
    sheet_rows_df = create_df(
        spark,
        sheet(1, CLIENT_HEADER, invalid_row, valid_row) + sheet(2, ["Date"], valid_row),
        "client_sheet_rows",
    )
    snapshot = quarantine.load_with_quarantine(store, sheet_rows_df)
    assert (snapshot.version, snapshot.read(CLIENT).collect()) == (
        1,
        [(1, *RENT, None, None)],
    )
    assert to_multiset(snapshot.read(quarantine.QUARANTINE)) == to_multiset(
        [(1, 1, invalid_row, "bad_date"), (2, 1, valid_row, "missing_column")]
    )


def test_compact_ids_writes_id_mapping(spark, store):
    store.transact(
        lambda transaction: transaction.append(
            BANK, create_df(spark, [(9, *RENT), (4, *RENT)], "bankraw")
        )
    )
    tables.compact_ids(store, BANK)
    assert sorted(store.read(BANK).collect()) == [(10, *RENT), (11, *RENT)]
    assert sorted(store.read(tables.id_map_table(BANK)).collect()) == [(4, 10), (9, 11)]


def test_reconciliation_writes_matched_pairs_and_open_lines(spark, store):
    bank_sheet = make_bank_sheet(
        1, ("2024-01-05", "A", "10"), ("2024-01-05", "B", "10")
    )
    client_sheet = sheet(
        2, CLIENT_HEADER, ["2024-01-06", "a", "10"], ["2024-01-05", "b", "10.001"]
    )
    input_dfs = create_df(spark, bank_sheet, "bank_sheet_rows"), create_df(
        spark, client_sheet, "client_sheet_rows"
    )
    snapshot = reconcile.load_and_reconcile(store, *input_dfs)
    assert snapshot.read(reconcile.PAIRS).collect() == [(1, 2, "2024-01-05", 1000)]
    assert to_multiset(
        snapshot.read(reconcile.OPEN_LINES).select("side", "id")
    ) == to_multiset([("bank", 2), ("client", 1)])


def test_free_form_date_report_identifies_loadable_sheets(spark, tmp_path):
    accepted_sheet = make_bank_sheet(
        1, ("March 3rd, 2024", "A", "1"), ("2024-03-04", "B", "2")
    )
    rejected_sheet = make_bank_sheet(2, ("4 July 2024", "C", "3"), ("soon", "D", "4"))
    client_sheet = sheet(3, ["Amount", "Description", "Date"], ["1", "E"])
    data_dir = write_tables(
        tmp_path,
        bank_sheet_rows=accepted_sheet + rejected_sheet,
        client_sheet_rows=client_sheet,
    )
    assert sorted(cleaning.free_form_dates(spark, data_dir).collect()) == [
        ("bank", 1, 2, "March 3rd, 2024", "2024-03-03", True),
        ("bank", 2, 2, "4 July 2024", "2024-07-04", False),
        ("bank", 2, 3, "soon", None, False),
        ("client", 3, 1, None, None, False),
    ]
    loaded_df = loading.bank_load_worded_dates(spark, data_dir)
    assert sorted(loaded_df.collect()) == [
        (1, "2024-03-03", "A", 1.0),
        (2, "2024-03-04", "B", 2.0),
    ]

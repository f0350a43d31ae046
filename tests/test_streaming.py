"""Test that streaming results are unaffected by batching, out-of-order input, duplicates and restarts."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.file_builders import corrupt_lzma_members, build_xlsx
from tests.support import (
    CLOSE,
    OPEN,
    create_arrow_table,
    to_multiset,
    run_sql,
    read_table_rows,
    write_files,
    write_tables,
)
from tieout.operators.sides import union_sides
from tieout.plans.load_log import load_log_table
from tieout.plans.loads import run_loads
from tieout.plans.tables import compact_files
from tieout.queries import loading, streaming, streaming_sql
from tieout.queries.workspace import create_temp_store
from tieout.schemas import BANK
from tieout.sources.files import Inbox
from tieout.sources.tables import read_table_stream, table_path
from tieout.storage.store import Transaction
from tieout.streaming.arrival_counts import DAILY_ARRIVALS, count_arrivals
from tieout.streaming.bank_merge import MERGED, REJECTED_BATCHES, merge_bank_stream
from tieout.streaming.client_coding import CURRENT_CODING, follow_client_coding
from tieout.streaming.file_loads import (
    LIVE_TABLES,
    read_live_lines,
    load_arriving_files,
)
from tieout.streaming.matches import MATCHES, match_streams
from tieout.streaming.new_keys import NEW_KEYS, emit_new_keys

JOBS = {
    merge_bank_stream: (["bank_batches"], MERGED, streaming_sql.MERGED_BANK_ROWS),
    emit_new_keys: (["bank_batches"], NEW_KEYS, streaming_sql.NEW_BANK_KEYS),
    follow_client_coding: (
        ["client_batches"],
        CURRENT_CODING,
        streaming_sql.CURRENT_CODINGS,
    ),
    count_arrivals: (
        ["bank_batches", "client_batches"],
        DAILY_ARRIVALS,
        streaming_sql.DAILY_ARRIVALS,
    ),
    match_streams: (
        ["bank_batches", "client_batches"],
        MATCHES,
        streaming_sql.FEED_MATCHES,
    ),
}


def write_feed_file(feed_dir: Path, name: str, rows: list[tuple]) -> None:
    table_dir = Path(table_path(str(feed_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        create_arrow_table(rows, name),
        path := table_dir / f"delivery-{file_index}.parquet",
    )
    # Backdate each file a month further than the previous one to simulate late-arriving files.
    os.utime(path, (0, path.stat().st_mtime - file_index * 30 * 86_400))


def crash_at_next_commit(job, after_publishing: bool) -> None:
    """Run a job and inject a failure immediately before or after its next commit."""
    original_commit = Transaction.commit

    def failing_commit(transaction):
        if after_publishing:
            original_commit(transaction)
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Transaction, "commit", failing_commit)
        job.catch_up()


@pytest.mark.parametrize("make_job", JOBS, ids=lambda job: job.__name__)
def test_out_of_order_input_and_crashes_do_not_change_result(
    spark, awkward_dir, tmp_path, make_job
):
    feeds, table, sql = JOBS[make_job]
    rng = Random(1)
    store = create_temp_store(spark, awkward_dir, BANK)
    for run_index in range(3):
        for name in feeds:
            rows = [tuple(row.values()) for row in read_table_rows(awkward_dir, name)]
            write_feed_file(tmp_path, name, rows[run_index::3] + rng.sample(rows, 20))
        job = make_job(
            store, *(read_table_stream(spark, str(tmp_path), name) for name in feeds)
        )
        if run_index < 2:
            crash_at_next_commit(job, after_publishing=run_index == 1)
        snapshot = job.catch_up()
    expected = run_sql(awkward_dir, sql)
    assert to_multiset(
        snapshot.read(table).select(*expected.column_names)
    ) == to_multiset(expected)
    assert job.catch_up() == snapshot


def test_late_invalid_date_rolls_back_batch_and_restores_replaced_rows(spark, tmp_path):
    rent = ("2024-01-05", "RENT", -900.0)
    received_at = datetime(2024, 10, 1)
    store = create_temp_store(spark, write_tables(tmp_path, bankraw=[(1, *rent)]), BANK)
    feed_dir = tmp_path / "feed"
    write_feed_file(feed_dir, "bank_batches", [(7, 1, received_at, *rent)])
    job = merge_bank_stream(
        store, read_table_stream(spark, str(feed_dir), "bank_batches")
    )
    assert job.catch_up().read(MERGED).collect() == [(None, 7, 1, *rent)]
    write_feed_file(feed_dir, "bank_batches", [(7, 2, received_at, "NaT", "FEE", 1.0)])
    assert job.catch_up().read(MERGED).collect() == [(1, None, None, *rent)]
    assert store.read(REJECTED_BATCHES).collect() == [(7, 2)]


def test_merge_does_not_rewrite_files_until_compaction(spark, tmp_path):
    existing_rows = [(id_, "2024-01-05", f"line {id_}", 1.0) for id_ in range(50)]
    store = create_temp_store(
        spark, write_tables(tmp_path, bankraw=existing_rows), BANK
    )
    feed_dir = tmp_path / "feed"
    write_feed_file(
        feed_dir, "bank_batches", [(7, 1, datetime(2024, 10, 1), *existing_rows[0][1:])]
    )
    job = merge_bank_stream(
        store, read_table_stream(spark, str(feed_dir), "bank_batches")
    )
    before, after = store.snapshot(), job.catch_up()
    *existing_parts, new_part = after.parts(MERGED)
    assert (
        existing_parts == before.parts(MERGED)
        and spark.read.parquet(new_part["path"]).count() == 1
    )
    (compacted_part,) = compact_files(store, MERGED).parts(MERGED)
    assert to_multiset(store.read(MERGED)) == to_multiset(after.read(MERGED))
    assert spark.read.parquet(compacted_part["path"]).count() == 50


def test_watched_folders_match_batch_load_regardless_of_arrival_order(
    spark, store, tmp_path
):
    def build_client_file(coding: str) -> bytes:
        header = ["Date", "Description", "Amount", "Counterpart Coding"]
        return build_xlsx(
            Sheet1=[
                header,
                ["2024-01-05", "RENT", -900, coding],
                ["2024-01-05", "UNKNOWN", None, coding],
            ]
        )

    def build_dated_files(*days: str) -> dict[str, bytes]:
        return {f"books-2024-{day}.xlsx": build_client_file(day) for day in days}

    bank_file = build_xlsx(
        Sheet1=[["Date"], [OPEN], ["2024-01-05", None, "RENT", -900], [CLOSE]]
    )
    bank_inbox = Inbox(write_files(tmp_path / "bank", {"report 1.xlsx": bank_file}))
    client_inbox = Inbox(
        write_files(tmp_path / "client", build_dated_files("05-02", "01-31"))
    )
    job = load_arriving_files(
        store, union_sides(bank_inbox.watch(spark), client_inbox.watch(spark))
    )
    crash_at_next_commit(job, after_publishing=True)
    write_files(
        tmp_path / "client",
        build_dated_files("03-31", "4-30")
        | {"late.xlsx": corrupt_lzma_members(bank_file)},
    )
    snapshot = job.catch_up()

    batch_df = union_sides(
        *(result.rows() for result in run_loads(store, bank_inbox, client_inbox))
    ).drop("id")
    assert to_multiset(
        read_live_lines(snapshot).select(*batch_df.columns)
    ) == to_multiset(batch_df)
    assert ("client", "2024-01-05", "RENT", -900.0, "05-02", None) in to_multiset(
        batch_df
    ) and batch_df.count() == 6
    status_df = snapshot.read(load_log_table(LIVE_TABLES["client"])).select("status")
    assert to_multiset(status_df) == {("ok",): 4, ("unreadable",): 1}


def test_streamed_workbooks_match_batch_load_into_empty_tables(
    spark, sample_dir, tmp_path
):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        pq.read_table(table_path(sample_dir, "workbook_files")),
        table_path(data_dir, "workbook_files"),
    )
    streamed_df = streaming.stream_workbook_loads(spark, data_dir)
    for side, query in (
        ("bank", loading.bank_load_workbooks),
        ("client", loading.client_load_workbooks),
    ):
        batch_df = query(spark, data_dir).orderBy("id").drop("id")
        side_df = (
            streamed_df.filter(f"side = '{side}'")
            .orderBy("file_id", "row_pos")
            .select(*batch_df.columns)
        )
        assert side_df.collect() == batch_df.collect() != []

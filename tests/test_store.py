"""Test that commits are atomic and scratch data stays in the configured checkpoint directory."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.support import to_multiset, create_df
from tieout.plans import tables
from tieout.schemas import BANK, BANK_STAGING, CLIENT, CLIENT_STAGING
from tieout.storage import folders
from tieout.storage.folders import Folder
from tieout.storage.scratch import (
    materialize,
    materialize_step,
    get_scratch_folder,
    scratch_scope,
)
from tieout.storage.store import ConflictError, Store, UnsafeFileSystem

JANUARY = (1, "2024-01-05", "ACME", 1.0)
FEBRUARY = (2, "2024-02-05", "ACME", None)


def append(store, table, *rows, **options):
    return store.transact(
        lambda txn: txn.append(
            table, create_df(store.spark, rows, "bankraw"), **options
        )
    )[0]


def test_changes_are_visible_only_after_commit_and_old_versions_remain_readable(
    spark, store
):
    first_snapshot = append(store, BANK, JANUARY)
    txn = store.begin()
    txn.replace(BANK, create_df(spark, [FEBRUARY], "bankraw"))
    assert store.read(BANK).collect() == [JANUARY]
    txn.commit()
    assert store.read(BANK).collect() == [FEBRUARY]
    assert store.read(BANK, first_snapshot.version).collect() == [JANUARY]


def test_failed_second_write_commits_neither_table(spark, store):
    before = append(store, BANK, JANUARY)

    def replace_both_tables(txn):
        df = txn.replace(BANK, create_df(spark, [FEBRUARY], "bankraw"))
        txn.replace(BANK_STAGING, df.filter("assert_true(id < 0) IS NULL"))

    with pytest.raises(PySparkException):
        store.transact(replace_both_tables)
    assert store.snapshot() == before


def test_stale_transaction_conflicts_unless_its_tables_are_unchanged(spark, store):
    stale_writer = store.begin()
    stale_reader = store.begin()
    unrelated_txn = store.begin()
    stale_writer.replace(BANK, create_df(spark, [FEBRUARY], "bankraw"))
    stale_reader.replace(BANK_STAGING, stale_reader.read(BANK))
    unrelated_txn.clear(CLIENT)
    append(store, BANK, JANUARY)
    for txn in (stale_writer, stale_reader):
        with pytest.raises(ConflictError):
            txn.commit()
    assert unrelated_txn.commit().read(BANK).collect() == [JANUARY]


def test_create_once_succeeds_for_exactly_one_concurrent_writer(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        created = list(
            pool.map(
                lambda writer_id: folder.create_once("version", str(writer_id)),
                range(16),
            )
        )
    assert created.count(True) == 1
    assert folder.read_text("version") == str(created.index(True))


def test_file_system_without_atomic_create_requires_single_writer(
    spark, store, monkeypatch
):
    monkeypatch.setattr(folders, "_ATOMIC_SCHEMES", ("hdfs",))
    with pytest.raises(UnsafeFileSystem):
        append(store, BANK, JANUARY)
    append(Store(spark, store.folder.uri, single_writer=True), BANK, JANUARY)
    assert store.read(BANK).collect() == [JANUARY]


def test_schema_mismatch_is_rejected(spark, store):
    invalid_df = create_df(spark, [JANUARY], "bankraw").selectExpr(
        "id", "date", "string(amount) AS amount"
    )
    with pytest.raises(TypeError, match="description, amount"):
        store.begin().replace(BANK, invalid_df)


def test_create_tables_is_idempotent(store):
    append(store, BANK, JANUARY)
    first_snapshot = tables.create_tables(store)
    assert tables.create_tables(store) == first_snapshot
    assert first_snapshot.read(BANK).collect() == [JANUARY]


def test_rejected_copy_succeeds_after_staging_is_truncated(store):
    append(store, CLIENT, JANUARY, FEBRUARY)
    before = append(store, CLIENT_STAGING, JANUARY)
    copy_result = tables.copy_table(store, CLIENT, CLIENT_STAGING)
    assert (copy_result.colliding_ids, copy_result.columns, store.snapshot()) == (
        1,
        CLIENT.columns,
        before,
    )
    assert (
        tables.empty_table(store, CLIENT_STAGING).read(CLIENT_STAGING).columns
        == CLIENT.columns
    )
    assert not tables.copy_table(store, CLIENT, CLIENT_STAGING).refused
    assert to_multiset(store.read(CLIENT_STAGING)) == to_multiset(store.read(CLIENT))


def test_restore_rolls_back_loads_but_fails_after_stream_progress(store):
    restore_point = append(store, BANK, JANUARY)
    append(store, BANK, FEBRUARY)
    append(store, CLIENT, FEBRUARY)
    restored = tables.restore_version(store, restore_point.version)
    assert (
        restored.version,
        restored.read(BANK).collect(),
        restored.read(CLIENT).collect(),
    ) == (4, [JANUARY], [])
    store.transact(lambda txn: txn.record_progress("feed", 0))
    with pytest.raises(ValueError, match="stream has advanced"):
        tables.restore_version(store, restore_point.version)


def test_compaction_rewrites_only_fragmented_month_partitions(store):
    append(store, BANK, JANUARY, FEBRUARY, by_month=True)
    before = append(store, BANK, JANUARY, by_month=True)
    after = tables.compact_files(store, BANK)
    assert to_multiset(after.read(BANK)) == to_multiset(before.read(BANK))
    assert {
        part["month"]: part in before.parts(BANK) for part in after.parts(BANK)
    } == {
        "2024-01": False,
        "2024-02": True,
    }
    assert tables.compact_files(store, BANK) == after


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(mock_spark)


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    retained_paths = get_input_paths(materialize(spark.range(10)))
    with scratch_scope(spark):
        temp_paths = get_input_paths(materialize(spark.range(10)))

    def run_step():
        intermediate_df = materialize(spark.range(10))
        temp_paths.extend(get_input_paths(intermediate_df))
        return intermediate_df

    retained_paths += get_input_paths(materialize_step(spark, run_step))
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in retained_paths + temp_paths
    )
    assert {path.exists() for path in retained_paths} == {True}
    assert {path.exists() for path in temp_paths} == {False}


def test_append_either_routes_each_row_to_one_of_two_tables(store):
    def append_and_read(*rows):
        df = create_df(store.spark, rows, "bankraw")
        store.transact(
            lambda txn: txn.append_either(
                df, col("amount") > 0, BANK, otherwise=BANK_STAGING
            )
        )
        return to_multiset(store.read(BANK)), to_multiset(store.read(BANK_STAGING))

    assert append_and_read() == (to_multiset([]), to_multiset([]))
    assert append_and_read(FEBRUARY) == (to_multiset([]), to_multiset([FEBRUARY]))
    assert append_and_read(JANUARY, FEBRUARY) == (
        to_multiset([JANUARY]),
        to_multiset([FEBRUARY, FEBRUARY]),
    )

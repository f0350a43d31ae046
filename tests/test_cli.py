"""End-to-end CLI tests for the monthly reconciliation workflow."""

from __future__ import annotations

from unittest.mock import Mock

from tests.file_builders import build_csv
from tests.support import CLOSE, OPEN, write_files
from tieout.cli import EXIT_REFUSED, main
from tieout.plans.landing import CSV_RECORDS
from tieout.plans.reconcile import PAIRS
from tieout.schemas import BANK, CLIENT, CLIENT_STAGING, PROCESSED
from tieout.sources.tables import table_path
from tieout.streaming.file_loads import read_live_lines
from tieout.streaming.jobs import StreamJob


def test_reconciles_files_end_to_end(store, tmp_path, capsys):
    bank_csv = build_csv(
        [["Date"], [OPEN], ["5 Jan 2024", "", "RENT", "-1,900.00"], [CLOSE]]
    )
    client_csv = build_csv(
        [["Date", "Description", "Amount"], ["2024-01-05", "Rent", "-1900"]]
    )
    bank_dir = write_files(tmp_path / "bank", {"1.csv": bank_csv, "2.csv": b"Date"})
    client_dir = write_files(tmp_path / "client", {"3.csv": client_csv})
    store_args = ["--store", store.folder.uri]
    input_args = ["--bank", bank_dir, "--client", client_dir, "--format", "csv"]

    assert main(["init", *store_args]) == 0
    assert main(["load", *store_args, *input_args]) == EXIT_REFUSED
    assert "2.csv|no_markers" in capsys.readouterr().out
    assert main(["match", *store_args]) == 0
    assert store.read(PAIRS).collect() == [(1, 1, "2024-01-05", -190000)]
    assert main(["process", *store_args, "--entity", "UK01"]) == 0
    assert store.read(PROCESSED).first().entity == "UK01"
    assert [
        main(["stage", *store_args]),
        main(["stage", *store_args]),
        main(["empty", *store_args, "clientrawstg"]),
    ] == [0, EXIT_REFUSED, 0]
    assert store.read(CLIENT_STAGING).isEmpty()
    assert main(["watch", *store_args, *input_args]) == 0
    assert read_live_lines(store.snapshot()).count() == 2
    assert main(["land", *store_args, client_dir, "--format", "csv"]) == 0
    assert store.read(CSV_RECORDS).count() == 2
    assert main(["show", *store_args, "bankraw"]) == 0
    assert "RENT" in capsys.readouterr().out


def test_loads_client_files_without_bank_files(store, tmp_path):
    client_csv = build_csv(
        [["Date", "Description", "Amount"], ["2024-01-05", "Rent", "-1900"]]
    )
    client_dir = write_files(tmp_path / "client", {"1.csv": client_csv})
    assert (
        main(
            [
                "load",
                "--store",
                store.folder.uri,
                "--client",
                client_dir,
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert (store.read(BANK).count(), store.read(CLIENT).count()) == (0, 1)


def test_watch_logs_hidden_file_added_after_startup(
    store, tmp_path, monkeypatch, caplog
):
    client_dir = write_files(tmp_path / "client", {"1.csv": b"Date,Description,Amount"})
    mock_query = Mock(**{"awaitTermination.side_effect": [False, True]})

    def fake_start(*_) -> Mock:
        write_files(tmp_path / "client", {"_late.csv": b"Date,Description,Amount"})
        return mock_query

    monkeypatch.setattr(StreamJob, "start", fake_start)
    assert (
        main(
            [
                "watch",
                "--store",
                store.folder.uri,
                "--client",
                client_dir,
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert caplog.text.count("Passing over") == 1 and "_late.csv" in caplog.text


def test_backlog_load_is_idempotent_and_supports_compaction_and_restore(
    store, awkward_dir
):
    command = [
        "backlog",
        "--store",
        store.folder.uri,
        "bank",
        table_path(awkward_dir, "bank_batches"),
    ]
    assert [main([*command, "--commits", "2"]), main(command)] == [0, 0]
    assert store.latest_version() == 2 and not store.read(BANK).isEmpty()
    assert main(["compact", "--store", store.folder.uri, "bankraw_load_log"]) == 0
    assert len(store.snapshot().tables["bankraw_load_log"]["parts"]) == 1
    assert main(["restore", "--store", store.folder.uri, "0"]) == 0
    assert store.read(BANK).isEmpty()


def test_queries_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    main(["queries"])
    assert "duplicate_keys: The keys that would break" in capsys.readouterr().out
    main(
        [
            "query",
            "duplicate_keys",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "keys"),
        ]
    )
    assert "copies" in spark.read.parquet(str(tmp_path / "keys")).columns

"""The command line: ``python -m tieout COMMAND``, or this package's ``__main__.py`` under ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from tieout.operators.layouts import BANK_COLUMNS
from tieout.operators.rules import RULE_SETS
from tieout.operators.sides import SIDES
from tieout.plans import (
    backfill,
    landing,
    loads,
    month_end,
    reconcile,
    rolling_reconciliation,
    tables,
    withdrawals,
)
from tieout.queries.catalog import QUERIES
from tieout.schemas import CLIENT, CLIENT_STAGING, TABLE_BY_SIDE, Table
from tieout.session import get_session
from tieout.sources.csv_exports import csv_rows, read_exports
from tieout.sources.files import Inbox
from tieout.sources.tables import INPUT_SCHEMAS
from tieout.sources.workbooks import read_workbooks, workbook_rows
from tieout.storage.scratch import scratch_scope
from tieout.storage.store import Snapshot, Store
from tieout.streaming.bank_merge import MERGED
from tieout.streaming.client_coding import CURRENT_CODING
from tieout.streaming.file_loads import LIVE_TABLES, load_arriving_files

log = logging.getLogger(__name__)

# How often `watch` names the files that no stream delivers, for as long as they lie in an inbox.
REMINDER_INTERVAL_SECONDS = 3600
READERS = {"xlsx": read_workbooks, "csv": read_exports}
DECODERS = {"xlsx": workbook_rows, "csv": csv_rows}
LANDING_FUNCTIONS = {"xlsx": landing.land_workbooks, "csv": landing.land_csv_exports}
# A manifest cannot say how a table's deliveries are folded together.
STREAMING_TABLES = {
    table.name: table for table in (MERGED, CURRENT_CODING, *LIVE_TABLES.values())
}

# The exit status of a command that ran to its end but turned some input down.
EXIT_REFUSED = 3


def _store(options: argparse.Namespace) -> Store:
    return Store(get_session(), options.store, options.single_writer)


def _build_inboxes(options: argparse.Namespace) -> dict[str, Inbox]:
    given = vars(options)
    inboxes = {
        side: Inbox(given[side], given[f"{side}_sheet"])
        for side in SIDES
        if given[side]
    }
    if not inboxes:
        raise SystemExit("Name the files of at least one side, with --bank or --client")
    return inboxes


def _resolve_table(snapshot: Snapshot, name: str) -> Table:
    return STREAMING_TABLES.get(name) or snapshot.table(name)


def _read_input(name: str, location: str) -> DataFrame:
    return get_session().read.schema(INPUT_SCHEMAS[name]).parquet(location)


def init(options: argparse.Namespace) -> None:
    """Create the ledger tables that are absent, and list the columns and sizes of all tables."""
    tables.describe_tables(tables.create_tables(_store(options))).show(
        options.rows, truncate=False
    )


def load(options: argparse.Namespace) -> int:
    """Load the bank's files, then the client's, and report the counts and the rejected files."""
    read = READERS[options.format]
    rules = RULE_SETS[options.rules]
    results = loads.run_loads(
        _store(options),
        *map(_build_inboxes(options).get, SIDES),
        read,
        rules,
        options.bank_columns,
    )
    for result in results:
        loads.load_summary(result).show()
        if result.report.rejected:
            result.report.rejections().select("path", "status", "first_bad_pos").show(
                options.rows, truncate=False
            )
    return EXIT_REFUSED if any(result.report.rejected for result in results) else 0


def _warn_unread_files(store: Store, inboxes: Iterable[Inbox]) -> None:
    with scratch_scope(store.spark):
        for inbox in inboxes:
            for file in inbox.files(store.spark).unread().toLocalIterator():
                log.warning(
                    "Passing over %s: it is empty or has a hidden name", file.path
                )


def watch(options: argparse.Namespace) -> None:
    """Load files as they arrive, each once. Without an interval, stop after the files that are there now."""
    store = _store(options)
    inboxes = _build_inboxes(options)
    streams = (
        inbox.watch(store.spark).selectExpr(f"'{side}' AS side", "*")
        for side, inbox in inboxes.items()
    )
    files = reduce(DataFrame.unionByName, streams)
    job = load_arriving_files(
        store, files, DECODERS[options.format], RULE_SETS[options.rules]
    )
    _warn_unread_files(store, inboxes.values())
    running = job.start(options.interval)
    while not running.awaitTermination(REMINDER_INTERVAL_SECONDS):
        _warn_unread_files(store, inboxes.values())


def land(options: argparse.Namespace) -> None:
    """Store the raw cells of delivered files as a table, without cleaning or loading them."""
    LANDING_FUNCTIONS[options.format](
        _store(options), Inbox(options.files, options.sheet)
    )


def backlog(options: argparse.Namespace) -> None:
    """Load the cleaned batches that are not loaded yet. After a stop, just run it again."""
    batches = _read_input(f"{options.side}_batches", options.batches)
    backfill.load_backlog(
        _store(options), TABLE_BY_SIDE[options.side], batches, options.commits
    )


def match(options: argparse.Namespace) -> None:
    """Pair the stored bank and client lines, publish pairs and open lines, and show the monthly totals."""
    reconcile.monthly_summary(reconcile.reconcile(_store(options))).orderBy(
        "month"
    ).show(options.rows)


def statement(options: argparse.Namespace) -> None:
    """Publish and show the reconciliation statement of every month end."""
    month_end.publish_statement(_store(options)).read(month_end.STATEMENT).orderBy(
        "month"
    ).show(options.rows)


def roll(options: argparse.Namespace) -> None:
    """Carry the open lines into a further run with the batches that have arrived. Earlier pairs stay."""
    store, batches = _store(options), {
        side: _read_input(f"{side}_batches", vars(options)[side]) for side in SIDES
    }
    rolling_reconciliation.start_reconciliation(store)
    published = rolling_reconciliation.continue_reconciliation(
        store, options.number, batches
    )
    published.read(rolling_reconciliation.RUNS).orderBy("run").show(options.rows)


def accounts(options: argparse.Namespace) -> None:
    """Reconcile the lines of several bank accounts, and show the totals by account and status."""
    lines = (
        _read_input(f"account_{side}_lines", vars(options)[side]) for side in SIDES
    )
    totals = reconcile.reconcile_accounts(_store(options), *lines).read(
        reconcile.ACCOUNT_TOTALS
    )
    totals.orderBy("account_id", "side", "status").show(options.rows)


def trace(options: argparse.Namespace) -> None:
    """Load cleaned client batches in such a way that they can be withdrawn later."""
    withdrawals.load_with_lineage(
        _store(options), _read_input("client_batches", options.batches)
    )


def withdraw(options: argparse.Namespace) -> None:
    """Take back the traced batches of some days, and restore the copies that they had replaced."""
    withdrawals.withdraw_batches(_store(options), options.first_day, options.last_day)


def process(options: argparse.Namespace) -> None:
    """Build the processed client table from the current client lines."""
    tables.build_processed(_store(options), options.entity)


def stage(options: argparse.Namespace) -> int:
    """Copy the client table into staging with its ids, unless any of them is there already."""
    return (
        EXIT_REFUSED
        if tables.copy_table(_store(options), CLIENT, CLIENT_STAGING).refused
        else 0
    )


def show(options: argparse.Namespace) -> None:
    """Show some rows of a table, as it stands or at an earlier version."""
    snapshot = _store(options).snapshot(options.version)
    snapshot.read(_resolve_table(snapshot, options.table)).show(
        options.rows, truncate=60
    )


def empty(options: argparse.Namespace) -> None:
    """Publish a table without rows. Its schema and its earlier versions stay."""
    store = _store(options)
    tables.empty_table(store, store.snapshot().table(options.table))


def restore(options: argparse.Namespace) -> None:
    """Undo bad loads by publishing all tables again as an earlier version had them."""
    tables.restore_version(_store(options), options.version)


def compact(options: argparse.Namespace) -> None:
    """Rewrite a table that many small appends have scattered."""
    store = _store(options)
    tables.compact_files(store, _resolve_table(store.snapshot(), options.table))


def queries(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in QUERIES.items():
        print(f"{name}: {inspect.getdoc(function)}")


def query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables, and show its result or write it to a new folder."""
    result = QUERIES[options.name](get_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tieout",
        description="Load and reconcile bank statements and client books.",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to print of any result"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, needs_store: bool = True) -> argparse.ArgumentParser:
        arguments = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        arguments.set_defaults(run=run)
        if needs_store:
            arguments.add_argument(
                "--store", required=True, help="the folder of the versioned tables"
            )
            arguments.add_argument(
                "--single-writer",
                action="store_true",
                help="no other process writes meanwhile",
            )
        return arguments

    def file_command(run: Callable) -> argparse.ArgumentParser:
        arguments = command(run)
        for side in TABLE_BY_SIDE:
            arguments.add_argument(
                f"--{side}", help=f"a folder or glob of {side} files"
            )
            arguments.add_argument(
                f"--{side}-sheet", help="the sheet to read; by default the first"
            )
        arguments.add_argument("--format", choices=DECODERS, default="xlsx")
        arguments.add_argument("--rules", choices=RULE_SETS, default="current")
        return arguments

    def two_sided_command(run: Callable, content: str) -> argparse.ArgumentParser:
        arguments = command(run)
        for side in SIDES:
            arguments.add_argument(
                f"--{side}",
                required=True,
                help=f"a Parquet table of the {side}'s {content}",
            )
        return arguments

    def table_command(run: Callable) -> argparse.ArgumentParser:
        arguments = command(run)
        arguments.add_argument("table")
        return arguments

    command(init)
    file_command(load).add_argument(
        "--bank-columns", nargs="+", default=BANK_COLUMNS, help="names, left to right"
    )
    file_command(watch).add_argument(
        "--interval", help="how often to look, such as '15 minutes'"
    )
    land_arguments = command(land)
    land_arguments.add_argument("files", help="a folder or glob")
    land_arguments.add_argument(
        "--sheet", help="the sheet to read; by default the first"
    )
    land_arguments.add_argument("--format", choices=LANDING_FUNCTIONS, default="xlsx")
    backlog_arguments = command(backlog)
    backlog_arguments.add_argument("side", choices=TABLE_BY_SIDE)
    backlog_arguments.add_argument("batches", help="a Parquet table of cleaned batches")
    backlog_arguments.add_argument(
        "--commits", type=int, default=1, help="in how many steps to publish"
    )
    command(match)
    command(statement)
    two_sided_command(roll, "cleaned batches").add_argument(
        "number", type=int, help="the run, from 2"
    )
    two_sided_command(accounts, "lines with an account_id")
    command(trace).add_argument("batches", help="a Parquet table of cleaned batches")
    withdraw_arguments = command(withdraw)
    withdraw_arguments.add_argument("first_day", type=date.fromisoformat)
    withdraw_arguments.add_argument("last_day", type=date.fromisoformat)
    command(process).add_argument(
        "--entity", help="the code of the books' owner, five characters at most"
    )
    command(stage)
    table_command(show).add_argument("--version", type=int)
    table_command(empty)
    command(restore).add_argument("version", type=int)
    table_command(compact)
    command(queries, needs_store=False)
    query_arguments = command(query, needs_store=False)
    query_arguments.add_argument("name", choices=QUERIES, metavar="NAME")
    query_arguments.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    query_arguments.add_argument("--output", help="a folder that does not exist yet")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tieout").setLevel(logging.INFO)
    return options.run(options) or 0

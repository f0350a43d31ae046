"""The standard load: append, deduplicate by keeping the latest copy of each line, renumber and commit."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tieout.operators.dedupe import keep_latest
from tieout.operators.intake import Intake
from tieout.operators.layouts import BANK_COLUMNS
from tieout.operators.numbering import get_max_id, number_rows
from tieout.operators.overlap import overlapping, run_concurrently
from tieout.operators.rules import CURRENT, ParsingRules
from tieout.operators.sheets import (
    CleanedSheets,
    clean_bank_sheets,
    clean_client_sheets,
)
from tieout.operators.skew import BROADCAST_ROWS
from tieout.operators.small_merge import merge_few_lines
from tieout.plans.load_log import LoadBounds, LoadReport, register_intake
from tieout.plans.tables import create_tables
from tieout.schemas import BANK, CLIENT, Table
from tieout.sources.files import Decoder, Inbox, Reader
from tieout.sources.workbooks import read_workbooks, workbook_rows
from tieout.storage.scratch import materialize, scratch_scope
from tieout.storage.store import Snapshot, Store, TableSize, Transaction

_MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class LoadResult:
    """The result of a committed load: the snapshot it produced and its report."""

    table: Table
    snapshot: Snapshot
    report: LoadReport

    def rows(self) -> DataFrame:
        """Read the table as of this load's snapshot, ignoring later loads."""
        return self.snapshot.read(self.table)


def _build_arrival_order(
    last_id: int, intake: Intake, extent: LoadBounds
) -> tuple[Column, list[str]]:
    """Return a provisional id for incoming lines, above all stored ids, and the columns that order rows by arrival.

    If the source id and row position can be encoded in that id, it is the only ordering column, which lets Spark
    use hash aggregation for bank lines instead of sorting them.
    """
    first_source, last_source, first_pos, last_pos = extent
    stride = last_pos - first_pos + 1
    if (
        intake.ranked_by
        or abs(last_id) + (last_source - first_source + 1) * stride >= _MAX_ID
    ):
        return lit(_MAX_ID), ["id", *intake.order]
    source_offset = col(intake.source) - first_source
    row_offset = col("row_pos").cast("long") - first_pos
    return last_id + 1 + source_offset * stride + row_offset, ["id"]


def merge_and_renumber(
    existing_df: DataFrame,
    intake: Intake,
    lines: DataFrame,
    extent: LoadBounds,
    last_id: int,
    nulls_equal: bool = False,
    origin: Sequence[str] = (),
) -> DataFrame:
    """Merge accepted ``lines`` into the existing rows, deduplicate and renumber, retaining the ``origin`` columns.

    This takes one shuffle by key and one sort, regardless of the number of source sheets or batches.
    """
    provisional_id, order_cols = _build_arrival_order(last_id, intake, extent)
    rows = existing_df.unionByName(
        lines.withColumn("id", provisional_id), allowMissingColumns=True
    )
    required_cols = dict.fromkeys([*existing_df.columns, *order_cols, *origin])
    return number_rows(
        keep_latest(rows.select(*required_cols), order_cols, nulls_equal),
        order_cols,
        start=last_id + 1,
    )


def replace_with_stats(
    transaction: Transaction, table: Table, merged_df: DataFrame
) -> None:
    """Overwrite the table and record its row count and maximum id so that the next load can skip scanning for them."""
    observation = Observation()
    metrics = (expr("count(*) AS rows"), expr("coalesce(max(id), 0) AS last_id"))
    transaction.replace(
        table, merged_df.select(*table.columns).observe(observation, *metrics)
    )
    transaction.mark_settled(table, TableSize(**observation.get))


def write_load(
    transaction: Transaction, table: Table, intake: Intake, nulls_equal: bool = False
) -> LoadReport:
    """Write the load log entries and the merged table without committing. Create the table if it does not exist."""
    report, lines = register_intake(transaction, table, intake)
    existing_df = transaction.read(table)
    table_stats = transaction.current.settled_size(table)
    if (
        table_stats
        and not nulls_equal
        and report.inserted <= BROADCAST_ROWS < table_stats.rows
    ):
        merged_df = merge_few_lines(existing_df, table_stats.rows, lines, intake.order)
    else:
        last_id = table_stats.last_id if table_stats else get_max_id(existing_df)
        merged_df = merge_and_renumber(
            existing_df, intake, lines, report.extent, last_id, nulls_equal
        )
    replace_with_stats(transaction, table, merged_df)
    return report


def load(
    store: Store,
    table: Table,
    intake: Intake,
    nulls_equal: bool = False,
    base: Snapshot | None = None,
) -> LoadResult:
    """Load validated lines. Lines with a null amount are not deduplicated unless ``nulls_equal`` is set."""
    snapshot, report = store.transact(
        lambda transaction: write_load(transaction, table, intake, nulls_equal), base
    )
    return LoadResult(table, snapshot, report)


def load_concurrently(
    store: Store, table: Table, intakes: Sequence[Intake]
) -> list[LoadResult]:
    """Run independent loads concurrently from one snapshot, retrying against the newer version on a commit conflict."""
    return run_concurrently(
        store.spark, partial(load, store, table, base=store.snapshot()), intakes
    )


def load_and_commit_in_order(
    store: Store, intakes: Mapping[Table, Callable[[], Intake]]
) -> list[LoadResult]:
    """Load several tables concurrently, but commit them separately and in the given order.

    If a load fails, earlier loads stay committed and later loads are not committed.
    """

    def load_table(previous_load: Future | None, table: Table) -> LoadResult:
        def write_and_wait(transaction: Transaction) -> LoadReport:
            report = write_load(transaction, table, intakes[table]())
            if previous_load is not None:
                previous_load.result()
            return report

        return LoadResult(table, *store.transact(write_and_wait))

    futures = []
    with overlapping(store.spark) as submit:
        for table in intakes:
            futures.append(submit(load_table, futures[-1] if futures else None, table))
    return [future.result() for future in futures]


def load_bank_sheets(
    store: Store,
    rows: DataFrame,
    rules: ParsingRules = CURRENT,
    columns: Sequence[str] | DataFrame = BANK_COLUMNS,
) -> LoadResult:
    """Load landed bank reports. ``columns`` maps cell positions to column names, for all sheets or per sheet."""
    with scratch_scope(store.spark):
        return load(store, BANK, clean_bank_sheets(rows, rules, columns).intake())


def load_client_sheets(
    store: Store, rows: DataFrame, rules: ParsingRules = CURRENT
) -> LoadResult:
    """Load landed client sheets."""
    with scratch_scope(store.spark):
        return load(store, CLIENT, clean_client_sheets(rows, rules).intake())


def file_intake(
    decoded_df: DataFrame, clean: Callable[[DataFrame], CleanedSheets]
) -> Intake:
    """Clean decoded file rows and return an `Intake`. Unreadable files are reported like any rejected sheet."""
    rows = materialize(decoded_df)
    sheets = clean(rows.drop("path"))
    paths = rows.filter("row_pos = 0").select("sheet_id", "path")
    return Intake(
        "file", "sheet_id", sheets.lines(), sheets.verdicts().join(paths, "sheet_id")
    )


def load_bank_files(
    store: Store,
    files: DataFrame,
    decode: Decoder = workbook_rows,
    rules: ParsingRules = CURRENT,
    columns: Sequence[str] = BANK_COLUMNS,
) -> LoadResult:
    """Load bank reports from raw files, as provided by an `Inbox` or an archive table."""
    with scratch_scope(store.spark):
        return load(
            store,
            BANK,
            file_intake(
                decode(files), partial(clean_bank_sheets, rules=rules, columns=columns)
            ),
        )


def load_client_files(
    store: Store,
    files: DataFrame,
    decode: Decoder = workbook_rows,
    rules: ParsingRules = CURRENT,
) -> LoadResult:
    """Load client sheets from raw files."""
    with scratch_scope(store.spark):
        return load(
            store,
            CLIENT,
            file_intake(decode(files), partial(clean_client_sheets, rules=rules)),
        )


def run_loads(
    store: Store,
    bank: Inbox | None,
    client: Inbox | None,
    read: Reader = read_workbooks,
    rules: ParsingRules = CURRENT,
    bank_columns: Sequence[str] = BANK_COLUMNS,
) -> list[LoadResult]:
    """Main entry point: create missing tables, then load the bank and client files. Either inbox may be None.

    The bank load is committed first, in its own transaction, so a client load failure does not roll it back.
    """
    create_tables(store)
    clean_bank = partial(clean_bank_sheets, rules=rules, columns=bank_columns)
    clean_client = partial(clean_client_sheets, rules=rules)
    intakes = {}
    if bank is not None:
        intakes[BANK] = lambda: file_intake(read(store.spark, bank), clean_bank)
    if client is not None:
        intakes[CLIENT] = lambda: file_intake(read(store.spark, client), clean_client)
    return load_and_commit_in_order(store, intakes)


def load_summary(result: LoadResult) -> DataFrame:
    """Return a single row with the load's counts and the row count and id range of the committed table."""
    counts = {
        "files": result.report.sources,
        "rejected": result.report.rejected,
        "inserted": result.report.inserted,
    }
    return result.rows().agg(
        lit(result.table.name).alias("table_name"),
        *(lit(count).cast("long").alias(name) for name, count in counts.items()),
        F.count("*").alias("stored_rows"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )

"""Streaming ingestion of bank and client files."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tieout.operators.dedupe import keep_latest
from tieout.operators.intake import OK, Intake
from tieout.operators.overlap import run_concurrently
from tieout.operators.rules import CURRENT, ParsingRules
from tieout.operators.sheets import CLEANER_BY_SIDE
from tieout.operators.sides import SIDES, union_sides, is_side
from tieout.operators.skew import repartition_across_tasks
from tieout.plans.load_log import register_intake, load_log_table
from tieout.plans.loads import file_intake
from tieout.schemas import FILE_ORIGIN_FIELDS, STRING, TABLE_BY_SIDE, Table, optional
from tieout.sources.files import Decoder
from tieout.sources.workbooks import workbook_rows
from tieout.storage.store import Snapshot, Store, Transaction
from tieout.streaming.jobs import StreamJob

# Lines store their source file and position instead of an id, so late-arriving files can be ranked against them.
LIVE_TABLES = {
    side: Table(
        f"{table.name}_live",
        (*FILE_ORIGIN_FIELDS, *table.fields[1:], optional("load_order", STRING)),
        fold=partial(keep_latest, order=["load_order", "file_id", "row_pos"]),
    )
    for side, table in TABLE_BY_SIDE.items()
}


def _reject_duplicate_file_ids(
    intake: Intake, files: DataFrame, load_log: DataFrame
) -> Intake:
    """Reject files whose id is duplicated or already loaded, since their lines would be indistinguishable."""
    loaded_ids = load_log.filter(col("status") == OK).select("source_id")
    id_counts = (
        files.selectExpr("file_id AS sheet_id")
        .union(loaded_ids)
        .groupBy("sheet_id")
        .count()
    )
    overrides = {
        "status": "if(count > 1, 'repeated_id', status)",
        "inserted": "if(count > 1, 0, inserted)",
    }
    statuses = intake.verdicts.join(id_counts, "sheet_id").withColumns(
        {name: expr(sql) for name, sql in overrides.items()}
    )
    return replace(intake, verdicts=statuses.drop("count"))


def _load_micro_batch(
    transaction: Transaction, delivery: DataFrame, decode: Decoder, rules: ParsingRules
) -> None:
    def load_side(side: str) -> None:
        table = LIVE_TABLES[side]
        files = delivery.filter(is_side(side))
        intake = file_intake(
            decode(repartition_across_tasks(files, "file_id")),
            partial(CLEANER_BY_SIDE[side], rules=rules),
        )
        intake = _reject_duplicate_file_ids(
            intake, files, transaction.read(load_log_table(table))
        )
        if "load_order" in files.columns:
            load_orders = files.selectExpr(
                "file_id AS sheet_id", "load_order"
            ).distinct()
            intake = replace(
                intake,
                verdicts=intake.verdicts.join(load_orders, "sheet_id"),
                ranked_by=("load_order",),
            )
        lines = register_intake(transaction, table, intake)[1].withColumnRenamed(
            "sheet_id", "file_id"
        )
        transaction.append(table, table.fold(table.conform(lines)), by_month=True)

    run_concurrently(transaction.spark, load_side, SIDES)


def load_arriving_files(
    store: Store,
    files: DataFrame,
    decode: Decoder = workbook_rows,
    rules: ParsingRules = CURRENT,
) -> StreamJob:
    """Build a job that merges a stream of files, each tagged with its ``side``, into `LIVE_TABLES`.

    Each file is accepted or rejected as a whole, and its status is written to the table's load log. Deduplication
    keeps the line from the last file by ``load_order`` if present, else by ``file_id``, regardless of arrival order.
    """
    return StreamJob(
        store,
        "file_loads",
        files,
        partial(_load_micro_batch, decode=decode, rules=rules),
    )


def read_live_lines(snapshot: Snapshot) -> DataFrame:
    """Return the union of both `LIVE_TABLES`, with a ``side`` column identifying the source."""
    return union_sides(*(snapshot.read(table) for table in LIVE_TABLES.values())).drop(
        "load_order"
    )

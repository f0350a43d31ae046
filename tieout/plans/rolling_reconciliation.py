"""Reconcile incrementally as batches arrive. Open lines are carried forward, and existing matches are final.

Stored ids change with every load, so each line is assigned a stable ``line_no``. Each run rewrites only the open
lines and appends newly matched lines to `PAIRED`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from tieout.functions.amounts import cents
from tieout.functions.dates import timestamp_ntz_literal
from tieout.functions.text import extract_first_reference
from tieout.matching.exact import PASSES
from tieout.operators.batches import BATCH_ORDER, batch_intake
from tieout.operators.dedupe import keep_first, lines_with_valid_key, prefilter_by_keys
from tieout.operators.numbering import number_rows
from tieout.operators.overlap import run_concurrently
from tieout.operators.pairing import pair_in_passes
from tieout.operators.sides import (
    SIDES,
    union_sides,
    current_lines,
    is_side,
    valid_lines,
)
from tieout.plans.load_log import register_intake, get_pending_batches
from tieout.schemas import (
    INT,
    LINE_FIELDS,
    LINE_KEY,
    LONG,
    STRING,
    TABLE_BY_SIDE,
    Table,
    optional,
    required,
)
from tieout.storage.scratch import materialize
from tieout.storage.store import Snapshot, Store, Transaction

_ROLLING_LINE_FIELDS = (
    required("side", STRING),
    required("line_no", LONG),
    *LINE_FIELDS,
    required("cents", LONG),
    required("added_run", INT),
    optional("paired_run", INT),
    optional("partner_no", LONG),
)
OPEN = Table("rolling_open", _ROLLING_LINE_FIELDS)
PAIRED = Table("rolling_paired", _ROLLING_LINE_FIELDS)
RUNS = Table("rolling_runs", (required("run", INT), required("open_lines", LONG)))
# These tables stay empty. Their load logs track the batches submitted for each side, including rejected ones.
FEED_BY_SIDE = {side: Table(f"rolling_{side}", LINE_FIELDS) for side in SIDES}
# All dates here are valid and in canonical format, so match on the date string instead of parsing it again.
_PASSES = tuple(
    tuple("date" if key == "day" else key for key in keys) for keys in PASSES
)


def reconciled_lines(state: Snapshot | Transaction) -> DataFrame:
    """Return all lines, both open and matched."""
    return state.read(OPEN).unionByName(state.read(PAIRED))


def _numbered(lines: DataFrame, order: tuple[str, ...], start: int) -> DataFrame:
    return number_rows(lines.select(*order, *LINE_KEY), order, start, "line_no").drop(
        *order
    )


def _new_lines(
    transaction: Transaction, side: str, batches: DataFrame, before: datetime | None
) -> DataFrame:
    """Log the side's pending batches, then number and return the lines whose keys are not already stored."""
    intake = batch_intake(batches)
    feed_table = FEED_BY_SIDE[side]
    pending_batches = get_pending_batches(transaction, feed_table, intake.verdicts)
    if before is not None:
        pending_batches = pending_batches.filter(
            col("batch_time") < timestamp_ntz_literal(before)
        )
    _, accepted_df = register_intake(
        transaction, feed_table, replace(intake, verdicts=pending_batches)
    )
    incoming_df = valid_lines(
        materialize(keep_first(lines_with_valid_key(accepted_df), BATCH_ORDER))
    )
    existing_df = reconciled_lines(transaction).filter(is_side(side))
    # Prefilter by date first: even an input with too many keys to broadcast has few distinct dates.
    same_date_df = prefilter_by_keys(
        existing_df, incoming_df.select("date").distinct(), ["date"]
    )
    new_df = incoming_df.join(
        prefilter_by_keys(same_date_df, incoming_df, LINE_KEY),
        list(LINE_KEY),
        "left_anti",
    )
    return _numbered(new_df, BATCH_ORDER, existing_df.count() + 1)


def _pair_and_record_run(
    transaction: Transaction, run: int, bank_df: DataFrame, client_df: DataFrame
) -> None:
    new_df = union_sides(bank_df, client_df).withColumn("added_run", lit(run))
    lines = (
        transaction.read(OPEN)
        .select(*new_df.columns)
        .unionByName(new_df)
        .withColumnRenamed("line_no", "id")
    )
    lines = lines.withColumns(
        {
            "cents": cents(col("amount")),
            "reference": extract_first_reference(col("description")),
        }
    )
    match_results = pair_in_passes(
        lines, _PASSES, [*LINE_KEY, "cents", "added_run"], of_partner=()
    ).selectExpr(
        "*",
        "id AS line_no",
        f"if(partner IS NULL, NULL, {run}) AS paired_run",
        "partner.id AS partner_no",
    )
    transaction.clear(OPEN)
    transaction.append_either(
        match_results.select(*PAIRED.columns),
        isnotnull("partner_no"),
        PAIRED,
        otherwise=OPEN,
    )
    transaction.append(
        RUNS,
        transaction.read(OPEN).agg(
            lit(run).alias("run"), count("*").alias("open_lines")
        ),
    )


def _get_last_run(transaction: Transaction) -> int:
    return transaction.read(RUNS).agg(F.max("run")).first()[0] or 0


def start_reconciliation(store: Store) -> Snapshot:
    """Execute run 1: number both tables' current lines in id order and match them. No-op if a run already exists."""

    def write_initial_run(transaction: Transaction) -> None:
        def read_numbered_lines(side: str) -> DataFrame:
            return _numbered(
                lines_with_valid_key(
                    current_lines(transaction.read(TABLE_BY_SIDE[side]))
                ),
                ("id",),
                1,
            )

        if not _get_last_run(transaction):
            _pair_and_record_run(
                transaction,
                1,
                *run_concurrently(store.spark, read_numbered_lines, SIDES),
            )

    return store.transact(write_initial_run)[0]


def continue_reconciliation(
    store: Store,
    run: int,
    batches: Mapping[str, DataFrame],
    before: datetime | None = None,
) -> Snapshot:
    """Execute an incremental run: ingest each side's pending batches and match all open lines in three passes.

    If ``before`` is set, only batches completed before that time are ingested. Redelivered lines are ignored, and
    repeating a committed run is a no-op.
    """

    def write_incremental_run(transaction: Transaction) -> None:
        last_run = _get_last_run(transaction)
        if not last_run or run > last_run + 1:
            raise ValueError(f"Run {last_run + 1} has to come first")
        if run > last_run:
            new_dfs = run_concurrently(
                store.spark,
                lambda side: _new_lines(transaction, side, batches[side], before),
                SIDES,
            )
            _pair_and_record_run(transaction, run, *new_dfs)

    return store.transact(write_incremental_run)[0]

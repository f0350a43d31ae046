"""Client loads that can be rolled back per batch without losing later loads.

Rows carry lineage columns instead of an id, and a journal retains the records they superseded.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tieout.operators.batches import batch_intake
from tieout.operators.dedupe import keep_latest
from tieout.operators.intake import OK
from tieout.operators.skew import salted_join
from tieout.plans.load_log import register_intake, load_log_table, get_pending_batches
from tieout.schemas import (
    BOOLEAN,
    CLIENT,
    INT,
    LINE_KEY,
    LONG,
    MOMENT,
    STRING,
    optional,
    required,
)
from tieout.storage.scratch import materialize
from tieout.storage.store import Snapshot, Store, Transaction, collect_month_partitions

_ROW_FIELDS = (
    optional("stored_id", LONG),
    optional("batch_id", LONG),
    optional("row_pos", INT),
    *CLIENT.fields[1:],
)

# ``restored`` flags the rows reinstated by the most recent withdrawal.
TRACED = CLIENT.companion("traced", *_ROW_FIELDS, required("restored", BOOLEAN))
JOURNAL = TRACED.companion("journal", *_ROW_FIELDS)
RECEIPTS = TRACED.companion(
    "receipts",
    required("source_id", LONG),
    required("status", STRING),
    required("batch_time", MOMENT),
)
WITHDRAWN = TRACED.companion(
    "withdrawn", required("batch_id", LONG), required("batch_time", MOMENT)
)
WITHDRAWN_ROWS = TRACED.companion("taken_out", *_ROW_FIELDS)

# Pre-existing rows have a null batch_id, which sorts first, so batch rows always take precedence.
_ARRIVAL_ORDER = ("batch_id", "row_pos", "stored_id")


def _join_batches(
    df: DataFrame, batches_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return salted_join(
        df.filter("batch_id IS NOT NULL"),
        batches_df,
        ["batch_id"],
        how,
        spread_by=["row_pos"],
    )


def _exclude_batches(df: DataFrame, batches_df: DataFrame) -> DataFrame:
    return df.filter("batch_id IS NULL").unionByName(
        _join_batches(df, batches_df, "left_anti")
    )


def load_with_lineage(store: Store, batches_df: DataFrame) -> Snapshot:
    """Merge unprocessed batches into `TRACED`, which is seeded from the client table on the first load."""

    def load(transaction: Transaction) -> None:
        if TRACED in transaction.base:
            existing_df = transaction.read(TRACED)
        else:
            seed_df = keep_latest(transaction.read(CLIENT)).withColumnRenamed(
                "id", "stored_id"
            )
            existing_df = transaction.append(
                JOURNAL, seed_df.withColumn("restored", lit(False)), by_month=True
            )
        intake = batch_intake(batches_df)
        pending_intake = replace(
            intake, verdicts=get_pending_batches(transaction, TRACED, intake.verdicts)
        )
        lines_df = transaction.append(
            JOURNAL,
            register_intake(transaction, TRACED, pending_intake)[1],
            by_month=True,
        )
        transaction.share(load_log_table(TRACED), RECEIPTS)
        merged_df = keep_latest(
            existing_df.unionByName(lines_df.withColumn("restored", lit(False))),
            _ARRIVAL_ORDER,
        )
        transaction.replace(TRACED, merged_df, by_month=True)

    return store.transact(load)[0]


def withdraw_batches(store: Store, start_date: date, end_date: date) -> Snapshot:
    """Roll back the batches completed in the inclusive date range, as if they were never loaded into `TRACED`.

    The batches are recorded in `WITHDRAWN` and their rows in `WITHDRAWN_ROWS`. Only affected month partitions
    are rewritten. Nothing is committed if there are no batches left to withdraw.
    """

    def withdraw(transaction: Transaction) -> None:
        in_date_range = (
            col("batch_time")
            .cast("date")
            .between(start_date.isoformat(), end_date.isoformat())
        )
        loaded_df = transaction.read(RECEIPTS).filter(
            (col("status") == OK) & in_date_range
        )
        candidates_df = loaded_df.selectExpr("source_id AS batch_id", "batch_time")
        batches_df = materialize(
            candidates_df.join(transaction.read(WITHDRAWN), "batch_id", "left_anti")
        )
        if batches_df.isEmpty():
            return
        transaction.append(WITHDRAWN, batches_df)
        traced_df = transaction.read(TRACED)
        withdrawn_rows_df = transaction.append(
            WITHDRAWN_ROWS, _join_batches(traced_df, batches_df)
        )
        months = collect_month_partitions(
            withdrawn_rows_df.unionByName(traced_df.filter("restored"))
        )

        remaining_df = _exclude_batches(
            transaction.read(JOURNAL, months), transaction.read(WITHDRAWN)
        )
        restored_df = keep_latest(remaining_df, _ARRIVAL_ORDER).join(
            withdrawn_rows_df, list(LINE_KEY), "left_semi"
        )
        retained_df = _exclude_batches(
            transaction.read(TRACED, months), batches_df
        ).withColumn("restored", lit(False))
        transaction.replace_months(
            TRACED,
            retained_df.unionByName(restored_df.withColumn("restored", lit(True))),
            months,
        )

    return store.transact(withdraw)[0]

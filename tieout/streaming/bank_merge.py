"""Upsert a stream of bank batches into a table that holds the latest record for each line.

The table is merge-on-read: micro-batches are appended, then deduplicated on read or permanently by compaction.

A batch can span micro-batches, so an invalid date can reject it after its other rows have been merged and have
superseded older records. Every merged row is therefore also written to a journal, which is used to rebuild the
month partitions affected by a rejected batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tieout.functions.dates import is_storable_date
from tieout.operators.dedupe import keep_latest
from tieout.operators.skew import salted_join
from tieout.schemas import BANK, INT, LINE_FIELDS, LONG, Table, optional, required
from tieout.storage.store import Store, Transaction, collect_month_partitions
from tieout.streaming.jobs import StreamJob

# Rows seeded from the bank table have a null batch_id. Nulls sort first, so streamed rows always take precedence.
# A redelivered row has the same sort key as the original, so the two are deduplicated.
_PRECEDENCE = ("batch_id", "row_pos", "stored_id")

MERGED = Table(
    f"{BANK.name}_merged",
    (
        optional("stored_id", LONG),
        optional("batch_id", LONG),
        optional("row_pos", INT),
        *LINE_FIELDS,
    ),
    fold=partial(keep_latest, order=_PRECEDENCE),
)
JOURNAL = MERGED.companion("journal", *MERGED.fields)
REJECTED_BATCHES = MERGED.companion(
    "refused", required("batch_id", LONG), required("bad_pos", INT)
)


def _record_rejected_batches(
    transaction: Transaction, delivery: DataFrame
) -> DataFrame:
    """Append batches whose first invalid date is in this micro-batch to `REJECTED_BATCHES`, and return them."""
    invalid = (
        delivery.filter(~is_storable_date("date"))
        .groupBy("batch_id")
        .agg(F.min("row_pos").alias("bad_pos"))
    )
    return transaction.append(
        REJECTED_BATCHES,
        invalid.join(transaction.read(REJECTED_BATCHES), "batch_id", "left_anti"),
    )


def _exclude_rejected_batches(transaction: Transaction, rows: DataFrame) -> DataFrame:
    return salted_join(
        rows,
        transaction.read(REJECTED_BATCHES),
        ["batch_id"],
        "left_anti",
        spread_by=["row_pos"],
    )


def _roll_back_batches(transaction: Transaction, batches: DataFrame) -> None:
    """Remove rows already merged from these batches, and restore the records they superseded."""
    min_batch_id, max_batch_id = batches.agg(
        F.min("batch_id"), F.max("batch_id")
    ).collect()[0]
    if min_batch_id is None:
        return
    candidates = transaction.read(JOURNAL).filter(
        col("batch_id").between(min_batch_id, max_batch_id)
    )
    months = collect_month_partitions(
        salted_join(
            candidates, batches, ["batch_id"], "left_semi", spread_by=["row_pos"]
        )
    )
    if months:
        journal = transaction.read(JOURNAL, months)
        accepted = _exclude_rejected_batches(
            transaction, journal.filter("batch_id IS NOT NULL")
        )
        rebuilt = MERGED.fold(journal.filter("batch_id IS NULL").unionByName(accepted))
        transaction.replace_months(MERGED, rebuilt, months)


def _merge_micro_batch(transaction: Transaction, delivery: DataFrame) -> None:
    _roll_back_batches(transaction, _record_rejected_batches(transaction, delivery))
    lines = transaction.append(
        JOURNAL, _exclude_rejected_batches(transaction, delivery), by_month=True
    )
    transaction.append(MERGED, MERGED.fold(lines), by_month=True)


def merge_bank_stream(store: Store, batches: DataFrame) -> StreamJob:
    """Build a job that upserts batches into `MERGED`. The first call seeds it from the store's bank table."""

    def initialize_table(transaction: Transaction) -> None:
        if MERGED not in transaction.base:
            seed_rows = keep_latest(transaction.read(BANK)).withColumnRenamed(
                "id", "stored_id"
            )
            transaction.replace(MERGED, seed_rows, by_month=True)
            transaction.share(MERGED, JOURNAL)

    store.transact(initialize_table)
    return StreamJob(
        store, MERGED.name, batches.drop("received_at"), _merge_micro_batch
    )

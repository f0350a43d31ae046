"""Backfill a large backlog of batches in multiple commits so that an interrupted job can resume."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

from tieout.functions.dates import timestamp_ntz_literal
from tieout.operators.batches import batch_intake
from tieout.plans.load_log import get_pending_batches
from tieout.plans.loads import LoadResult, load, write_load
from tieout.schemas import Table
from tieout.storage.scratch import materialize, scratch_scope
from tieout.storage.store import Snapshot, Store, Transaction


def _compute_commit_boundaries(backlog: DataFrame, commits: int) -> list[int]:
    """Split the backlog into chunks with roughly equal batch counts and return the last batch id of each."""
    fractions = [index / commits for index in range(1, commits + 1)]
    end_ids, max_id = backlog.agg(
        percentile_approx("batch_id", fractions), F.max("batch_id")
    ).collect()[0]
    return (
        []
        if max_id is None
        else sorted({end_id for end_id in end_ids[:-1] if end_id < max_id} | {max_id})
    )


def pending_commits(
    store: Store, table: Table, batches: DataFrame, commits: int
) -> Iterator[Transaction]:
    """Write pending batches in ``batch_id`` order, yielding up to ``commits`` transactions for the caller to commit.

    A batch is pending until it appears in the table's load log. The log is committed atomically with the table, so
    the two stay consistent if the job is interrupted; uncommitted files belong to no version. If no batches are
    pending but the table may still contain duplicates, a single empty load deduplicates it.
    """
    intake = batch_intake(batches)
    snapshot = store.snapshot()
    backlog = materialize(get_pending_batches(snapshot, table, intake.verdicts))
    for last_batch_id in _compute_commit_boundaries(backlog, commits) or (
        [] if snapshot.is_settled(table) else [0]
    ):
        transaction = store.begin()
        pending_batches = get_pending_batches(
            transaction, table, backlog.filter(col("batch_id") <= last_batch_id)
        )
        with scratch_scope(store.spark):
            write_load(transaction, table, replace(intake, verdicts=pending_batches))
        yield transaction


def load_backlog(
    store: Store, table: Table, batches: DataFrame, commits: int = 1
) -> Snapshot:
    """Load every batch that has not already been loaded or rejected. This operation is idempotent."""
    with scratch_scope(store.spark):
        for transaction in pending_commits(store, table, batches, commits):
            transaction.commit()
    return store.snapshot()


def load_by_receipt(
    store: Store, table: Table, batches: DataFrame, cutoffs: Sequence[datetime]
) -> list[LoadResult]:
    """Load batches in order of completion time, committing one version per cutoff and a final one for the rest.

    Each cutoff's version contains the batches completed before that time.
    """
    intake = batch_intake(batches, by_receipt=True)
    period = sum(
        (
            (col("batch_time") >= timestamp_ntz_literal(cutoff)).cast("int")
            for cutoff in cutoffs
        ),
        lit(0),
    )
    with scratch_scope(store.spark):
        validation_results = materialize(intake.verdicts)
        return [
            load(
                store,
                table,
                replace(intake, verdicts=validation_results.filter(period == index)),
            )
            for index in range(len(cutoffs) + 1)
        ]

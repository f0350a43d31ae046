"""Deduplicate a stream of bank lines, emitting each key only the first time it is seen.

The output table doubles as the deduplication state. Spark's streaming deduplication would store a second copy of
every key, and would shuffle all rows of a hot key to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tieout.functions.dates import is_storable_date
from tieout.operators.dedupe import (
    lines_with_valid_key,
    prefilter_by_keys,
    except_distinct,
)
from tieout.schemas import BANK, LINE_FIELDS, LINE_KEY
from tieout.storage.store import Store, Transaction, collect_month_partitions
from tieout.streaming.jobs import StreamJob

NEW_KEYS = BANK.companion("new_keys", *LINE_FIELDS)


def _append_new_keys(transaction: Transaction, keys: DataFrame) -> None:
    months = collect_month_partitions(keys)
    seen_keys = (
        lines_with_valid_key(transaction.read(BANK, months))
        .drop("id")
        .unionByName(transaction.read(NEW_KEYS, months))
    )
    transaction.append(
        NEW_KEYS,
        except_distinct(keys, prefilter_by_keys(seen_keys, keys, LINE_KEY)),
        by_month=True,
    )


def emit_new_keys(store: Store, batches: DataFrame) -> StreamJob:
    """Build a job that appends keys not already in the bank table or an earlier micro-batch to `NEW_KEYS`."""
    keys = lines_with_valid_key(batches.filter(is_storable_date("date"))).select(
        *LINE_KEY
    )
    return StreamJob(store, NEW_KEYS.name, keys, _append_new_keys)

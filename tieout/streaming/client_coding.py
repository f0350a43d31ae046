"""Track the latest coding and name of each client line across a stream of batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, struct

from tieout.functions.dates import is_storable_date
from tieout.operators.batches import BATCH_ORDER
from tieout.operators.dedupe import lines_with_valid_key
from tieout.schemas import (
    BATCH_ORIGIN_FIELDS,
    BOOLEAN,
    LABEL_COLUMNS,
    LABEL_FIELDS,
    LINE_FIELDS,
    LINE_KEY,
    LONG,
    MOMENT,
    Table,
    required,
)
from tieout.storage.store import Store, Transaction
from tieout.streaming.jobs import StreamJob


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per key. A single input row is also a valid partial aggregate."""
    # Wrap the coding in a struct so that min and max treat null as a distinct value.
    coding = struct("counterpart_coding")
    aggregated = summaries.groupBy(*LINE_KEY).agg(
        F.max(struct("received_at", *BATCH_ORDER, *LABEL_COLUMNS)).alias("latest"),
        F.sum("copies").alias("copies"),
        (bool_or("recoded") | (F.min(coding) != F.max(coding))).alias("recoded"),
    )
    return aggregated.select(*LINE_KEY, "latest.*", "copies", "recoded")


CURRENT_CODING = Table(
    "current_coding",
    (
        required("received_at", MOMENT),
        *BATCH_ORIGIN_FIELDS,
        *LINE_FIELDS,
        *LABEL_FIELDS,
        required("copies", LONG),
        required("recoded", BOOLEAN),
    ),
    fold=_merge_summaries,
)


def _update_codings(transaction: Transaction, delivery: DataFrame) -> None:
    row_summaries = delivery.selectExpr("*", "1L AS copies", "false AS recoded")
    transaction.append(CURRENT_CODING, _merge_summaries(row_summaries), by_month=True)


def follow_client_coding(store: Store, batches: DataFrame) -> StreamJob:
    """Build a job that maintains `CURRENT_CODING`: each line's latest labels and whether its coding ever changed.

    Rows missing a full date or an amount are skipped; the rest of their batch is still processed.
    """
    deduplicated = lines_with_valid_key(
        batches.filter(is_storable_date("date"))
    ).dropDuplicates(list(BATCH_ORDER))
    return StreamJob(store, CURRENT_CODING.name, deduplicated, _update_codings)

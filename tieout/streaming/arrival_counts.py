"""Volume and data quality metrics for the bank and client feeds, by receipt date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff, isnull

from tieout.functions.amounts import nan_to_null
from tieout.functions.dates import calendar_day, is_storable_date
from tieout.operators.batches import BATCH_ORDER
from tieout.operators.sides import union_sides
from tieout.schemas import DAY, LONG, STRING, Table, required
from tieout.storage.store import Store, Transaction, collect_month_partitions
from tieout.streaming.jobs import StreamJob

# A line is late if it is dated more than this many days before its receipt date.
LATE_DAYS = 30

_QUALITY_METRICS = ("bad_dates", "null_amounts", "late_rows")
_FEED_DAY_FIELDS = (
    required("side", STRING),
    required("day", DAY),
    required("row_count", LONG),
)
_QUALITY_METRIC_FIELDS = tuple(required(name, LONG) for name in _QUALITY_METRICS)

DAILY_ARRIVALS = Table(
    "daily_arrivals",
    (*_FEED_DAY_FIELDS, required("batches", LONG), *_QUALITY_METRIC_FIELDS),
    dated_by="day",
)
BATCH_ARRIVALS = Table(
    "batch_arrivals",
    (*_FEED_DAY_FIELDS, required("batch_id", LONG), *_QUALITY_METRIC_FIELDS),
    dated_by="day",
)


def _update_arrival_counts(transaction: Transaction, rows: DataFrame) -> None:
    """Update daily totals from per-batch counts, so a batch that spans micro-batches is counted once per day."""
    batch_counts = rows.groupBy("side", "day", "batch_id").agg(
        count("*").alias("row_count"),
        *(count_if(name).alias(name) for name in _QUALITY_METRICS),
    )
    months = collect_month_partitions(
        transaction.append(BATCH_ARRIVALS, batch_counts, by_month=True), "day"
    )
    grouped_by_day = transaction.read(BATCH_ARRIVALS, months).groupBy("side", "day")
    daily_totals = grouped_by_day.agg(
        count_distinct("batch_id").alias("batches"),
        *(F.sum(name).alias(name) for name in ("row_count", *_QUALITY_METRICS)),
    )
    transaction.replace_months(DAILY_ARRIVALS, daily_totals, months)


def count_arrivals(
    store: Store, bank: DataFrame, client: DataFrame, late_days: int = LATE_DAYS
) -> StreamJob:
    """Build a job that counts each feed's rows, batches, bad dates, null amounts and late rows in `DAILY_ARRIVALS`."""
    receipt_date = col("received_at").cast("date")
    rows = union_sides(bank, client).select(
        "side",
        *BATCH_ORDER,
        receipt_date.alias("day"),
        (~is_storable_date("date")).alias("bad_dates"),
        isnull(nan_to_null("amount")).alias("null_amounts"),
        (datediff(receipt_date, calendar_day("date")) > late_days).alias("late_rows"),
    )
    return StreamJob(
        store,
        DAILY_ARRIVALS.name,
        rows.dropDuplicates(["side", *BATCH_ORDER]),
        _update_arrival_counts,
    )

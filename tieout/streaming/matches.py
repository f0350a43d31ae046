"""Match bank and client lines incrementally, regardless of which side arrives first.

Joining the raw streams would produce a Cartesian product of the duplicates of a recurring fee. Rows are therefore
first deduplicated by side, line key and receipt day. The tolerances limit each row to a fixed range of days, which
bounds the join fan-out no matter how often a line is repeated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, unix_date

from tieout.functions.dates import calendar_day
from tieout.matching.lines import TOLERANCE_DAYS
from tieout.operators.dedupe import (
    lines_with_valid_key,
    prefilter_by_keys,
    except_distinct,
)
from tieout.operators.pairing import day_bucket, explode_nearby_day_buckets
from tieout.operators.sides import union_sides, is_side
from tieout.schemas import DOUBLE, INT, LINE_FIELDS, LINE_KEY, STRING, Table, required
from tieout.storage.store import Store, Transaction, collect_month_partitions
from tieout.streaming.jobs import StreamJob

# Maximum number of days between the receipt dates of the two sides of a payment.
RECEIPT_WINDOW_DAYS = 14

MATCHES = Table(
    "streamed_matches",
    (
        *(
            required(name, STRING)
            for name in ("bank_date", "client_date", "description")
        ),
        required("amount", DOUBLE),
    ),
    dated_by="bank_date",
)
SEEN_LINES = MATCHES.companion(
    "sightings",
    required("side", STRING),
    *LINE_FIELDS,
    required("day", INT),
    required("receipt_day", INT),
)


def _find_matches(
    lines: DataFrame, candidates: DataFrame, tolerance: int, receipt_days: int
) -> DataFrame:
    """Join ``lines`` to opposite-side ``candidates`` on amount and description, within both date tolerances."""
    bucketed_lines = lines.withColumns(
        {
            "period": day_bucket("day", tolerance),
            "receipt_period": day_bucket("receipt_day", receipt_days),
        }
    )
    opposite_side = "if(side = 'bank', 'client', 'bank') AS side"
    flipped = candidates.selectExpr(
        opposite_side,
        "description",
        "amount",
        "struct(date, day, receipt_day) AS other",
    )
    exploded_candidates = flipped.withColumn(
        "period", explode_nearby_day_buckets("other.day", tolerance)
    ).withColumn(
        "receipt_period", explode_nearby_day_buckets("other.receipt_day", receipt_days)
    )
    return (
        bucketed_lines.join(
            exploded_candidates,
            ["amount", "description", "side", "period", "receipt_period"],
        )
        .filter(
            f"abs(day - other.day) <= {tolerance} AND abs(receipt_day - other.receipt_day) <= {receipt_days}"
        )
        .selectExpr(
            "if(side = 'bank', date, other.date) AS bank_date",
            "if(side = 'bank', other.date, date) AS client_date",
            "description",
            "amount",
        )
    )


def _match_micro_batch(
    transaction: Transaction, delivery: DataFrame, tolerance: int, receipt_days: int
) -> None:
    window_days = (
        delivery.select("day")
        .distinct()
        .selectExpr(f"explode(sequence(day - {tolerance}, day + {tolerance}))")
    )
    months = collect_month_partitions(window_days, date_from_unix_date("col"))
    seen_lines, existing_matches = (
        prefilter_by_keys(
            transaction.read(table, months), delivery, ["amount", "description"]
        )
        for table in (SEEN_LINES, MATCHES)
    )
    new_lines = transaction.append(
        SEEN_LINES, except_distinct(delivery, seen_lines), by_month=True
    )
    # Of the new lines, only the client side is added to the candidates, so two new lines are paired only once.
    matches = _find_matches(
        new_lines,
        seen_lines.unionByName(new_lines.filter(is_side("client"))),
        tolerance,
        receipt_days,
    )
    transaction.append(
        MATCHES, except_distinct(matches, existing_matches), by_month=True
    )


def match_streams(
    store: Store,
    bank: DataFrame,
    client: DataFrame,
    tolerance: int = TOLERANCE_DAYS,
    receipt_days: int = RECEIPT_WINDOW_DAYS,
) -> StreamJob:
    """Build a job that appends distinct bank/client pairs with the same description and amount to `MATCHES`.

    Matched lines are dated at most ``tolerance`` days apart and received at most ``receipt_days`` apart.
    """
    lines = lines_with_valid_key(union_sides(bank, client)).select(
        "side",
        *LINE_KEY,
        unix_date(calendar_day("date")).alias("day"),
        unix_date(col("received_at").cast("date")).alias("receipt_day"),
    )
    process_micro_batch = partial(
        _match_micro_batch, tolerance=tolerance, receipt_days=receipt_days
    )
    return StreamJob(
        store, MATCHES.name, lines.filter("day IS NOT NULL"), process_micro_batch
    )

"""Period-close checks: late-arriving lines, overdue accounts and coding outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_from_unix_date,
    datediff,
    expr,
    last_day,
    struct,
)

from tieout.functions.dates import extract_year_month
from tieout.functions.text import has_text
from tieout.operators.batches import batch_intake
from tieout.operators.sides import union_sides, current_lines, valid_lines
from tieout.operators.skew import salted_join
from tieout.schemas import LINE_KEY
from tieout.storage.scratch import materialize


def _get_first_arrivals(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the new lines that accepted batches add to a table, each with its earliest ``batch_time``."""
    rows = stored.unionByName(
        batch_intake(batches, by_receipt=True).accepted_lines(),
        allowMissingColumns=True,
    )
    keys = rows.groupBy(*LINE_KEY).agg(
        count("id").alias("stored"), F.min("batch_time").alias("batch_time")
    )
    return valid_lines(keys.filter("stored = 0"))


def find_restated_months(
    bank: DataFrame,
    bank_batches: DataFrame,
    client: DataFrame,
    client_batches: DataFrame,
    grace_days: int = 15,
) -> DataFrame:
    """Summarize restatements per side and month: new lines that arrived more than ``grace_days`` after month end."""
    lines = union_sides(
        _get_first_arrivals(bank, bank_batches),
        _get_first_arrivals(client, client_batches),
    )
    days_late = datediff(
        col("batch_time").cast("date"), last_day(date_from_unix_date("day"))
    )
    by_month = lines.filter(days_late > grace_days).groupBy(
        "side", extract_year_month("date").alias("month")
    )
    return by_month.agg(
        count("*").alias("late_lines"),
        F.sum("cents").alias("late_cents"),
        F.max(days_late).alias("most_days_late"),
    )


def find_overdue_accounts(
    sheet_loads: DataFrame, min_days: int = 3, gap_multiplier: int = 3
) -> DataFrame:
    """Find accounts with no delivery for over ``gap_multiplier`` times their average gap, as of the latest arrival.

    Their lines would otherwise just look unmatched. Accounts with fewer than ``min_days`` delivery dates are skipped.
    """
    arrivals = sheet_loads.selectExpr("side", "account", "date(received_at) AS day")
    account_stats = (
        arrivals.filter("account IS NOT NULL")
        .groupBy("side", "account")
        .agg(
            count_distinct("day").alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .filter(col("days") >= min_days)
    )
    return account_stats.select(
        "side",
        "account",
        "last_day",
        expr("try_divide(datediff(last_day, first_day), days - 1) AS usual_gap"),
        datediff(arrivals.agg(F.max("day")).scalar(), "last_day").alias("days_silent"),
    ).filter(col("days_silent") > gap_multiplier * col("usual_gap"))


def find_coding_outliers(
    client: DataFrame, min_lines: int = 10, min_percent: int = 60
) -> DataFrame:
    """Find lines whose coding occurs only once for a counterparty that has a different dominant coding."""
    labelled = current_lines(client).filter(
        has_text(col("talos_name")) & has_text(col("counterpart_coding"))
    )
    coding_stats = materialize(
        labelled.groupBy("talos_name", "counterpart_coding").agg(
            count("*").alias("lines"),
            F.min("id").alias("id"),
            F.sum("cents").alias("cents"),
        )
    )
    counterparties = coding_stats.groupBy("talos_name").agg(
        F.sum("lines").alias("name_lines"),
        F.max(struct("lines", "counterpart_coding")).alias("usual"),
    )
    dominant_codings = counterparties.filter(
        f"name_lines >= {min_lines} AND 100 * usual.lines >= {min_percent} * name_lines"
    )
    return salted_join(
        coding_stats.filter("lines = 1"), dominant_codings, ["talos_name"]
    ).selectExpr(
        "id",
        "talos_name",
        "cents",
        "counterpart_coding",
        "usual.counterpart_coding AS usual_coding",
        "usual.lines / name_lines AS usual_share",
    )

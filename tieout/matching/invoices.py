"""Duplicate payment and booking lag reports, aggregated by invoice set and amount without pairing lines.

Lines share an invoice key if they reference the same set of invoices, in any order. Same-day lines that differ only
in case or whitespace are deduplicated. A date is plausible from `EARLIEST_DAY` up to a year from today; a line
outside that range is most likely a duplicate whose date was mistyped or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    current_date,
    date_from_unix_date,
    expr,
)

from tieout.functions.text import invoice_set_key, normalize_case_and_whitespace
from tieout.operators.numbering import running_totals
from tieout.operators.sides import SIDES, union_sides, valid_lines

EARLIEST_DAY = "1980-01-01"


def _lines_with_invoices(bank: DataFrame, client: DataFrame) -> DataFrame:
    """Return the distinct non-zero lines that reference ``invoices``, with an ``is_plausible`` date flag."""
    description = col("description")
    lines = union_sides(valid_lines(bank), valid_lines(client)).select(
        "cents",
        "day",
        "side",
        invoice_set_key(description).alias("invoices"),
        normalize_case_and_whitespace(description).alias("text"),
    )
    is_plausible = date_from_unix_date("day").between(
        EARLIEST_DAY, add_months(current_date(), 12)
    )
    return (
        lines.filter("invoices IS NOT NULL AND cents != 0")
        .distinct()
        .withColumn("is_plausible", is_plausible)
    )


def duplicate_payments(bank: DataFrame, client: DataFrame) -> DataFrame:
    """Find invoices that, net of reversals, were paid more than once and more often than they were booked.

    Their ``status`` is ``paid_twice``, with the overpayment in ``excess_cents``. If the count is only reached by
    including lines with implausible dates, the status is ``doubtful_date`` and the excess is zero.
    """
    lines = _lines_with_invoices(bank, client).selectExpr(
        "*", "abs(cents) AS size", "if(cents > 0, 1, -1) AS sign"
    )
    is_plausible_bank_line = "side = 'bank' AND is_plausible"
    balances = lines.groupBy("size", "invoices").agg(
        expr(f"sum(if({is_plausible_bank_line}, sign, 0)) AS net"),
        expr("sum(if(side = 'bank', sign, 0)) AS net_with_misdated"),
        expr("sum(if(side = 'client' AND is_plausible, sign, 0)) AS booked"),
        expr(f"count_if({is_plausible_bank_line}) AS bank_lines"),
        expr("count_if(side = 'bank' AND NOT is_plausible) AS misdated_lines"),
        expr(f"min(day) FILTER (WHERE {is_plausible_bank_line}) AS first_day"),
        expr(f"max(day) FILTER (WHERE {is_plausible_bank_line}) AS last_day"),
    )
    return (
        balances.withColumn(
            "sign", expr("if(coalesce(nullif(net, 0), net_with_misdated) > 0, 1, -1)")
        )
        .withColumn("due", expr("greatest(sign * booked, 1)"))
        .filter("greatest(sign * net, sign * net_with_misdated) > due")
        .selectExpr(
            "invoices",
            "sign * size AS cents",
            "if(sign * net > due, 'paid_twice', 'doubtful_date') AS status",
            "(bank_lines + sign * net) div 2 AS payments",
            "(bank_lines - sign * net) div 2 AS reversals",
            "sign * booked AS bookings",
            "misdated_lines",
            "string(date_from_unix_date(first_day)) AS first_date",
            "string(date_from_unix_date(last_day)) AS last_date",
            "sign * size * greatest(sign * net - due, 0) AS excess_cents",
        )
    )


def booking_lag(bank: DataFrame, client: DataFrame) -> DataFrame:
    """Compute the distribution of bank/client date lag, using invoices with one plausibly dated line on each side.

    ``share_within`` is the cumulative share of those payments that a tolerance of ``days_apart`` could match.
    """
    payments = (
        _lines_with_invoices(bank, client)
        .filter("is_plausible")
        .groupBy("cents", "invoices")
    )
    unambiguous_payments = payments.agg(
        *(expr(f"count_if(side = '{side}') AS {side}_lines") for side in SIDES),
        expr("sum(if(side = 'client', day, -day)) AS lag"),
    ).filter("bank_lines = 1 AND client_lines = 1")
    lag_counts = unambiguous_payments.groupBy(expr("int(abs(lag)) AS days_apart")).agg(
        expr("count(*) AS payments"), expr("count_if(lag > 0) AS booked_later")
    )
    cumulative = running_totals(lag_counts, ["days_apart"], within="payments")
    return cumulative.withColumn(
        "share_within", col("within") / cumulative.agg(F.sum("payments")).scalar()
    ).drop("within")

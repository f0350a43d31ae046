"""Build month-end statements that reconcile the bank balance to the book balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tieout.functions.dates import extract_year_month
from tieout.functions.text import extract_first_reference
from tieout.matching.exact import PASSES
from tieout.matching.lines import prepare_match_lines
from tieout.operators.numbering import running_totals
from tieout.operators.pairing import pair_in_passes
from tieout.operators.sides import SIDES
from tieout.schemas import (
    BANK,
    CLIENT,
    ID_FIELD,
    LONG,
    STRING,
    Table,
    optional,
    required,
)
from tieout.storage.store import Snapshot, Store, Transaction

_MEASURES = ("balance", "transit", "unmatched")
_SUM_COLUMNS = [f"{side}_{kind}" for kind in _MEASURES for side in SIDES]

STATEMENT = Table(
    "month_end_statement",
    (
        required("month", STRING),
        *(
            required(name, LONG)
            for name in (*_SUM_COLUMNS, "open_lines", "raised", "cleared")
        ),
    ),
)
# Lines that are open at one or more month ends. Unmatched lines are never cleared.
RECONCILING_LINES = STATEMENT.companion(
    "lines",
    required("side", STRING),
    ID_FIELD,
    required("cents", LONG),
    optional("partner_id", LONG),
    required("raised_month", STRING),
    optional("cleared_month", STRING),
)


class UnbalancedStatementError(RuntimeError):
    """Raised when the bank and client balances still differ after adjusting for reconciling lines."""


def _reconciling_lines(lines: DataFrame) -> DataFrame:
    reconciling_df = pair_in_passes(lines, PASSES, ["cents", "month"]).filter(
        "partner IS NULL OR partner.month > month"
    )
    return reconciling_df.selectExpr(
        "side",
        "id",
        "cents",
        "partner.id AS partner_id",
        "month AS raised_month",
        "partner.month AS cleared_month",
    )


def _build_statement(lines: DataFrame, reconciling_df: DataFrame) -> DataFrame:
    """Compute running totals of monthly movements. A reconciling line is added when raised and reversed when cleared."""
    kind_expr = "if(cleared_month IS NULL, 'unmatched', 'transit')"
    cleared_df = reconciling_df.filter("cleared_month IS NOT NULL")
    movements = (
        lines.selectExpr("month", "side", "'balance' AS kind", "cents", "0 AS opened")
        .union(
            reconciling_df.selectExpr("raised_month", "side", kind_expr, "cents", "1")
        )
        .union(
            cleared_df.selectExpr("cleared_month", "side", kind_expr, "-cents", "-1")
        )
    )
    monthly_df = movements.groupBy("month").agg(
        *(
            expr(
                f"sum(if(side = '{side}' AND kind = '{kind}', cents, 0)) AS {side}_{kind}_moved"
            )
            for kind in _MEASURES
            for side in SIDES
        ),
        expr("sum(opened) AS opened"),
        expr("count_if(opened > 0) AS raised"),
        expr("count_if(opened < 0) AS cleared"),
    )
    totals = running_totals(
        monthly_df,
        ["month"],
        open_lines="opened",
        **{name: f"{name}_moved" for name in _SUM_COLUMNS},
    )
    return totals.select(*STATEMENT.columns)


def publish_statement(store: Store) -> Snapshot:
    """Match the stored lines in three passes and atomically replace `STATEMENT` and `RECONCILING_LINES`.

    At month end, a line is in transit if its match is dated in a later month, and unmatched if it has no match.
    Nothing is committed unless both sides' balances, net of in-transit and unmatched lines, agree in every month.
    """

    def write_statement(transaction: Transaction) -> None:
        extra_cols = extract_year_month("date").alias("month"), extract_first_reference(
            col("description")
        ).alias("reference")
        lines = prepare_match_lines(
            transaction.read(BANK), transaction.read(CLIENT), "description", *extra_cols
        )
        reconciling_df = transaction.replace(
            RECONCILING_LINES, _reconciling_lines(lines)
        )
        statement = transaction.replace(
            STATEMENT, _build_statement(lines, reconciling_df)
        )
        is_unbalanced = " != ".join(
            f"{side}_balance - {side}_transit - {side}_unmatched" for side in SIDES
        )
        if month := statement.filter(is_unbalanced).agg(F.min("month")).first()[0]:
            raise UnbalancedStatementError(
                f"The adjusted balances differ from {month} on"
            )

    return store.transact(write_statement)[0]

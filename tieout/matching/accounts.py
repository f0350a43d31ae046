"""Reconciliation across a client's bank accounts, identified by each line's ``account_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    struct,
    when,
)

from tieout.functions.text import extract_first_reference
from tieout.matching.exact import PASSES
from tieout.operators.dedupe import keep_latest
from tieout.operators.pairing import pair_in_passes
from tieout.operators.sides import union_sides, valid_lines
from tieout.operators.skew import salted_join
from tieout.storage.scratch import materialize

# Maximum number of days a transfer between two of the client's accounts may take.
TRANSFER_DAYS = 3

_WITHIN_ACCOUNT_PASSES = tuple((*keys, "account_id") for keys in PASSES)
_CROSS_ACCOUNT_KEYS = ("cents", "invoice")


def _with_offsetting_candidates(
    lines: DataFrame, output_col: str, max_days: int, *partition_cols: str
) -> DataFrame:
    """Add a struct with the count of opposite-amount ``lines`` within ``max_days`` and the XOR of their ``ids``.

    Lines are pre-aggregated by amount and day, so the date range bounds the window size even for very common amounts.
    """
    keys = ["cents", "day", *partition_cols]
    daily = lines.groupBy(*keys).agg(
        count("*").alias("lines"), bit_xor("id").alias("ids")
    )
    date_window = (
        Window.partitionBy(F.abs("cents"), *partition_cols)
        .orderBy("day")
        .rangeBetween(-max_days, max_days)
    )
    incoming, outgoing = (
        struct(
            F.sum(when(has_sign, col("lines")).otherwise(0))
            .over(date_window)
            .alias("lines"),
            bit_xor(when(has_sign, col("ids")).otherwise(0))
            .over(date_window)
            .alias("ids"),
        )
        for has_sign in (col("cents") > 0, col("cents") < 0)
    )
    candidates = daily.select(
        *keys, when(col("cents") < 0, incoming).otherwise(outgoing).alias(output_col)
    )
    return salted_join(lines, candidates, keys, spread_by=["id"])


def _classify_transfers(lines: DataFrame, max_days: int) -> DataFrame:
    """Assign a status to bank lines that may be transfers. Candidates are offsetting lines on other accounts."""
    with_overall = materialize(_with_offsetting_candidates(lines, "overall", max_days))
    with_candidates = _with_offsetting_candidates(
        with_overall, "own", max_days, "account_id"
    ).selectExpr(
        *lines.columns,
        "overall.lines - own.lines AS candidates",
        "if(overall.lines - own.lines = 1, overall.ids ^ own.ids, NULL) AS candidate",
    )
    is_mutual = (
        count("*").over(
            Window.partitionBy(least("id", "candidate"), greatest("id", "candidate"))
        )
        == 2
    )
    status = (
        when(is_mutual, "transfer")
        .when(col("candidates") > 0, "possible_transfer")
        .otherwise("open")
    )
    partner_id = when(is_mutual, col("candidate"))
    return with_candidates.select(
        *lines.columns, status.alias("status"), partner_id.alias("partner_id")
    )


def match_accounts(
    bank: DataFrame, client: DataFrame, transfer_days: int = TRANSFER_DAYS
) -> DataFrame:
    """Return every current bank and client line with its ``status`` and the ``partner_id`` of its matching line.

    Lines paired by the three within-account passes are ``matched``. Remaining lines paired by invoice and amount are
    marked ``wrong_account``. Two bank lines without a reference are a ``transfer`` if each is the other's only
    offsetting line on another account within ``transfer_days``, or a ``possible_transfer`` if the pairing is
    ambiguous. All other lines are ``open``.
    """
    line_cols = ["side", "id", "account_id", "cents"]
    combined = union_sides(
        *(valid_lines(keep_latest(df, within=["account_id"])) for df in (bank, client))
    )
    lines = combined.select(
        *line_cols,
        "day",
        "description",
        extract_first_reference(col("description")).alias("reference"),
    )
    with_invoice = materialize(lines).withColumn(
        "invoice", when(col("reference").rlike("[1-9]"), col("reference"))
    )
    passes = [*_WITHIN_ACCOUNT_PASSES, _CROSS_ACCOUNT_KEYS]
    results = materialize(
        pair_in_passes(
            with_invoice,
            passes,
            ["account_id", "cents", "day", "reference"],
            of_partner=(),
        )
    )

    may_be_transfer = expr(
        "partner IS NULL AND side = 'bank' AND reference IS NULL AND cents != 0"
    )
    status = (
        when(isnull("partner"), "open")
        .when(col("match_pass") <= len(_WITHIN_ACCOUNT_PASSES), "matched")
        .otherwise("wrong_account")
    )
    non_transfers = results.filter(~may_be_transfer).select(
        *line_cols, status.alias("status"), expr("partner.id AS partner_id")
    )
    transfers = _classify_transfers(
        materialize(results.filter(may_be_transfer).select(*line_cols, "day")),
        transfer_days,
    )
    return non_transfers.unionByName(transfers.drop("day"))

"""Exact matching on keys that are equal on both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tieout.functions.text import extract_first_reference, has_text
from tieout.matching.lines import prepare_match_lines
from tieout.operators.dedupe import align_latest_records
from tieout.operators.pairing import pair_in_order, pair_in_passes
from tieout.operators.sides import SIDES, union_sides, current_lines
from tieout.storage.scratch import materialize

# Match keys for each pass, strictest first.
PASSES = (("cents", "day", "description"), ("cents", "reference"), ("cents", "day"))


def match_exact(bank: DataFrame, client: DataFrame) -> DataFrame:
    """Match current lines on their natural key. Each appears once, as matched, bank-only or client-only."""
    return align_latest_records(bank, client).selectExpr(
        "left.id AS bank_id",
        "right.id AS client_id",
        "CASE WHEN right IS NULL THEN 'bank_only' WHEN left IS NULL THEN 'client_only' ELSE 'matched' END AS status",
        "date",
        "description",
        "coalesce(left.amount, right.amount) AS amount",
        "right.counterpart_coding",
        "right.talos_name",
    )


def match_in_passes(bank: DataFrame, client: DataFrame) -> DataFrame:
    """Match lines one-to-one in passes. Each appears once, either in a pair with its pass number or unmatched."""
    lines = prepare_match_lines(
        bank,
        client,
        extract_first_reference(col("description")).alias("reference"),
        "description",
    )
    results = pair_in_passes(lines, PASSES, ["cents"]).filter(
        "side = 'bank' OR partner IS NULL"
    )
    return results.selectExpr(
        "if(side = 'bank', id, NULL) AS bank_id",
        "if(side = 'bank', partner.id, id) AS client_id",
        "match_pass",
        "cents",
    )


def amount_breaks(bank: DataFrame, client: DataFrame) -> DataFrame:
    """Find unambiguous bank/client pairs with the same date and description but different amounts."""
    lines = union_sides(current_lines(bank), current_lines(client)).filter(
        has_text(col("description"))
    )
    amount_counts = lines.groupBy("date", "description", "cents").agg(
        F.min("id").alias("id"),
        *(expr(f"count_if(side = '{side}') AS {side}_lines") for side in SIDES),
    )
    candidates = (
        amount_counts.filter("bank_lines = 0 OR client_lines = 0")
        .groupBy("date", "description")
        .agg(
            expr("sum(bank_lines) = 1 AND sum(client_lines) = 1 AS one_each"),
            *(
                expr(f"max(if({side}_lines > 0, {name}, NULL)) AS {side}_{name}")
                for side in SIDES
                for name in ("id", "cents")
            ),
        )
    )
    return candidates.filter("one_each").selectExpr(
        "bank_id",
        "client_id",
        "date",
        "description",
        "bank_cents",
        "client_cents",
        "client_cents - bank_cents AS diff_cents",
        "client_cents + bank_cents = 0 AS sign_flipped",
    )


def reversal_pairs(table: DataFrame, within_days: int = 30) -> DataFrame:
    """Pair offsetting lines (same description, opposite amounts) in date order."""
    lines = current_lines(table).filter(
        (col("cents") != 0) & has_text(col("description"))
    )
    signed_lines = materialize(
        lines.selectExpr(
            "if(cents > 0, 'positive', 'negative') AS side",
            "id",
            "day",
            "description",
            "abs(cents) AS cents",
        )
    )
    pairs = pair_in_order(
        signed_lines,
        ["cents", "description"],
        ["day", "id"],
        ["day"],
        sides=("positive", "negative"),
    )
    pairs_with_gap = pairs.selectExpr(
        "positive_id",
        "negative_id",
        "cents",
        "abs(positive_day - negative_day) AS days_apart",
    )
    return pairs_with_gap.filter(col("days_apart") <= within_days)

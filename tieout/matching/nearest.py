"""Suggest matches by equal amount and nearest booking date.

The result depends only on amount and day, so it is computed once per (amount, day). Window partitions hold one row
per calendar day, so they stay bounded however many lines share an amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from tieout.functions.text import has_text
from tieout.matching.lines import TOLERANCE_DAYS
from tieout.operators.sides import current_lines
from tieout.operators.skew import salted_join
from tieout.storage.scratch import materialize


def _with_nearest(lines: DataFrame, candidates: DataFrame, tolerance: int) -> DataFrame:
    """Add the number of ``candidates``, and the ``gap`` and lowest ``id`` of the nearest day ``before`` and ``after``.

    A same-day candidate counts as both. Each is null if that direction has no candidate within the tolerance.
    """
    combined = materialize(
        lines.unionByName(
            candidates.selectExpr("cents", "day", "id AS offer"),
            allowMissingColumns=True,
        )
    )
    daily_stats = combined.groupBy("cents", "day").agg(
        F.min("offer").alias("id"), count("offer").alias("offers")
    )
    day_window = Window.partitionBy("cents").orderBy("day")
    day_candidate = when(col("offers") > 0, struct("day", "id"))
    nearest_by_day = daily_stats.select(
        "cents",
        "day",
        F.sum("offers")
        .over(day_window.rangeBetween(-tolerance, tolerance))
        .alias("candidates"),
        F.max(day_candidate)
        .over(day_window.rangeBetween(-tolerance, 0))
        .alias("before"),
        F.min(day_candidate).over(day_window.rangeBetween(0, tolerance)).alias("after"),
    )
    gap_cols = {
        name: col(name).withField("gap", col(name)["day"] - col("day"))
        for name in ("before", "after")
    }
    return salted_join(
        combined.filter("offer IS NULL"),
        nearest_by_day.withColumns(gap_cols),
        ["cents", "day"],
    )


def match_nearest_date(
    bank: DataFrame, client: DataFrame, tolerance: int = TOLERANCE_DAYS
) -> DataFrame:
    """Match each bank line to the nearest client line of equal amount, breaking ties by earlier date, then lower id."""
    nearest = _with_nearest(
        current_lines(bank).select("id", "day", "cents"),
        current_lines(client),
        tolerance,
    )
    best_match = expr("if(before IS NULL OR after.gap < -before.gap, after, before)")
    return nearest.withColumn("best", best_match).selectExpr(
        "id AS bank_id", "best.id AS client_id", "best.gap AS day_gap", "candidates"
    )


def match_grouped_payments(
    bank: DataFrame, client: DataFrame, tolerance: int = TOLERANCE_DAYS
) -> DataFrame:
    """Match client totals per counterparty and day to the nearest bank line of that amount, breaking ties by id."""
    daily_totals = (
        current_lines(client)
        .filter(has_text(col("talos_name")))
        .groupBy("date", "day", "talos_name")
        .agg(count("*").alias("line_count"), F.sum("cents").alias("cents"))
        .filter("line_count > 1 AND cents != 0")
    )
    prefer_after = (
        "after.gap < -before.gap OR (after.gap = -before.gap AND after.id < before.id)"
    )
    return (
        _with_nearest(daily_totals, current_lines(bank), tolerance)
        .filter("candidates > 0")
        .withColumn(
            "bank_id",
            expr(f"if(before IS NULL OR {prefer_after}, after.id, before.id)"),
        )
        .select("date", "talos_name", "line_count", "cents", "bank_id", "candidates")
    )

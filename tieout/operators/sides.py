"""Helpers for combining the bank and client sides of a reconciliation and selecting their valid lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_date, when

from tieout.functions.amounts import cents, is_valid_amount
from tieout.functions.dates import calendar_day
from tieout.operators.dedupe import keep_latest

SIDES = ("bank", "client")


def union_sides(bank_df: DataFrame, client_df: DataFrame) -> DataFrame:
    """Union both sides, tagging each row with its ``side``. Missing columns are filled with null."""
    tagged_bank_df = bank_df.selectExpr("'bank' AS side", "*")
    return tagged_bank_df.unionByName(
        client_df.selectExpr("'client' AS side", "*"), allowMissingColumns=True
    )


def is_side(side: str) -> Column:
    return expr(f"side = '{side}'")


def select_side_columns(
    df: DataFrame, side: str, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    """Select one side's rows for a join: the join keys, plus ``value_cols`` prefixed with the side name."""
    return df.filter(is_side(side)).select(
        *keys, *(col(name).alias(f"{side}_{name}") for name in value_cols)
    )


def sum_cents_where(condition: Column) -> Column:
    """Sum ``cents`` over the rows of a group that match ``condition``; 0 if none match."""
    return F.sum(when(condition, col("cents")).otherwise(0))


def valid_lines(df: DataFrame) -> DataFrame:
    """Return rows with a valid date and amount, adding ``day`` (days since the Unix epoch) and ``cents``."""
    day = calendar_day("date")
    valid_df = df.filter(is_valid_amount("amount") & day.isNotNull())
    return valid_df.withColumns({"day": unix_date(day), "cents": cents(col("amount"))})


def current_lines(df: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per key and return the `valid_lines`."""
    return valid_lines(keep_latest(df))

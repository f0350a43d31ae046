"""Manually reviewed pairs of stored bank and client rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tieout.operators.sides import SIDES
from tieout.operators.skew import KeySkew


def join_reviewed_pairs(
    reviews: DataFrame, bank: DataFrame, client: DataFrame
) -> DataFrame:
    """Inner join each review to the two rows it references, adding them as ``bank`` and ``client`` structs."""
    pairs = reviews
    for side, df in zip(SIDES, (bank, client)):
        side_df = df.select(
            col("id").alias(f"{side}_id"), struct(*df.drop("id").columns).alias(side)
        )
        pairs = KeySkew.measure(reviews, [f"{side}_id"]).join(
            pairs, side_df, spread_by=["review_id"]
        )
    return pairs

"""ML queries that train on rows before a cutoff and predict on rows after it."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tieout.learning import column_roles, labels, match_score
from tieout.sources.tables import read_stored_tables, read_table

LINE_CUTOFF = date(2024, 7, 1)
SHEET_CUTOFF = datetime(2024, 11, 1)


def predict_coding(
    spark: SparkSession, data_dir: str, cutoff: date = LINE_CUTOFF
) -> DataFrame:
    """Predict the ledger coding, with a confidence score, for each client line after the cutoff."""
    return labels.predict_coding(read_table(spark, data_dir, "clientraw"), cutoff)


def predict_bank_names(
    spark: SparkSession, data_dir: str, cutoff: date = LINE_CUTOFF
) -> DataFrame:
    """Predict the counterparty name, as spelled in the client ledger, for each bank row after the cutoff."""
    reviews = read_table(spark, data_dir, "match_reviews")
    return labels.predict_bank_names(
        *read_stored_tables(spark, data_dir), reviews, cutoff
    )


def learned_match_score(
    spark: SparkSession, data_dir: str, cutoff: date = LINE_CUTOFF
) -> DataFrame:
    """Predict the match probability for each reviewed pair after the cutoff."""
    reviews = read_table(spark, data_dir, "match_reviews")
    return match_score.score_reviewed_pairs(
        reviews, *read_stored_tables(spark, data_dir), cutoff
    )


def infer_client_columns(
    spark: SparkSession, data_dir: str, cutoff: datetime = SHEET_CUTOFF
) -> DataFrame:
    """Infer column roles from cell values alone for client sheets after the cutoff."""
    sheet_rows = read_table(spark, data_dir, "client_sheet_rows")
    sheet_loads = read_table(spark, data_dir, "sheet_loads")
    return column_roles.infer_column_roles(sheet_rows, sheet_loads, cutoff)

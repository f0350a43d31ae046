"""Queries that reconcile bank lines against client ledger lines."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tieout.matching import (
    balances,
    clusters,
    exact,
    nearest,
    one_to_one,
    similar_text,
    subsets,
)
from tieout.operators.sides import SIDES
from tieout.plans import month_end, reconcile, rolling_reconciliation
from tieout.queries.workspace import create_temp_store
from tieout.schemas import BANK, CLIENT
from tieout.sources.tables import read_stored_tables, read_table


def reconcile_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed bank and client sheets, match their lines and summarize open items by month."""
    bank_sheets = read_table(spark, data_dir, "bank_sheet_rows")
    client_sheets = read_table(spark, data_dir, "client_sheet_rows")
    store = create_temp_store(spark, data_dir, BANK, CLIENT)
    return reconcile.monthly_summary(
        reconcile.load_and_reconcile(store, bank_sheets, client_sheets)
    )


def month_end_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile month-end bank and ledger balances, splitting the difference into in-transit and unmatched lines."""
    return month_end.publish_statement(
        create_temp_store(spark, data_dir, BANK, CLIENT)
    ).read(month_end.STATEMENT)


def incremental_reconcile(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 11, 15)
) -> DataFrame:
    """Return all lines after three incremental runs, each preserving earlier matches.

    The runs process the stored tables, the batches received before ``moment``, and the remaining batches.
    """
    store = create_temp_store(spark, data_dir, BANK, CLIENT)
    batches = {side: read_table(spark, data_dir, f"{side}_batches") for side in SIDES}
    rolling_reconciliation.start_reconciliation(store)
    rolling_reconciliation.continue_reconciliation(store, 2, batches, before=moment)
    published = rolling_reconciliation.continue_reconciliation(store, 3, batches)
    return rolling_reconciliation.reconciled_lines(published).drop("amount")


def reconcile_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify lines across bank accounts as matched, booked to the wrong account, inter-account transfer or open."""
    bank_lines, client_lines = (
        read_table(spark, data_dir, f"account_{side}_lines") for side in SIDES
    )
    return reconcile.reconcile_accounts(
        create_temp_store(spark, data_dir), bank_lines, client_lines
    ).read(reconcile.ACCOUNT_LINES)


def match_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match bank and client lines on the full natural key, keeping unmatched lines from both sides."""
    return exact.match_exact(*read_stored_tables(spark, data_dir))


def match_in_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match lines one-to-one in three progressively looser passes, keeping unmatched lines."""
    return exact.match_in_passes(*read_stored_tables(spark, data_dir))


def amount_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bank and client lines with the same date and description but different amounts."""
    return exact.amount_breaks(*read_stored_tables(spark, data_dir))


def reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of bank lines that offset each other within 30 days."""
    return exact.reversal_pairs(read_table(spark, data_dir, "bankraw"))


def match_nearest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each bank line to the client line with the same amount and the nearest booking date."""
    return nearest.match_nearest_date(*read_stored_tables(spark, data_dir))


def match_grouped_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match bank payments to client line totals grouped by counterparty and date."""
    return nearest.match_grouped_payments(*read_stored_tables(spark, data_dir))


def match_similar_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each bank line to the client line with the same amount, a nearby date and the most similar description."""
    return similar_text.match_similar_text(*read_stored_tables(spark, data_dir))


def match_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match lines of equal amount one-to-one, closest dates first, until no candidates remain."""
    return one_to_one.match_one_to_one(*read_stored_tables(spark, data_dir))


def match_payment_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the referenced invoices or same-day counterparty lines that sum to each unmatched payment."""
    return subsets.match_payment_subsets(*read_stored_tables(spark, data_dir))


def reference_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lines into connected components by shared invoice reference and flag whether each group balances."""
    return clusters.invoice_groups(*read_stored_tables(spark, data_dir))


def name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster counterparty name variants, using the most frequent spelling as the canonical name."""
    return clusters.name_clusters(read_table(spark, data_dir, "clientraw"))


def daily_balance_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily running bank and ledger balances and their difference."""
    return balances.daily_balance_gap(*read_stored_tables(spark, data_dir))


def unmatched_aging(
    spark: SparkSession, data_dir: str, closing: date = date(2024, 10, 31)
) -> DataFrame:
    """Group each side's unmatched lines into aging buckets as of the closing date."""
    return balances.unmatched_aging(*read_stored_tables(spark, data_dir), closing)

"""Audits, totals and estimates over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.batches import BATCH_ORDER, deduplicate_batch_rows
from tieout.plans.key_filter import build_key_filter, probe_key_filter
from tieout.queries.workspace import create_temp_store
from tieout.reports import duplicates, estimates, ledger
from tieout.reports import load_history as history
from tieout.schemas import BANK
from tieout.sources.tables import read_stored_tables, read_table


def superseded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bank rows dropped by deduplication, with the ids of the rows that supersede them."""
    return duplicates.find_superseded_rows(read_table(spark, data_dir, "bankraw"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys that would break a unique index on either stored table."""
    return duplicates.duplicate_keys(*read_stored_tables(spark, data_dir))


def near_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bank lines that deduplication misses because they differ only in case or whitespace."""
    return duplicates.find_near_duplicate_lines(read_table(spark, data_dir, "bankraw"))


def collapsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines within each bank batch and the amount lost by deduplicating them."""
    return duplicates.find_intra_batch_duplicates(
        read_table(spark, data_dir, "bank_batches")
    )


def coding_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coding and name history of each client line."""
    return duplicates.build_coding_history(read_table(spark, data_dir, "clientraw"))


def staging_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the client table against its older staging copy."""
    old_df = read_table(spark, data_dir, "clientrawstg")
    new_df = read_table(spark, data_dir, "clientraw")
    return duplicates.diff_client_tables(old_df, new_df)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's row count and id range after each bank batch is loaded in order."""
    return history.build_load_history(
        read_table(spark, data_dir, "bankraw"),
        read_table(spark, data_dir, "bank_batches"),
    )


def coding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest client lines by month and coding, with subtotals."""
    return ledger.compute_coding_totals(read_table(spark, data_dir, "clientraw"))


def monthly_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both tables by month: row count, duplicates, missing values and amount range."""
    return ledger.build_monthly_profile(*read_stored_tables(spark, data_dir))


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client lines whose absolute amount is an outlier for their counterparty."""
    return ledger.find_amount_outliers(read_table(spark, data_dir, "clientraw"))


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct lines per month and table."""
    return estimates.estimate_key_counts(*read_stored_tables(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly amount quantiles, which reveal loads with flipped signs or wrong units."""
    return estimates.estimate_amount_quantiles(*read_stored_tables(spark, data_dir))


def approx_frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent descriptions in the bank table, with estimated row counts."""
    return estimates.estimate_frequent_descriptions(
        read_table(spark, data_dir, "bankraw")
    )


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming bank rows that may already be stored, using a persisted key filter."""
    snapshot = build_key_filter(create_temp_store(spark, data_dir, BANK), BANK)
    incoming_df = deduplicate_batch_rows(read_table(spark, data_dir, "bank_batches"))
    return probe_key_filter(snapshot, BANK, incoming_df).select(
        *BATCH_ORDER, "maybe_stored"
    )

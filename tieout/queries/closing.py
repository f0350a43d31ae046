"""Checks to run before closing an accounting period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.matching import invoices
from tieout.reports import closing
from tieout.sources.tables import read_stored_tables, read_table


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that appear to have been paid twice, with the amount at risk."""
    return invoices.duplicate_payments(*read_stored_tables(spark, data_dir))


def booking_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag in days between an invoice's bank and client dates, to help set the matching tolerance."""
    return invoices.booking_lag(*read_stored_tables(spark, data_dir))


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months whose totals are changed by new lines arriving more than 15 days after month end."""
    table_names = ("bankraw", "bank_batches", "clientraw", "client_batches")
    return closing.find_restated_months(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def overdue_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that have stopped sending sheets, based on each account's usual delivery interval."""
    return closing.find_overdue_accounts(read_table(spark, data_dir, "sheet_loads"))


def suspect_codings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client lines whose coding occurs only once for their counterparty, along with its usual coding."""
    return closing.find_coding_outliers(read_table(spark, data_dir, "clientraw"))

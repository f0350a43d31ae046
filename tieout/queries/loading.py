"""Queries that load workbook files and landed sheets into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.rules import DAY_FIRST, LEGACY, WORDED
from tieout.operators.sides import is_side
from tieout.operators.skew import repartition_across_tasks
from tieout.plans import loads, quarantine
from tieout.queries.workspace import create_temp_store
from tieout.schemas import BANK, CLIENT
from tieout.sources.tables import read_table


def _read_archived_workbooks(
    spark: SparkSession, data_dir: str, side: str
) -> DataFrame:
    return repartition_across_tasks(
        read_table(spark, data_dir, "workbook_files").filter(is_side(side)), "file_id"
    )


def bank_load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bank workbooks and return the updated bank table."""
    files = _read_archived_workbooks(spark, data_dir, "bank")
    return loads.load_bank_files(create_temp_store(spark, data_dir, BANK), files).rows()


def client_load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the client workbooks and return the updated client table."""
    files = _read_archived_workbooks(spark, data_dir, "client")
    return loads.load_client_files(
        create_temp_store(spark, data_dir, CLIENT), files
    ).rows()


def bank_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the marked sections of the landed bank sheets and return the updated bank table."""
    sheets = read_table(spark, data_dir, "bank_sheet_rows")
    return loads.load_bank_sheets(
        create_temp_store(spark, data_dir, BANK), sheets
    ).rows()


def client_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed client sheets and return the updated client table."""
    sheets = read_table(spark, data_dir, "client_sheet_rows")
    return loads.load_client_sheets(
        create_temp_store(spark, data_dir, CLIENT), sheets
    ).rows()


def bank_load_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `bank_load` with the legacy parsing rules: one date format per sheet and no separators in amounts."""
    sheets = read_table(spark, data_dir, "bank_sheet_rows")
    return loads.load_bank_sheets(
        create_temp_store(spark, data_dir, BANK), sheets, LEGACY
    ).rows()


def client_load_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `client_load` with the legacy parsing rules, which also store coding and name without cleaning."""
    sheets = read_table(spark, data_dir, "client_sheet_rows")
    return loads.load_client_sheets(
        create_temp_store(spark, data_dir, CLIENT), sheets, LEGACY
    ).rows()


def bank_load_worded_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """`bank_load` that also takes sheets with dates in free wording, such as 'March 3rd, 2024'."""
    sheets = read_table(spark, data_dir, "bank_sheet_rows")
    return loads.load_bank_sheets(
        create_temp_store(spark, data_dir, BANK), sheets, WORDED
    ).rows()


def bank_load_day_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `bank_load`, parsing 3/4/2024 as 3 April when the sheet's other dates indicate a day-first format."""
    sheets = read_table(spark, data_dir, "bank_sheet_rows")
    return loads.load_bank_sheets(
        create_temp_store(spark, data_dir, BANK), sheets, DAY_FIRST
    ).rows()


def bank_load_named_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `bank_load` on sheets with varying layouts, using each sheet's column names from ``sheet_loads``."""
    sheets = read_table(spark, data_dir, "bank_sheet_rows")
    sheet_loads = read_table(spark, data_dir, "sheet_loads")
    return loads.load_bank_sheets(
        create_temp_store(spark, data_dir, BANK), sheets, columns=sheet_loads
    ).rows()


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load client sheets, quarantining invalid rows instead of rejecting the sheet, and return each row's outcome."""
    sheets = read_table(spark, data_dir, "client_sheet_rows")
    published = quarantine.load_with_quarantine(
        create_temp_store(spark, data_dir, CLIENT), sheets
    )
    return published.read(quarantine.ROW_OUTCOMES)

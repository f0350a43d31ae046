"""Standalone dry runs of the cleaning rules and sheet checks over the landed sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tieout.functions.amounts import parse_amount, parse_plain_amount
from tieout.functions.dates import date_or_placeholder, parse_date
from tieout.operators.layouts import cell, header_columns
from tieout.operators.sheets import SHEET_ORDER, clean_bank_sheets, clean_client_sheets
from tieout.reports import sheet_checks, sheet_history
from tieout.reports import similar_sheets as sheet_similarity
from tieout.reports.sheet_checks import AMOUNT_CELL, DATE_CELL
from tieout.sources.tables import read_table


def _read_bank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_sheet_rows")


def _read_client_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "client_sheet_rows")


def _select_data_rows(rows: DataFrame, value: Column) -> DataFrame:
    return rows.filter("row_pos > 0").select(*SHEET_ORDER, value)


def bank_section_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marker count, section bounds and layout validation status of each bank sheet."""
    return sheet_checks.find_bank_section_bounds(_read_bank_rows(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize client headers to column names and flag which column takes precedence among duplicates."""
    return header_columns(_read_client_rows(spark, data_dir))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the first cell of each bank row to a yyyy-MM-dd string, or 'NaT' if it cannot be parsed."""
    return _select_data_rows(
        _read_bank_rows(spark, data_dir),
        date_or_placeholder(parse_date(cell(DATE_CELL))).alias("date"),
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fourth cell of each bank row as a number, allowing thousands separators."""
    return _select_data_rows(
        _read_bank_rows(spark, data_dir),
        parse_amount(cell(AMOUNT_CELL)).alias("amount"),
    )


def parse_amounts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fourth cell of each bank row with the legacy rule, which accepts plain numbers only."""
    return _select_data_rows(
        _read_bank_rows(spark, data_dir),
        parse_plain_amount(cell(AMOUNT_CELL)).alias("amount"),
    )


def column_format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bank line dates with the legacy rule, which infers the format from the sheet's first date."""
    return sheet_checks.parse_legacy_sheet_dates(_read_bank_rows(spark, data_dir))


def free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse invalid date cells as free-form text and report whether their rejected sheets would then load."""
    return sheet_checks.build_free_form_date_report(
        _read_bank_rows(spark, data_dir), _read_client_rows(spark, data_dir)
    )


def validate_bank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the bank load, returning each cleaned line with its lineage and whether its sheet would load."""
    return clean_bank_sheets(_read_bank_rows(spark, data_dir)).dry_run()


def validate_client_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the client load, returning each cleaned line with its lineage and whether its sheet would load."""
    return clean_client_sheets(_read_client_rows(spark, data_dir)).dry_run()


def sheet_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status, any rejection reason and the inserted line count for each landed sheet."""
    return sheet_checks.build_sheet_load_report(
        _read_bank_rows(spark, data_dir), _read_client_rows(spark, data_dir)
    )


def section_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the lines of each bank section sum to the total on its closing marker."""
    return sheet_checks.check_section_totals(_read_bank_rows(spark, data_dir))


def legacy_rules_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bank lines that parse differently under the current and legacy rules."""
    return sheet_checks.diff_legacy_rules(_read_bank_rows(spark, data_dir))


def ambiguous_date_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each bank sheet uses day-first or month-first dates, with supporting counts."""
    return sheet_checks.detect_sheet_date_order(_read_bank_rows(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client sheets with columns added, removed or reordered since the account's previous sheet."""
    return sheet_history.detect_header_drift(
        _read_client_rows(spark, data_dir), read_table(spark, data_dir, "sheet_loads")
    )


def resent_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets that were redelivered unchanged and would insert their null-amount lines twice."""
    return sheet_history.find_duplicate_sheets(
        _read_bank_rows(spark, data_dir), _read_client_rows(spark, data_dir)
    )


def similar_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of bank sheets whose lines have a Jaccard similarity of at least 0.8."""
    return sheet_similarity.find_similar_sheets(_read_bank_rows(spark, data_dir))


def open_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each unreconciled bank line across its account's successive reports until it clears."""
    return sheet_history.build_open_line_history(
        _read_bank_rows(spark, data_dir), read_table(spark, data_dir, "sheet_loads")
    )

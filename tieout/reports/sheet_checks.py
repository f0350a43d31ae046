"""Data quality checks on landed sheets, for problems that would fail a load or go undetected by it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, count_if, expr, isnotnull, when

from tieout.functions.amounts import cents, parse_amount, parse_plain_amount
from tieout.functions.dates import parse_ambiguous_date, parse_date
from tieout.operators.intake import OK
from tieout.operators.layouts import (
    bank_layouts,
    cell,
    client_layouts,
    in_section,
    with_section_bounds,
)
from tieout.operators.overlap import overlapping
from tieout.operators.sheet_dates import (
    each_alone,
    each_alone_or_worded,
    like_the_first,
)
from tieout.operators.sheets import SHEET_ORDER, clean_bank_sheets, clean_client_sheets
from tieout.operators.sides import union_sides
from tieout.operators.skew import extent, join_by_source
from tieout.storage.scratch import materialize

# Column positions of the date and amount in the standard bank report layout.
DATE_CELL, AMOUNT_CELL = 1, 4


def find_bank_section_bounds(rows: DataFrame) -> DataFrame:
    """Report each bank sheet's section markers, the row count between the first two, and its layout status."""
    with_layout = join_by_source(
        rows.select(*SHEET_ORDER), bank_layouts(rows), "sheet_id"
    )
    by_sheet = with_layout.groupBy(
        "sheet_id", "markers", "start_pos", "end_pos", "width", "fault"
    )
    return by_sheet.agg(count_if(in_section()).alias("lines")).selectExpr(
        "sheet_id",
        "markers",
        "start_pos",
        "end_pos",
        "if(markers < 2, NULL, lines) AS line_count",
        "width",
        f"coalesce(fault, '{OK}') AS status",
    )


def build_sheet_load_report(bank_rows: DataFrame, client_rows: DataFrame) -> DataFrame:
    """Report each sheet's load status, any rejection reason, and the number of lines it inserts."""
    with overlapping(bank_rows.sparkSession) as submit:
        bank_future = submit(clean_bank_sheets, bank_rows)
        client_future = submit(clean_client_sheets, client_rows)
    validation_results = union_sides(
        bank_future.result().verdicts(), client_future.result().verdicts()
    )
    return validation_results.select(
        "side", "sheet_id", "status", "inserted", "first_bad_pos"
    )


def check_section_totals(rows: DataFrame) -> DataFrame:
    """Compare the sum of each bank section with the control total in its closing marker row."""
    section_rows = with_section_bounds(rows).filter(
        "row_pos > start_pos AND row_pos <= end_pos"
    )
    amounts = section_rows.select(
        "sheet_id",
        in_section().alias("is_line"),
        parse_amount(cell(AMOUNT_CELL)).alias("amount"),
    )
    totals = (
        amounts.withColumn("cents", cents(col("amount")))
        .groupBy("sheet_id")
        .agg(
            expr("count_if(is_line) AS line_count"),
            expr("count_if(is_line AND cents IS NULL) AS unusable"),
            expr("coalesce(sum(cents) FILTER (WHERE is_line), 0) AS line_cents"),
            expr("max(cents) FILTER (WHERE NOT is_line) AS stated_cents"),
        )
    )
    control_total = col("stated_cents")
    status = (
        when(control_total.isNull(), "no_total")
        .when(control_total == col("line_cents"), "agrees")
        .otherwise("differs")
    )
    return totals.withColumn("status", status)


def _select_section_dates(rows: DataFrame, *extra_cols: Column) -> DataFrame:
    lines = with_section_bounds(rows).filter(in_section())
    return lines.select(*SHEET_ORDER, cell(DATE_CELL).alias("date_cell"), *extra_cols)


def parse_legacy_sheet_dates(rows: DataFrame) -> DataFrame:
    """Parse each bank line's date using the legacy rule, which allows one date format per sheet."""
    return like_the_first(_select_section_dates(rows)).drop("date_cell")


def diff_legacy_rules(rows: DataFrame) -> DataFrame:
    """Return the bank lines whose date or amount parses differently under the current and legacy rules."""
    amount = cell(AMOUNT_CELL)
    amount_cols = parse_amount(amount).alias("amount"), parse_plain_amount(
        amount
    ).alias("legacy_amount")
    current = each_alone(_select_section_dates(rows, *amount_cols)).withColumnRenamed(
        "date", "new_date"
    )
    comparison = like_the_first(current).selectExpr(
        *SHEET_ORDER,
        "new_date AS date",
        "date AS legacy_date",
        "amount",
        "legacy_amount",
    )
    return comparison.filter("NOT (date <=> legacy_date AND amount <=> legacy_amount)")


def detect_sheet_date_order(rows: DataFrame) -> DataFrame:
    """Infer whether each bank sheet uses day-first numeric dates, which a load could misparse as month-first."""
    parsed_dates = rows.filter("row_pos > 0").select(
        "sheet_id", parse_ambiguous_date(cell(DATE_CELL)).alias("read")
    )
    counts = (
        parsed_dates.selectExpr(
            "sheet_id", "read.day_first AS by_day", "read.month_first AS by_month"
        )
        .groupBy("sheet_id")
        .agg(
            expr("count_if(by_day IS NOT NULL AND by_month IS NULL) AS day_first"),
            expr("count_if(by_day IS NULL AND by_month IS NOT NULL) AS month_first"),
            expr("count_if(by_day != by_month) AS ambiguous"),
        )
    )
    date_order_sql = """CASE WHEN day_first > 0 AND month_first > 0 THEN 'conflict' WHEN day_first > 0 THEN 'day_first'
                      WHEN month_first > 0 THEN 'month_first' ELSE 'unknown' END"""
    return counts.filter("day_first + month_first + ambiguous > 0").withColumn(
        "verdict", expr(date_order_sql)
    )


def _reparse_invalid_dates(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    valid_layouts = materialize(layouts).filter("fault IS NULL")
    lines = join_by_source(rows, valid_layouts, "sheet_id", spread_out=True).filter(
        in_section()
    )
    date_cells = lines.select(*SHEET_ORDER, cell("date_at").alias("cell"))
    invalid_dates = date_cells.filter(parse_date(col("cell")).isNull())
    reparsed = each_alone_or_worded(
        materialize(invalid_dates).withColumn("date_cell", col("cell"))
    ).drop("date_cell")
    sheets = reparsed.groupBy("sheet_id").agg(
        *extent(), bool_and(isnotnull("date")).alias("sheet_loads")
    )
    return join_by_source(reparsed, sheets, "sheet_id").select(
        *reparsed.columns, "sheet_loads"
    )


def build_free_form_date_report(
    bank_rows: DataFrame, client_rows: DataFrame
) -> DataFrame:
    """Apply the free-form parser to every date cell that prevents its sheet from loading.

    ``date`` stays null if that also fails. ``sheet_loads`` indicates whether the ``WORDED`` rules accept the sheet.
    """
    with overlapping(bank_rows.sparkSession) as submit:
        bank_future = submit(_reparse_invalid_dates, bank_rows, bank_layouts(bank_rows))
        client_future = submit(
            _reparse_invalid_dates, client_rows, client_layouts(client_rows)
        )
    return union_sides(bank_future.result(), client_future.result())

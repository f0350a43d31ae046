"""Detect the data range and column positions of each sheet.

Sheets arrive as rows of ``sheet_id``, ``row_pos`` and ``cells``; row 0 is the header. A layout is one small row
per sheet: the exclusive bounds of its lines (``start_pos``, ``end_pos``), the 1-based index of each column
(``date_at`` and so on), and the validation error (``fault``) that prevents loading, if any. Layouts are aggregated
in a single scan, so no sheet is ever collected into one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from tieout.functions.text import column_names, last_position
from tieout.operators.rules import CURRENT, ParsingRules
from tieout.operators.skew import BLOCK_ROWS, extent, join_by_source
from tieout.schemas import LABEL_COLUMNS, LINE_COLUMNS

# First-cell values that mark the start and end of the section to extract from a bank report.
MARKERS = ("Plus Unreconciled Statement Lines", "Total Unreconciled Statement Lines")
# Default bank report columns, left to right. A custom column list must include these names.
BANK_COLUMNS = ("date", "unnamed1", "transaction", "amount")


def cell(index: int | str, array_col: str = "cells") -> Column:
    """Return the cell at a 1-based index, given as an integer or a column name; null if there is no such cell."""
    return try_element_at(array_col, lit(index) if isinstance(index, int) else index)


def in_section() -> Column:
    return expr("coalesce(row_pos > start_pos AND row_pos < end_pos, false)")


def _summarize_rows(rows: DataFrame, *exprs: Column) -> DataFrame:
    """Select each row's identifiers and ``exprs``, along with any ``problem`` reported by the file reader."""
    read_error = (
        col("problem") if "problem" in rows.columns else lit(None).cast("string")
    )
    return rows.select("sheet_id", "row_pos", read_error.alias("problem"), *exprs)


def _first_two(positions: Column) -> Column:
    return F.slice(sort_array(positions), 1, 2).alias("first_two")


def _is_missing_any(names: Column, required_cols: Sequence[str]) -> Column:
    return size(array_except(lit(list(required_cols)), names)) > 0


def section_bounds(rows: DataFrame) -> DataFrame:
    """Return each bank sheet's marker count (``markers``), first two marker positions and ``width``."""
    is_marker = (col("row_pos") > 0) & cell(1).isin(*MARKERS)
    row_summary_df = _summarize_rows(
        rows,
        when(is_marker, col("row_pos")).alias("marker"),
        size("cells").alias("width"),
    )
    # Collect markers per block first, so the lists stay small even if every row of a sheet is a marker.
    block_stats_df = row_summary_df.groupBy(
        "sheet_id", expr(f"row_pos div {BLOCK_ROWS}").alias("block")
    ).agg(
        *extent(),
        count("marker").alias("markers"),
        _first_two(collect_list("marker")),
        *(F.max(name).alias(name) for name in ("width", "problem")),
    )
    sheet_stats_df = block_stats_df.groupBy("sheet_id").agg(
        F.min("first_pos").alias("first_pos"),
        F.sum("markers").alias("markers"),
        _first_two(flatten(collect_list("first_two"))),
        *(F.max(name).alias(name) for name in ("last_pos", "width", "problem")),
    )
    return sheet_stats_df.withColumns(
        {"start_pos": get("first_two", 0), "end_pos": get("first_two", 1)}
    ).drop("first_two")


def with_section_bounds(rows: DataFrame) -> DataFrame:
    """Join each bank sheet row to the `section_bounds` of its sheet."""
    return join_by_source(
        rows.drop("problem"), section_bounds(rows), "sheet_id", spread_out=True
    )


def bank_layouts(
    rows: DataFrame, columns: Sequence[str] | DataFrame = BANK_COLUMNS
) -> DataFrame:
    """Return the layout of each bank sheet, using positional column names supplied by the caller.

    ``columns`` is either one list for all sheets or a DataFrame of ``sheet_id`` and ``cols``.
    """
    bounds_df = section_bounds(rows)
    names = col("cols")
    if isinstance(columns, DataFrame):
        sheets_df = bounds_df.join(
            columns.select("sheet_id", "cols"), "sheet_id", "left"
        )
    else:
        sheets_df = bounds_df.withColumn("cols", lit(list(columns)))
    layout_error = (
        when(col("markers") < 2, "no_markers")
        .when(names.isNull(), "no_column_names")
        .when(size(names) != col("width"), "bad_width")
        .when(
            size(array_distinct(array_compact(names))) != size(names),
            "bad_column_names",
        )
        .when(_is_missing_any(names, BANK_COLUMNS), "missing_column")
    )
    return sheets_df.withColumns(
        {
            "fault": coalesce("problem", layout_error),
            "date_at": last_position(names, "date"),
            "description_at": coalesce(
                last_position(names, "description"), last_position(names, "transaction")
            ),
            "amount_at": last_position(names, "amount"),
            "description_is_text_only": ~array_contains(names, "description"),
        }
    ).drop("problem", "cols")


def client_layouts(rows: DataFrame, rules: ParsingRules = CURRENT) -> DataFrame:
    """Return the layout of each client sheet from its header. Duplicate names resolve to the last column."""
    sheets_df = (
        _summarize_rows(rows, expr("if(row_pos = 0, cells, NULL) AS header"))
        .groupBy("sheet_id")
        .agg(
            *extent(), F.max("problem").alias("problem"), F.max("header").alias("names")
        )
        .withColumn("names", column_names(col("names")))
    )
    names = col("names")
    all_cols = (*LINE_COLUMNS, *LABEL_COLUMNS)
    required_cols = all_cols if rules.strict_headers else LINE_COLUMNS
    layout_error = when(
        names.isNull() | _is_missing_any(names, required_cols), "missing_column"
    )
    if rules.strict_headers:
        key_cols = F.filter(names, lambda name: name.isin(*LINE_COLUMNS))
        layout_error = layout_error.when(
            size(key_cols) > len(LINE_COLUMNS), "repeated_column"
        )
    return sheets_df.withColumns(
        {
            "fault": coalesce("problem", layout_error),
            "start_pos": lit(0),
            "end_pos": col("last_pos").cast("long") + 1,
            **{f"{name}_at": last_position(names, name) for name in all_cols},
            "description_is_text_only": lit(False),
        }
    ).drop("problem", "names")


def header_columns(rows: DataFrame) -> DataFrame:
    """Return one row per client header cell with its ``name``. ``wins`` flags the last occurrence of each name."""
    headers_df = rows.filter("row_pos = 0").withColumn(
        "names", column_names(col("cells"))
    )
    names = col("names")
    is_last_occurrence = transform(
        names, lambda name, index: last_position(names, name) == index + 1
    )
    header_entries = posexplode(arrays_zip("cells", "names", "wins")).alias(
        "col_pos", "entry"
    )
    return (
        headers_df.withColumn("wins", is_last_occurrence)
        .select("sheet_id", header_entries)
        .selectExpr(
            "sheet_id",
            "col_pos",
            "entry.cells AS header",
            "entry.names AS name",
            "entry.wins",
        )
    )

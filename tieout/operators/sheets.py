"""Clean and validate sheets in bulk. A single unparseable date rejects the whole sheet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from tieout.functions.dates import date_of_number, date_or_placeholder
from tieout.functions.text import optional_text, required_text
from tieout.operators.intake import BAD_DATE, OK, Intake
from tieout.operators.layouts import (
    BANK_COLUMNS,
    bank_layouts,
    cell,
    client_layouts,
    in_section,
)
from tieout.operators.rules import CURRENT, ParsingRules
from tieout.operators.skew import extent, join_by_source
from tieout.schemas import LABEL_COLUMNS
from tieout.storage.scratch import materialize

SHEET_ORDER = ("sheet_id", "row_pos")


@dataclass(frozen=True)
class CleanedSheets:
    """Cleaned sheets, materialised so that their cells are parsed only once.

    ``rows`` holds every ``in_section`` row, plus each sheet's first row so that every sheet is reported.
    ``fault`` is the sheet-level validation error. Raw ``cells`` are retained for rows that cannot be loaded.
    """

    rows: DataFrame

    def lines(self) -> DataFrame:
        """Return the lines of sheets with a valid layout. Unparseable dates are null."""
        return self.rows.filter("in_section AND fault IS NULL").drop(
            "in_section", "fault", "cells"
        )

    def bad_rows(self) -> DataFrame:
        """Return the rows that cannot be loaded, with their raw ``cells`` and the rejection ``reason``."""
        invalid_df = self.rows.filter(
            "in_section AND (fault IS NOT NULL OR date IS NULL)"
        )
        return invalid_df.select(
            *SHEET_ORDER, "cells", coalesce("fault", lit(BAD_DATE)).alias("reason")
        )

    def verdicts(self) -> DataFrame:
        """Return each sheet's ``status``, ``inserted`` line count (0 if rejected) and first invalid date position."""
        is_line = F.expr("in_section AND fault IS NULL")
        sheet_stats_df = self.rows.groupBy("sheet_id", "fault").agg(
            *extent(),
            count_if(is_line).alias("lines"),
            F.min(when(is_line & isnull("date"), col("row_pos"))).alias(
                "first_bad_pos"
            ),
        )
        status = coalesce("fault", when(isnotnull("first_bad_pos"), BAD_DATE), lit(OK))
        inserted_count = when(status == OK, col("lines")).otherwise(0)
        return sheet_stats_df.withColumns(
            {"status": status, "inserted": inserted_count}
        ).drop("fault", "lines")

    def dry_run(self) -> DataFrame:
        """Preview lines as they would be stored, with ``'NaT'`` for invalid dates. ``sheet_ok`` flags loadable sheets."""
        lines = self.lines().withColumn("date", date_or_placeholder("date"))
        with_status_df = join_by_source(lines, self.verdicts(), "sheet_id")
        return with_status_df.select(
            *lines.columns, (col("status") == OK).alias("sheet_ok")
        )

    def intake(self) -> Intake:
        return Intake("sheet", "sheet_id", self.lines(), self.verdicts())


def _extract_named_cells(
    rows: DataFrame, layouts_df: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Extract the required cells into named string columns, normalising typed cells for the text parsers."""
    date = when(col("in_section"), cell("date_at"))
    description = cell("description_at")
    amount = cell("amount_at")
    cell_exprs = {"date_cell": date, "description": description, "amount": amount}
    if "kinds" in rows.columns:
        is_numeric_date = cell("date_at", "kinds") == "number"
        is_valid_description = (cell("description_at", "kinds") == "text") | ~col(
            "description_is_text_only"
        )
        bool_as_digit = (amount == "True").cast("int").cast("string")
        cell_exprs = {
            "date_cell": when(~is_numeric_date, date),
            "date_number": when(is_numeric_date, date),
            "description": when(is_valid_description, description),
            "amount": when(
                cell("amount_at", "kinds") == "boolean", bool_as_digit
            ).otherwise(amount),
        }
    with_layout_df = join_by_source(
        rows.drop("problem"), layouts_df, "sheet_id", spread_out=True
    )
    filtered_df = with_layout_df.withColumn("in_section", in_section()).filter(
        "in_section OR row_pos = first_pos"
    )
    cell_exprs |= {name: cell(f"{name}_at") for name in labels}
    passthrough_cols = (
        *SHEET_ORDER,
        "in_section",
        "fault",
        "cells",
        *(f"{name}_at" for name in labels),
    )
    return filtered_df.select(
        *passthrough_cols, *(expr.alias(name) for name, expr in cell_exprs.items())
    )


def _clean_sheets(
    rows: DataFrame,
    layouts_df: DataFrame,
    rules: ParsingRules,
    labels: Sequence[str] = (),
) -> CleanedSheets:
    extracted_df = rules.read_dates(_extract_named_cells(rows, layouts_df, labels))
    date = col("date")
    if "date_number" in extracted_df.columns:
        date = coalesce(date, date_of_number(col("date_number")))

    def parse_label(name: str) -> Column:
        return (
            when(isnotnull(f"{name}_at"), optional_text(col(name)))
            if rules.clean_labels
            else col(name)
        )

    cleaned_df = extracted_df.select(
        *SHEET_ORDER,
        date.alias("date"),
        required_text(col("description")).alias("description"),
        rules.read_amount(col("amount")).alias("amount"),
        *(parse_label(name).alias(name) for name in labels),
        "in_section",
        "fault",
        "cells",
    )
    cells_if_invalid = F.expr("if(fault IS NOT NULL OR date IS NULL, cells, NULL)")
    return CleanedSheets(materialize(cleaned_df.withColumn("cells", cells_if_invalid)))


def clean_bank_sheets(
    rows: DataFrame,
    rules: ParsingRules = CURRENT,
    columns: Sequence[str] | DataFrame = BANK_COLUMNS,
) -> CleanedSheets:
    """Extract and clean the lines between the first two markers of each bank report."""
    return _clean_sheets(rows, bank_layouts(rows, columns), rules)


def clean_client_sheets(
    rows: DataFrame, rules: ParsingRules = CURRENT
) -> CleanedSheets:
    """Resolve each client sheet's columns from its header and clean the data rows."""
    return _clean_sheets(rows, client_layouts(rows, rules), rules, LABEL_COLUMNS)


CLEANER_BY_SIDE = {"bank": clean_bank_sheets, "client": clean_client_sheets}

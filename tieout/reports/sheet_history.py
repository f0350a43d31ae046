"""Reports that track changes across an account's successive sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    expr,
    lit,
    max_by,
    size,
    sort_array,
    struct,
)

from tieout.functions.digests import serialize_cells, set_fingerprint
from tieout.functions.text import column_names
from tieout.operators.dedupe import lines_with_valid_key
from tieout.operators.intake import OK
from tieout.operators.sheets import clean_bank_sheets
from tieout.operators.sides import union_sides
from tieout.operators.skew import KeySkew, join_by_source
from tieout.operators.windows import (
    group_lead,
    group_total,
    apply_window_functions,
    group_row_number,
    group_lag,
)
from tieout.schemas import LINE_COLUMNS
from tieout.storage.scratch import materialize


def _get_sheet_accounts(sheet_loads: DataFrame) -> DataFrame:
    return sheet_loads.filter("account IS NOT NULL").select("sheet_id", "account")


def detect_header_drift(client_rows: DataFrame, sheet_loads: DataFrame) -> DataFrame:
    """Find client sheets whose columns differ from those of the account's previous sheet."""
    headers = client_rows.filter("row_pos = 0").select(
        "sheet_id", column_names(col("cells")).alias("names")
    )
    sheets = materialize(headers.join(_get_sheet_accounts(sheet_loads), "sheet_id"))
    previous_header = group_lag(struct("sheet_id", "names"), "sheet_id")
    with_previous = apply_window_functions(
        sheets,
        KeySkew.measure(sheets, ["account"]),
        ["sheet_id"],
        before=previous_header,
    )
    return with_previous.filter("names != before.names").select(
        "sheet_id",
        "account",
        col("before.sheet_id").alias("previous_sheet_id"),
        sort_array(array_except("names", "before.names")).alias("added"),
        sort_array(array_except("before.names", "names")).alias("removed"),
        (size(array_except(lit(list(LINE_COLUMNS)), "names")) == 0).alias("loadable"),
    )


def find_duplicate_sheets(bank_rows: DataFrame, client_rows: DataFrame) -> DataFrame:
    """Find exact duplicates of an earlier sheet on the same side, each with the id of the first occurrence."""
    rows = union_sides(bank_rows, client_rows)
    sheet_skew = KeySkew.measure(rows, ["sheet_id", "side"])
    ranked = apply_window_functions(
        rows, sheet_skew, ["row_pos"], rank=group_row_number()
    ).withColumn("cells", serialize_cells("cells"))
    sheets = materialize(
        ranked.groupBy("side", "sheet_id").agg(
            set_fingerprint("rank", "cells").alias("fingerprint"),
            count("*").alias("row_count"),
        )
    )
    fingerprint_skew = KeySkew.measure(sheets, ["fingerprint", "side", "row_count"])
    with_original = apply_window_functions(
        sheets,
        fingerprint_skew,
        ["sheet_id"],
        original_id=group_total(F.min, col("sheet_id")),
    )
    return with_original.filter("original_id < sheet_id").select(
        "side", "sheet_id", "original_id", "row_count"
    )


def build_open_line_history(bank_rows: DataFrame, sheet_loads: DataFrame) -> DataFrame:
    """Track each unreconciled line across its account's accepted reports until it no longer appears."""
    cleaned = clean_bank_sheets(bank_rows)
    accepted = (
        cleaned.verdicts()
        .filter(col("status") == OK)
        .select("sheet_id", "first_pos", "last_pos")
    )
    reports = materialize(accepted.join(_get_sheet_accounts(sheet_loads), "sheet_id"))
    ranked_reports = apply_window_functions(
        reports,
        KeySkew.measure(reports, ["account"]),
        ["sheet_id"],
        turn=group_row_number(),
        next_sheet_id=group_lead(col("sheet_id"), "sheet_id"),
    )
    report_lines = join_by_source(
        lines_with_valid_key(cleaned.lines()), ranked_reports, "sheet_id"
    )
    distinct_lines = report_lines.select(
        "account", *LINE_COLUMNS, "sheet_id", "turn", "next_sheet_id"
    ).distinct()
    return distinct_lines.groupBy("account", *LINE_COLUMNS).agg(
        F.min("sheet_id").alias("first_sheet_id"),
        F.max("sheet_id").alias("last_sheet_id"),
        count("*").alias("times_listed"),
        max_by("next_sheet_id", "sheet_id").alias("cleared_sheet_id"),
        expr("count(*) < max(turn) - min(turn) + 1").alias("reopened"),
    )

"""Classify the columns of client sheets by their values, for sheets with unrecognized headers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    posexplode,
    row_number,
    unix_date,
    when,
)

from tieout.functions.amounts import AMOUNT_LIMIT, parse_amount
from tieout.functions.dates import timestamp_ntz_literal, parse_date
from tieout.functions.text import INVOICE_REFERENCE_PATTERN, strip
from tieout.learning.logistic import fit_logistic
from tieout.operators.layouts import header_columns
from tieout.schemas import LABEL_COLUMNS, LINE_COLUMNS
from tieout.storage.scratch import materialize

ROLES = (*LINE_COLUMNS, *LABEL_COLUMNS)
OTHER = "other"
# Sheets with fewer data rows than this are too small to profile reliably.
MIN_LINES = 5

# Features of a non-null cell. Each is averaged over a column's cells to build the column profile.
_CELL_FEATURES = {
    "is_date": "day IS NOT NULL AND number IS NULL",
    "may_be_date": "day IS NOT NULL",
    "is_number": "number IS NOT NULL AND day IS NULL",
    "is_negative": "number < 0",
    "has_fraction": "number != rint(number)",
    "is_numbered_text": r"text RLIKE r'\A[0-9]+ \p{L}' AND day IS NULL",
    "has_no_digit": "text NOT RLIKE '[0-9]'",
    "cites_invoice": f"text RLIKE '{INVOICE_REFERENCE_PATTERN}' AND number IS NULL",
    "is_in_capitals": r"text RLIKE r'\A\P{Ll}*\p{Lu}{4}'",
    "has_several_words": "contains(text, ' ') AND day IS NULL",
    "length_class": "floor(log2(length(text)))",
}
# These distinguish columns of the same type within a sheet, such as booking date vs. due date, or amount vs. tax.
_RANK_FEATURES = {
    "has_earliest_dates": "if(may_be_date > 0.5, -mean_day, NULL)",
    "has_largest_numbers": "if(is_number > 0.5, mean_size, NULL)",
    "has_longest_texts": "if(has_several_words > 0.5, mean_length, NULL)",
}
_FEATURES = ("filled", *_CELL_FEATURES, *_RANK_FEATURES)


def _aggregate_cell_features(lines_df: DataFrame) -> DataFrame:
    """Return the mean of each of `_CELL_FEATURES` for every column with at least one non-null cell."""
    cells_df = lines_df.select(
        "sheet_id", posexplode("cells").alias("col_pos", "cell")
    ).filter("cell IS NOT NULL")
    parsed_df = cells_df.select(
        "sheet_id",
        "col_pos",
        strip(col("cell")).alias("text"),
        unix_date(parse_date(col("cell")).cast("date")).alias("day"),
        parse_amount(col("cell")).alias("number"),
    )
    return parsed_df.groupBy("sheet_id", "col_pos").agg(
        F.expr("count_if(text != '') AS filled_cells"),
        F.expr("avg(day) AS mean_day"),
        F.expr(
            f"avg(floor(100 * log1p(abs(number)))) FILTER (WHERE abs(number) < {AMOUNT_LIMIT}) AS mean_size"
        ),
        F.expr("avg(length(text)) AS mean_length"),
        *(
            F.expr(f"avg(coalesce(double({expr}), 0)) AS {name}")
            for name, expr in _CELL_FEATURES.items()
        ),
    )


def profile_columns(rows_df: DataFrame) -> DataFrame:
    """Return each column's features and header-derived ``label``, for sheets with at least `MIN_LINES` data rows."""
    lines_df = rows_df.filter("row_pos > 0")
    line_counts_df = (
        lines_df.groupBy("sheet_id")
        .agg(count("*").alias("lines"))
        .filter(col("lines") >= MIN_LINES)
    )
    label = when(col("wins") & col("name").isin(*ROLES), col("name")).otherwise(OTHER)
    columns_df = (
        header_columns(rows_df)
        .select("sheet_id", "col_pos", label.alias("label"))
        .join(line_counts_df, "sheet_id")
    )
    # Each window partition is small: one row per column of a single sheet.
    rank_exprs = (
        f"coalesce(double({expr} = max({expr}) OVER (PARTITION BY sheet_id)), 0) AS {name}"
        for name, expr in _RANK_FEATURES.items()
    )
    return columns_df.join(
        _aggregate_cell_features(lines_df), ["sheet_id", "col_pos"], "left"
    ).selectExpr(
        "sheet_id",
        "col_pos",
        "label",
        "coalesce(filled_cells / lines, 0) AS filled",
        *(f"coalesce({name}, 0) AS {name}" for name in _CELL_FEATURES),
        *rank_exprs,
    )


def infer_column_roles(
    rows_df: DataFrame, sheet_loads_df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on sheets received before the cutoff, and predict a ``role`` for each column of the remaining sheets.

    If several columns in a sheet get the same role, the most confident one keeps it and the rest become `OTHER`.
    """
    sheet_splits_df = sheet_loads_df.select(
        "sheet_id", (col("received_at") < timestamp_ntz_literal(cutoff)).alias("is_old")
    )
    features_df = materialize(
        profile_columns(rows_df).join(sheet_splits_df, "sheet_id")
    )
    model = fit_logistic(features_df.filter("is_old"), _FEATURES, "label")
    inference_df = features_df.filter("NOT is_old")
    if model is None:
        return inference_df.select("sheet_id", "col_pos", lit(OTHER).alias("role"))
    predictions_df = inference_df.withColumn("ranking", model.ranking()).selectExpr(
        "sheet_id",
        "col_pos",
        "ranking[0].label AS role",
        "ranking[0].margin - ranking[1].margin AS lead",
    )
    rank = row_number().over(
        Window.partitionBy("sheet_id", "role").orderBy(desc("lead"), "col_pos")
    )
    return predictions_df.select(
        "sheet_id",
        "col_pos",
        when(rank == 1, col("role")).otherwise(OTHER).alias("role"),
    )

"""Date parsing strategies: parse each cell independently, or infer the format from the rest of the sheet.

Each parser takes rows of ``sheet_id``, ``row_pos`` and ``date_cell``, and adds ``date``, which is null if unparseable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, min_by, when

from tieout.functions import dates
from tieout.functions.worded_dates import normalize_worded_date
from tieout.operators.skew import extent, join_by_source
from tieout.storage.scratch import materialize


def each_alone(rows: DataFrame) -> DataFrame:
    """Parse each cell using the supported formats, preferring month-first when that gives a valid date."""
    return rows.withColumn("date", dates.parse_date(col("date_cell")))


def each_alone_or_worded(rows: DataFrame) -> DataFrame:
    """Parse each cell using the supported formats, falling back to free-form parsing."""
    return each_alone(
        rows.withColumn("date_cell", normalize_worded_date(col("date_cell")))
    )


def _with_sheet_aggregate(rows: DataFrame, agg_expr: Column) -> DataFrame:
    """Compute ``agg_expr`` per sheet and join it back to every row as ``trait``."""
    rows = materialize(rows)
    sheet_stats_df = rows.groupBy("sheet_id").agg(*extent(), agg_expr.alias("trait"))
    return join_by_source(rows, sheet_stats_df, "sheet_id", spread_out=True).drop(
        "first_pos", "last_pos"
    )


def like_the_first(rows: DataFrame) -> DataFrame:
    """Parse dates using only the format of the sheet's first non-null date cell."""
    date_cell = col("date_cell")
    with_style_df = _with_sheet_aggregate(
        rows,
        dates.detect_date_style(
            min_by(date_cell, when(date_cell.isNotNull(), col("row_pos")))
        ),
    )
    return with_style_df.withColumn(
        "date", dates.parse_date_in_style(date_cell, col("trait"))
    ).drop("trait")


def day_first_where_evident(rows: DataFrame) -> DataFrame:
    """Parse a sheet as day-first if at least one date is unambiguously day-first and none is unambiguously month-first."""
    date_cell = col("date_cell")
    candidates = dates.parse_ambiguous_date(date_cell)
    valid_day_first = candidates["day_first"].isNotNull()
    valid_month_first = candidates["month_first"].isNotNull()
    flagged_df = _with_sheet_aggregate(
        rows,
        bool_or(valid_day_first & ~valid_month_first)
        & ~bool_or(valid_month_first & ~valid_day_first),
    )
    date = coalesce(
        when(col("trait"), dates.parse_day_first(date_cell)),
        dates.parse_date(date_cell),
    )
    return flagged_df.withColumn("date", date).drop("trait")

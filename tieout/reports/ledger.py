"""Totals, profiles and outliers of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, when

from tieout.functions.amounts import is_finite, normalize_amount_key
from tieout.functions.dates import extract_year_month
from tieout.functions.text import has_text, text_or_null
from tieout.operators.sides import union_sides, sum_cents_where, current_lines
from tieout.operators.skew import KeySkew
from tieout.operators.windows import group_total, apply_window_functions, running_sum
from tieout.storage.scratch import materialize


def compute_coding_totals(client: DataFrame) -> DataFrame:
    """Sum inflows and outflows by month and coding, with subtotals for each and a grand total."""
    lines = current_lines(client)
    grouped = lines.groupBy(
        extract_year_month("date").alias("month"),
        text_or_null(col("counterpart_coding")).alias("coding"),
    )
    base_totals = grouped.agg(
        F.count("*").alias("line_count"),
        sum_cents_where(col("cents") > 0).alias("in_cents"),
        sum_cents_where(col("cents") < 0).alias("out_cents"),
    )
    measures = ("line_count", "in_cents", "out_cents")
    level = expr(
        "array('month_coding', 'month', 'coding', 'total')[int(grouping_id())]"
    )
    totals = base_totals.cube("month", "coding").agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in measures)
    )
    return totals.select("level", "month", "coding", *measures)


def build_monthly_profile(bank: DataFrame, client: DataFrame) -> DataFrame:
    """Profile row counts, duplicates, missing values and amount ranges per table and month."""
    key_counts = (
        union_sides(bank, client)
        .groupBy(
            "side",
            "date",
            "description",
            normalize_amount_key("amount").alias("amount"),
        )
        .count()
    )
    row_count = col("count")
    amount = col("amount")

    def count_rows_where(condition):
        return F.sum(when(condition, row_count).otherwise(0))

    return key_counts.groupBy("side", extract_year_month("date").alias("month")).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(amount.isNull(), row_count).otherwise(1)).alias("kept_rows"),
        count_rows_where(amount.isNull()).alias("null_amounts"),
        count_rows_where(~has_text(col("description"))).alias("missing_descriptions"),
        count_rows_where(~is_finite(amount)).alias("infinite_amounts"),
        F.min(when(is_finite(amount), amount)).alias("min_amount"),
        F.max(when(is_finite(amount), amount)).alias("max_amount"),
        F.max(length("description")).alias("longest_description"),
    )


def _compute_lower_medians(
    histogram: DataFrame, skew: KeySkew, value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's exact lower median and ``total`` row count from a ``count`` per distinct value."""
    count = col("count")
    cumulative = apply_window_functions(
        histogram,
        skew,
        [value_col],
        up_to=running_sum(count),
        total=group_total(F.sum, count),
    )
    median_rows = cumulative.filter(
        "2 * up_to >= total AND 2 * (up_to - count) < total"
    )
    return median_rows.select(*skew.keys, col(value_col).alias(output_col), "total")


def find_amount_outliers(
    client: DataFrame, min_lines: int = 20, mad_threshold: int = 10
) -> DataFrame:
    """Find absolute amounts more than ``mad_threshold`` median absolute deviations from the counterparty's median."""
    named_lines = current_lines(client).filter(has_text(col("talos_name")))
    lines = materialize(
        named_lines.selectExpr("id", "talos_name", "cents", "abs(cents) AS size")
    )
    skew = KeySkew.measure(lines, ["talos_name"])
    amount_counts = lines.groupBy("talos_name", "size").count()
    medians = (
        _compute_lower_medians(amount_counts, skew, "size", "median_cents")
        .filter(col("total") >= min_lines)
        .drop("total")
    )
    deviations = materialize(
        skew.join(lines, medians).withColumn(
            "deviation", expr("abs(size - median_cents)")
        )
    )
    deviation_counts = deviations.groupBy("talos_name", "deviation").count()
    median_deviations = _compute_lower_medians(
        deviation_counts, skew, "deviation", "spread_cents"
    ).filter("spread_cents > 0")
    outliers = skew.join(deviations, median_deviations).filter(
        col("deviation") > mad_threshold * col("spread_cents")
    )
    return outliers.select("id", "talos_name", "cents", "median_cents", "spread_cents")

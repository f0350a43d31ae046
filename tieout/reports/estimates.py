"""Approximate statistics from mergeable sketches, for monitoring tables that are too large to profile exactly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from tieout.functions.amounts import is_finite
from tieout.functions.dates import extract_year_month
from tieout.operators.dedupe import lines_with_valid_key
from tieout.operators.sides import union_sides
from tieout.schemas import LINE_KEY
from tieout.session import get_task_count

# 2**14 hashes per sketch: exact up to that many keys, with a standard error of 0.8% beyond.
_THETA_SIZE_LOG2 = 14
# The quantile rank error is at most 0.1% of a group's row count.
_QUANTILE_ACCURACY = 1000


def estimate_key_counts(bank: DataFrame, client: DataFrame) -> DataFrame:
    """Count rows and estimate distinct keys per table and month. Table-level totals have a null month.

    A theta sketch retains the smallest hashes, so the estimate is unaffected by row order or by
    duplicate lines.
    """
    key_sketch = theta_sketch_agg(xxhash64(*LINE_KEY), _THETA_SIZE_LOG2)
    by_month = lines_with_valid_key(union_sides(bank, client)).groupBy(
        "side", extract_year_month("date").alias("month")
    )
    sketches = by_month.agg(count("*").alias("rows"), key_sketch.alias("keys"))
    return sketches.groupingSets([["side", "month"], ["side"]], "side", "month").agg(
        F.sum("rows").alias("row_count"),
        theta_sketch_estimate(theta_union_agg("keys", _THETA_SIZE_LOG2)).alias(
            "distinct_keys"
        ),
    )


def estimate_amount_quantiles(bank: DataFrame, client: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of finite amounts over distinct lines, per table and month."""
    lines = (
        lines_with_valid_key(union_sides(bank, client))
        .filter(is_finite("amount"))
        .select("side", *LINE_KEY)
        .distinct()
    )
    quantiles = percentile_approx("amount", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
    by_month = lines.groupBy("side", extract_year_month("date").alias("month"))
    return by_month.agg(
        count("*").alias("line_count"), quantiles.alias("found")
    ).selectExpr(
        "side",
        "month",
        "line_count",
        "found[0] AS p05",
        "found[1] AS p50",
        "found[2] AS p95",
    )


def estimate_frequent_descriptions(
    df: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find all descriptions with relative frequency at least ``min_support``, and none below half that, in one pass.

    The sketch is sized to keep the error below 25% of ``min_support``, and the cutoff is 75% of ``min_support``.
    """
    max_items_tracked = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    # Merge the sketches in two stages, so that no task receives one from every input partition.
    num_merge_groups = math.isqrt(get_task_count(df.sparkSession)) + 1
    partial_sketches = (
        df.withColumn("merger", spark_partition_id() % num_merge_groups)
        .groupBy("merger")
        .agg(
            count("*").alias("rows"),
            expr(
                f"approx_top_k_accumulate(description, {max_items_tracked}) AS sketch"
            ),
        )
    )
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    top_items = merged_sketch.selectExpr(
        "rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    return top_items.filter(
        col("count") >= 0.75 * min_support * col("rows")
    ).selectExpr("item AS description", "count AS est_rows")

"""Skew-tolerant window functions.

A standard window processes each group in a single task. Here, skewed groups are split into range slices along
the sort order. The window is evaluated per slice, then combined with cross-slice state (such as the sum of the
preceding slices) from a summary with one row per slice. If no group is skewed, the plan is a standard window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tieout.operators.skew import KeySkew, get_split_count


@dataclass(frozen=True)
class SplitWindow:
    """A window function decomposed into per-slice and cross-slice steps."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Column
    across_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> SplitWindow:
    """Return the cumulative sum of a non-null value within each group, including the current row."""
    return SplitWindow(
        lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        F.sum(value),
        lambda slice_sum, window: F.sum(slice_sum).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda local_sum, preceding_sum: local_sum + coalesce(preceding_sum, lit(0)),
    )


def running_max(value: Column) -> SplitWindow:
    """Return the cumulative maximum within each group, including the current row."""
    return SplitWindow(
        lambda window: F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        F.max(value),
        lambda slice_max, window: F.max(slice_max).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        greatest,
    )


def group_row_number() -> SplitWindow:
    """Return the 1-based row number within each group."""
    return running_sum(lit(1))


def group_total(
    agg_func: Callable[[Column | str], Column], value: Column
) -> SplitWindow:
    """Aggregate a value over the whole group with ``F.sum``, ``F.min`` or ``F.max``."""
    return SplitWindow(
        lambda window: agg_func(value).over(_unbounded_frame(window)),
        agg_func(value),
        lambda slice_total, window: agg_func(slice_total).over(
            _unbounded_frame(window)
        ),
        lambda local_total, overall_total: coalesce(overall_total, local_total),
    )


def group_size() -> SplitWindow:
    return group_total(F.sum, lit(1))


def group_lag(value: Column, order: str) -> SplitWindow:
    """Return the previous row's value, or null for the first row of a group. ``value`` must be non-null."""
    return SplitWindow(
        lambda window: lag(value).over(window),
        max_by(value, order),
        lambda last_value, window: lag(last_value).over(window),
        coalesce,
    )


def group_lead(value: Column, order: str) -> SplitWindow:
    """Return the next row's value, or null for the last row of a group. ``value`` must be non-null."""
    return SplitWindow(
        lambda window: lead(value).over(window),
        min_by(value, order),
        lambda first_value, window: lead(first_value).over(window),
        coalesce,
    )


def _with_slices(rows: DataFrame, skew: KeySkew, order: Sequence[str]) -> DataFrame:
    """Add ``_slice``, which is non-decreasing in sort order within a skewed group and null for other groups."""
    *leading_cols, last_col = order
    ranked = rows.withColumn("_rank", col(last_col).cast("double"))
    num_slices = get_split_count(rows.sparkSession)
    sample = ranked.filter(skew.is_heavy).sample(skew.sample_fraction, seed=0)
    quantiles = sample.approxQuantile(
        "_rank", [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    )
    splits = [-math.inf, *sorted({0.0, *quantiles}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="_rank", outputCol="_bucket"
    ).transform(ranked)
    slice_key = struct(*leading_cols, col("_bucket").cast("int").alias("bucket"))
    return bucketed.withColumn("_slice", when(skew.is_heavy, slice_key)).drop(
        "_rank", "_bucket"
    )


def apply_window_functions(
    rows: DataFrame, skew: KeySkew, order: Sequence[str], **functions: SplitWindow
) -> DataFrame:
    """Add one window column per keyword argument, partitioned by ``skew.keys`` and ordered by ``order``.

    The key and order columns must be non-null. The last order column must be numeric, and any preceding ones must
    have low cardinality.
    """

    def apply_windows(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return df.withColumns(
            {
                name: function.within_slice(window)
                for name, function in functions.items()
            }
        )

    if not skew.heavy:
        return apply_windows(rows, *skew.keys)

    slice_keys = [*skew.keys, "_slice"]
    sliced = _with_slices(rows, skew, order)
    slice_window = Window.partitionBy(*skew.keys).orderBy("_slice")
    slice_state = (
        sliced.filter(skew.is_heavy)
        .groupBy(*slice_keys)
        .agg(
            *(
                function.slice_summary.alias(name)
                for name, function in functions.items()
            )
        )
        .withColumns(
            {
                f"_{name}": function.across_slices(name, slice_window)
                for name, function in functions.items()
            }
        )
        .drop(*functions)
    )
    combined = (
        function.combine(col(name), col(f"_{name}")).alias(name)
        for name, function in functions.items()
    )
    return (
        apply_windows(sliced, *slice_keys)
        .join(slice_state, slice_keys, "left")
        .select(*rows.columns, *combined)
    )

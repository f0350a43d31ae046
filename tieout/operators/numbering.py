"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned, sorted and materialised, so the partitions stay stable if executors are lost.
Each partition then needs only the total of the preceding partitions: one offset per shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tieout.storage.scratch import materialize


def _range_partition_and_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort and materialise rows, adding the partition id (``_range``) and a consecutive id within it (``_serial``)."""
    position_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(rows.orderBy(*order).withColumns(position_cols))


def _lookup_by_range(offsets: dict[int, int]) -> Column:
    literals = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return expr(f"array({literals})[_range]")


def number_rows(
    rows: DataFrame, order: Sequence[str], start: int = 1, output_col: str = "id"
) -> DataFrame:
    """Assign consecutive row numbers from ``start``. The ``order`` columns must uniquely identify each row."""
    sorted_df = _range_partition_and_sort(rows, order)
    offsets = {}
    for partition_id, row_count, first_serial in sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    ):
        offsets[partition_id] = start - first_serial
        start += row_count
    return sorted_df.withColumn(
        output_col, col("_serial") + _lookup_by_range(offsets)
    ).drop("_range", "_serial")


def running_totals(
    rows: DataFrame, order: Sequence[str], **value_cols: str
) -> DataFrame:
    """Add inclusive cumulative sums. Each keyword maps an output column name to the integer column to sum."""
    sorted_df = _range_partition_and_sort(rows, order)
    partition_sums = sorted(
        sorted_df.groupBy("_range")
        .agg(*(F.sum(value_col).alias(name) for name, value_col in value_cols.items()))
        .collect()
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def build_running_total(name: str) -> Column:
        offsets = zip(
            (row["_range"] for row in partition_sums),
            accumulate((row[name] for row in partition_sums), initial=0),
        )
        return F.sum(value_cols[name]).over(running_window) + _lookup_by_range(
            dict(offsets)
        )

    return sorted_df.withColumns(
        {name: build_running_total(name) for name in value_cols}
    ).drop("_range", "_serial")


def get_max_id(df: DataFrame) -> int:
    """Return the table's largest id, or 0 if it is empty. New ids start above this value."""
    return df.agg(F.max("id")).collect()[0][0] or 0

"""Deduplicate lines by their natural key.

Deduplication uses aggregation. Partial aggregation reduces each key to one row per task before the shuffle, so a
skewed key that covers a third of the table costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from tieout.functions.amounts import normalize_amount_key, nan_to_null
from tieout.operators.skew import BROADCAST_ROWS


def _group_by_natural_key(
    lines: DataFrame, row_id: Column, nulls_equal: bool, within: Sequence[str] = ()
) -> GroupedData:
    """Group by the natural key. Unless ``nulls_equal``, lines with a null amount are also grouped by ``row_id``."""
    keys = [
        normalize_amount_key("amount").alias("_amount"),
        "date",
        "description",
        *within,
    ]
    if not nulls_equal:
        keys.append(when(isnull("amount"), row_id).alias("_identity"))
    return lines.withColumn("amount", nan_to_null("amount")).groupBy(*keys)


def _keep_one_per_key(
    lines: DataFrame,
    order: Sequence[str],
    nulls_equal: bool,
    agg_func: Callable,
    within: Sequence[str] = (),
) -> DataFrame:
    value_cols = [
        name for name in lines.columns if name not in ("date", "description", *within)
    ]
    if len(order) == 1:
        # Separate aggregates over numeric columns let Spark use hash aggregation instead of sort aggregation.
        sort_key = col(order[0])
        deduped_df = _group_by_natural_key(lines, sort_key, nulls_equal, within).agg(
            *(agg_func(name, sort_key).alias(name) for name in value_cols)
        )
    else:
        sort_key = struct(*order)
        aggregated_df = _group_by_natural_key(lines, sort_key, nulls_equal, within).agg(
            agg_func(struct(*value_cols), sort_key).alias("_row")
        )
        deduped_df = aggregated_df.select("date", "description", *within, "_row.*")
    return deduped_df.select(*lines.columns)


def keep_latest(
    lines: DataFrame,
    order: Sequence[str] = ("id",),
    nulls_equal: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """The whole last row, by ``order``, of each (date, description, amount) and value of the ``within`` columns.

    NaN counts as a missing amount. By default a missing amount equals nothing, so all such lines stay.
    """
    return _keep_one_per_key(lines, order, nulls_equal, max_by, within)


def keep_first(lines: DataFrame, order: Sequence[str] = ("id",)) -> DataFrame:
    """Deduplicate like `keep_latest`, but keep the earliest row for each key."""
    return _keep_one_per_key(lines, order, False, min_by)


def align_latest_records(
    left: DataFrame, right: DataFrame, nulls_equal: bool = False
) -> DataFrame:
    """Align the latest records of two tables by natural key in a single shuffle.

    Returns one row per key with its ``date``, ``description`` and ``amount``, and the structs ``left`` and
    ``right``, which hold each side's other columns and own amount, or null where the side lacks the key.
    """
    combined_df = left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False)), allowMissingColumns=True
    )

    def get_latest_record(side_df: DataFrame, side_filter: Column) -> Column:
        value_cols = [
            name
            for name in side_df.columns
            if name not in ("id", "date", "description")
        ]
        return F.max(when(side_filter, struct("id", *value_cols)))

    is_left = col("_is_left")
    return (
        _group_by_natural_key(combined_df, struct("_is_left", "id"), nulls_equal)
        .agg(
            get_latest_record(left, is_left).alias("left"),
            get_latest_record(right, ~is_left).alias("right"),
        )
        .select("date", "description", col("_amount").alias("amount"), "left", "right")
    )


def lines_with_valid_key(lines: DataFrame) -> DataFrame:
    """Return the lines that have an amount and can therefore match on key. Normalises -0.0 to 0.0."""
    return lines.withColumn("amount", normalize_amount_key("amount")).filter(
        isnotnull("amount")
    )


def prefilter_by_keys(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    limit: int = BROADCAST_ROWS,
) -> DataFrame:
    """Filter ``existing_df`` to the keys of a small, materialised ``incoming_df`` to reduce a later shuffle.

    This is only an optimisation: hash collisions may let a few extra rows through, and nothing is filtered if
    ``incoming_df`` has more than ``limit`` rows.
    """
    if incoming_df.count() > limit:
        return existing_df
    key_hashes_df = broadcast(incoming_df.select(xxhash64(*keys).alias("_hash")))
    return existing_df.join(key_hashes_df, xxhash64(*keys) == col("_hash"), "left_semi")


def except_distinct(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return distinct rows not in ``existing_df``. Unlike ``subtract``, deduplicates both sides before the shuffle."""
    combined_df = df.withColumn("_known", lit(False)).unionByName(
        existing_df.withColumn("_known", lit(True))
    )
    return (
        combined_df.groupBy(*df.columns)
        .agg(bool_or("_known").alias("_known"))
        .filter("NOT _known")
        .drop("_known")
    )

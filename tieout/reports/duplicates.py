"""Deduplication reports: removed rows, undetected near duplicates and lost information."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, max_by, struct

from tieout.functions.amounts import cents, is_valid_amount
from tieout.functions.text import normalize_case_and_whitespace
from tieout.operators.batches import batch_intake
from tieout.operators.dedupe import (
    keep_latest,
    lines_with_valid_key,
    align_latest_records,
)
from tieout.operators.sides import union_sides
from tieout.operators.skew import KeySkew
from tieout.operators.windows import (
    group_lead,
    group_size,
    group_total,
    apply_window_functions,
    group_row_number,
    group_lag,
)
from tieout.schemas import LABEL_COLUMNS, LINE_COLUMNS, LINE_KEY
from tieout.storage.scratch import materialize


def _key_lines_with_raw_amount(df: DataFrame) -> DataFrame:
    """Apply `lines_with_valid_key`, preserving each row's raw amount as ``own_amount``."""
    return lines_with_valid_key(df.withColumn("own_amount", col("amount")))


def find_superseded_rows(df: DataFrame) -> DataFrame:
    """Find the rows that deduplication removes, with the ids of the next duplicate and the retained row."""
    rows = _key_lines_with_raw_amount(df)
    row_id = col("id")
    skew = KeySkew.measure(rows, LINE_KEY)
    windowed = apply_window_functions(
        rows,
        skew,
        ["id"],
        next_id=group_lead(row_id, "id"),
        kept_id=group_total(F.max, row_id),
    )
    return windowed.filter("id < kept_id").selectExpr(
        "id", "date", "description", "own_amount AS amount", "next_id", "kept_id"
    )


def duplicate_keys(bank: DataFrame, client: DataFrame) -> DataFrame:
    """The keys that would break a unique index on either table."""
    by_key = lines_with_valid_key(union_sides(bank, client)).groupBy(
        "side", *LINE_COLUMNS
    )
    key_counts = by_key.agg(
        count("*").alias("copies"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    return key_counts.filter("copies > 1")


def find_near_duplicate_lines(df: DataFrame) -> DataFrame:
    """Find current lines that differ from another only in the case or whitespace of their description."""
    lines = keep_latest(df).filter("amount IS NOT NULL")
    normalized = materialize(
        _key_lines_with_raw_amount(lines).withColumn(
            "folded", normalize_case_and_whitespace(col("description"))
        )
    )
    skew = KeySkew.measure(normalized, ["amount", "date", "folded"])
    windowed = apply_window_functions(
        normalized,
        skew,
        ["id"],
        newest_id=group_total(F.max, col("id")),
        spellings=group_size(),
    )
    return windowed.filter("spellings > 1").selectExpr(
        "id", "date", "description", "own_amount AS amount", "newest_id", "spellings"
    )


def find_intra_batch_duplicates(batches: DataFrame) -> DataFrame:
    """Find duplicates within a batch, which may be separate transactions, and the amount lost by deduplicating."""
    return (
        batch_intake(batches)
        .accepted_lines()
        .filter(is_valid_amount("amount"))
        .groupBy("batch_id", "date", "description", col("amount").alias("key_amount"))
        .agg(
            F.max("row_pos").alias("kept_pos"),
            max_by("amount", "row_pos").alias("amount"),
            count_distinct("row_pos").alias("copies"),
        )
        .filter("copies > 1")
        .withColumn("lost_cents", cents(col("amount")) * (col("copies") - 1))
        .select("batch_id", "kept_pos", *LINE_COLUMNS, "copies", "lost_cents")
    )


def build_coding_history(client: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of client lines: one row per run of duplicates with the same coding and name."""
    rows = _key_lines_with_raw_amount(client)
    labels = struct(*LABEL_COLUMNS)
    skew = KeySkew.measure(rows, LINE_KEY)
    windowed = apply_window_functions(
        rows,
        skew,
        ["id"],
        before=group_lag(labels, "id"),
        place=group_row_number(),
        total=group_size(),
    )
    version_starts = windowed.filter(~labels.eqNullSafe(col("before"))).drop("before")
    if skew.heavy:
        # Materialize first, because splitting a hot key scans its rows more than once.
        version_starts = materialize(version_starts)
    versions = apply_window_functions(
        version_starts,
        skew,
        ["id"],
        version=group_row_number(),
        next=group_lead(struct("id", "place"), "id"),
    )
    return versions.selectExpr(
        "id AS from_id",
        "next.id AS to_id",
        "date",
        "description",
        "own_amount AS amount",
        "version",
        *LABEL_COLUMNS,
        "coalesce(next.place, total + 1) - place AS copies",
    )


def diff_client_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the lines added, removed or recoded between two snapshots of the client table.

    Lines are compared by their natural key, because ids change with every load.
    """
    pairs = align_latest_records(old, new, nulls_equal=True).selectExpr(
        *LINE_COLUMNS,
        "CASE WHEN left IS NULL THEN 'added' WHEN right IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "left.id AS old_id",
        "right.id AS new_id",
        "left.counterpart_coding AS old_coding",
        "right.counterpart_coding AS new_coding",
        "left.talos_name AS old_name",
        "right.talos_name AS new_name",
    )
    return pairs.filter(
        "change != 'changed' OR NOT (old_coding <=> new_coding AND old_name <=> new_name)"
    )

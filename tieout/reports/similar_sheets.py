"""Near-duplicate detection for bank sheets.

This is an exact set-similarity join by prefix filtering (Bayardo, Ma and Srikant, WWW 2007). With every sheet's
lines sorted by ascending frequency, two similar sheets must share a line in their prefixes. Candidate pairs
therefore come only from rare lines, and a fee that appears on every report generates none. Sheets with identical
content are deduplicated before comparison.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, try_multiply, xxhash64

from tieout.functions.digests import serialize_cells, set_fingerprint
from tieout.operators.layouts import cell
from tieout.operators.skew import KeySkew, salted_join
from tieout.operators.windows import (
    group_size,
    group_total,
    apply_window_functions,
    group_row_number,
)
from tieout.storage.scratch import materialize

MIN_LINES = 5


def _get_distinct_lines(rows: DataFrame) -> DataFrame:
    lines = rows.filter((col("row_pos") > 0) & cell(3).isNotNull())
    line_hash = xxhash64(serialize_cells(array(cell(1), cell(3), cell(4))))
    return lines.select("sheet_id", line_hash.alias("line")).distinct()


def _with_canonical_sheet(lines: DataFrame) -> DataFrame:
    """Return sheets with at least ``MIN_LINES`` lines, with their ``size`` and canonical sheet id (``model``).

    The canonical sheet is the first sheet with the same content.
    """
    fingerprints = lines.groupBy("sheet_id").agg(
        set_fingerprint("line").alias("content"), F.count("*").alias("size")
    )
    sheets = materialize(fingerprints.filter(col("size") >= MIN_LINES))
    canonical_id = group_total(F.min, col("sheet_id"))
    return apply_window_functions(
        sheets, KeySkew.measure(sheets, ["content"]), ["sheet_id"], model=canonical_id
    ).drop("content")


def _rank_shared_lines_by_frequency(lines: DataFrame, sheet_skew: KeySkew) -> DataFrame:
    """Return lines found on multiple sheets, ranked within each sheet by descending frequency as ``from_here``."""
    with_frequency = apply_window_functions(
        lines, KeySkew.measure(lines, ["line"]), ["sheet_id"], sheets=group_size()
    )
    shared_lines = materialize(
        with_frequency.filter("sheets > 1").withColumn("rarity", -col("sheets"))
    )
    return apply_window_functions(
        shared_lines, sheet_skew, ["rarity", "line"], from_here=group_row_number()
    )


def _meets_threshold(
    count: Column | str, threshold: Fraction, total: Column | str
) -> Column:
    """Check ``count >= threshold * total`` in integer arithmetic, so rounding cannot drop a pair at the threshold."""
    return try_multiply(count, lit(threshold.denominator)) >= try_multiply(
        total, lit(threshold.numerator)
    )


def _find_similar_canonical_pairs(
    shared_lines: DataFrame, sheet_skew: KeySkew, threshold: Fraction
) -> DataFrame:
    """Find pairs of canonical sheets that meet the threshold, as ``small``, ``large`` and ``similarity``."""
    # The overlap must reach t of the larger sheet and 2t / (1 + t) of the smaller, which sets the prefix lengths.
    large_prefixes = shared_lines.filter(
        _meets_threshold("from_here", threshold, "size")
    )
    small_prefixes = shared_lines.filter(
        _meets_threshold("from_here", 2 * threshold / (1 + threshold), "size")
    )
    prefix_matches = salted_join(
        large_prefixes.selectExpr("line", "sheet_id AS large", "size AS large_size"),
        small_prefixes.select("line", "sheet_id", "size"),
        ["line"],
    )
    is_ordered = expr("size < large_size OR (size = large_size AND sheet_id < large)")
    candidates = (
        prefix_matches.filter(
            is_ordered & _meets_threshold("size", threshold, "large_size")
        )
        .drop("line")
        .distinct()
    )

    lines = shared_lines.select("sheet_id", "line")
    large_sheet_lines = lines.withColumnRenamed("sheet_id", "large")
    intersection = sheet_skew.join(lines, candidates).join(
        large_sheet_lines, ["large", "line"], "left_semi"
    )
    overlaps = intersection.groupBy("sheet_id", "large", "size", "large_size").agg(
        F.count("*").alias("overlap")
    )
    union_size = expr("size + large_size - overlap")
    return overlaps.filter(_meets_threshold("overlap", threshold, union_size)).select(
        col("sheet_id").alias("small"),
        "large",
        (col("overlap") / union_size).alias("similarity"),
    )


def find_similar_sheets(
    rows: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Every pair of sheets whose sets of (date, description, amount) cells have at least this Jaccard similarity."""
    lines = materialize(_get_distinct_lines(rows))
    sheet_skew = KeySkew.measure(lines, ["sheet_id"])
    sheets = materialize(_with_canonical_sheet(lines))
    canonical_sheets = sheets.filter("sheet_id = model").select("sheet_id", "size")
    canonical_lines = materialize(sheet_skew.join(lines, canonical_sheets))
    canonical_pairs = _find_similar_canonical_pairs(
        materialize(_rank_shared_lines_by_frequency(canonical_lines, sheet_skew)),
        sheet_skew,
        threshold,
    )

    both_directions = expr(
        "inline(array((small AS model, large AS other), (large AS model, small AS other)))"
    )
    self_edges = (
        sheets.filter("sheet_id != model")
        .selectExpr("model", "model AS other", "1.0D AS similarity")
        .distinct()
    )
    edges = canonical_pairs.select(both_directions, "similarity").unionByName(
        self_edges
    )
    canonical_skew = KeySkew.measure(sheets, ["model"])
    left_sheets = canonical_skew.join(sheets, edges).selectExpr(
        "sheet_id AS sheet_a", "other AS model", "similarity"
    )
    sheet_pairs = canonical_skew.join(
        sheets.selectExpr("sheet_id AS sheet_b", "model"), left_sheets
    )
    return sheet_pairs.filter("sheet_a < sheet_b").select(
        "sheet_a", "sheet_b", "similarity"
    )

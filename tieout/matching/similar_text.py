"""Match lines with equal amounts and nearby dates by the word overlap of their descriptions.

A slot is an (amount, day) block of the client's books. Each bank line is compared with every line in nearby sparse
slots, which hold few lines. That would be quadratic for dense slots, so `crowded_slots` handles those instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    expr,
    min_by,
    size,
    struct,
    try_divide,
)

from tieout.functions.text import words
from tieout.matching.crowded_slots import (
    SLOT_KEYS,
    find_dense_slot_candidates,
    jaccard_similarity,
)
from tieout.matching.lines import TOLERANCE_DAYS, prepare_match_lines
from tieout.operators.pairing import day_bucket, explode_nearby_day_buckets
from tieout.operators.sides import is_side, select_side_columns
from tieout.operators.skew import KeySkew
from tieout.storage.scratch import materialize

# A slot with more client lines than this is dense.
DENSE_SLOT_THRESHOLD = 32
SUBSET_WORDS = 8


def _join_nearby_slots(
    bank_lines: DataFrame, skew: KeySkew, slots: DataFrame, tolerance: int
) -> DataFrame:
    """Join each bank line to the rows of ``slots`` with the same amount and a date within the tolerance."""
    joined = skew.join(
        bank_lines,
        slots.withColumn("period", explode_nearby_day_buckets("slot_day", tolerance)),
        spread_by=["id"],
    )
    return joined.withColumn("gap", expr("abs(slot_day - day)")).filter(
        col("gap") <= tolerance
    )


def _with_word_bitmap(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "mask",
        expr("aggregate(words, 0L, (bits, w) -> bits | shiftleft(1L, hash(w) & 63))"),
    )


def _passes_bitmap_filter(min_similarity: float) -> Column:
    """Return a cheap prefilter with no false negatives (the bitmap filter of Sandes, Teodoro and Melo, 2020).

    Each word sets one bit of its line's ``mask``, so every bit that differs between two masks implies an unshared word.
    """
    hamming_distance = expr("bit_count(mask ^ client_mask)")
    total_size = expr("bank_size + client_size")
    return (
        try_divide(total_size - hamming_distance, total_size + hamming_distance)
        >= min_similarity
    )


def match_similar_text(
    bank: DataFrame,
    client: DataFrame,
    min_similarity: float = 0.25,
    tolerance: int = TOLERANCE_DAYS,
    crowd: int = DENSE_SLOT_THRESHOLD,
    subset_words: int = SUBSET_WORDS,
) -> DataFrame:
    """Match each bank line to the client line whose word set has the highest Jaccard similarity to its own.

    Ties are broken by smallest date gap, then lowest id. ``crowd`` (the dense-slot threshold) and ``subset_words``
    (the token prefix length) do not affect the result.
    """
    if min_similarity <= 0:
        raise ValueError("min_similarity must be above 0")
    lines = prepare_match_lines(
        bank, client, array_distinct(words(col("description"))).alias("words")
    )
    lines = lines.withColumn("size", size("words"))
    bank_lines = lines.filter(is_side("bank")).withColumn(
        "period", day_bucket("day", tolerance)
    )
    client_lines = lines.filter(is_side("client")).withColumnRenamed("day", "slot_day")
    bank_skew = KeySkew.measure(bank_lines, ["cents", "period"])

    def score_sparse_slots(slot_lines: DataFrame) -> DataFrame:
        client_side = select_side_columns(
            _with_word_bitmap(slot_lines),
            "client",
            SLOT_KEYS,
            "id",
            "words",
            "size",
            "mask",
        )
        pairs = _join_nearby_slots(
            _with_word_bitmap(bank_lines), bank_skew, client_side, tolerance
        )
        filtered_pairs = pairs.withColumnsRenamed(
            {"id": "bank_id", "size": "bank_size"}
        ).filter(_passes_bitmap_filter(min_similarity))
        shared_count = size(array_intersect("words", "client_words"))
        return filtered_pairs.select(
            "bank_id", "client_id", "gap", jaccard_similarity(shared_count)
        )

    dense_slots = materialize(
        client_lines.groupBy(*SLOT_KEYS)
        .count()
        .filter(col("count") > crowd)
        .drop("count")
    )
    if dense_slots.isEmpty():
        candidates = score_sparse_slots(client_lines)
    else:
        slot_skew = KeySkew.measure(client_lines, SLOT_KEYS)
        dense_lines, sparse_lines = (
            slot_skew.join(client_lines, dense_slots, how, ["id"])
            for how in ("left_semi", "left_anti")
        )
        combined_lines = _join_nearby_slots(
            bank_lines, bank_skew, dense_slots, tolerance
        ).unionByName(dense_lines, allowMissingColumns=True)
        candidates = score_sparse_slots(sparse_lines).unionByName(
            find_dense_slot_candidates(
                combined_lines, crowd, subset_words, min_similarity
            )
        )

    best_match = min_by(
        struct("client_id", "similarity"),
        struct(-col("similarity"), "gap", "client_id"),
    )
    matches = (
        candidates.groupBy("bank_id")
        .agg(best_match.alias("best"))
        .select("bank_id", "best.*")
    )
    return matches.filter(col("similarity") >= min_similarity)

"""Find the most similar description within a large amount/day block without an all-pairs comparison.

A slot is an (amount, day) block of the client's books. Within a dense slot, each word is classed as rare or common.

* Lines that share a rare word are joined on that word, which occurs in few lines.
* Other pairs can share only common words, so lines are deduplicated to signatures based on those words. Of all
  client lines containing a given subset of them, the shortest is the most similar to any bank line sharing exactly
  that subset. Each bank line therefore joins to one client line per subset.
* Subsets are built only from a signature's prefix (its most frequent words). `further_tokens` handles the suffix.

A subset may underestimate the similarity of a pair that shares more words, but that pair is then either also
generated with its true similarity or outranked by a better one. The best match is therefore exact.

Common words that occur in exactly the same client lines, such as boilerplate, map to a single token to limit the
number of subsets. A bank line repeats the token once for each such word it contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tieout.functions.digests import set_fingerprint
from tieout.matching.further_tokens import join_by_suffix_token
from tieout.operators.sides import union_sides, is_side, select_side_columns
from tieout.operators.skew import salted_join, repartition_across_tasks
from tieout.storage.scratch import materialize

SLOT_KEYS = ["cents", "slot_day"]
_SLOT_WORD_KEYS = [*SLOT_KEYS, "word"]
_SIGNATURE_KEYS = [*SLOT_KEYS, "common", "size"]


def jaccard_similarity(shared_count: Column) -> Column:
    """Compute Jaccard similarity from the shared word count and the ``bank_size`` and ``client_size`` columns."""
    return try_divide(
        shared_count, col("bank_size") + col("client_size") - shared_count
    ).alias("similarity")


def _count_shared_common_words(tokens_col: str) -> Column:
    return size(
        F.filter("bank_common", lambda token: array_contains(tokens_col, token))
    )


def _get_shortest_client_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``size`` and ``id`` of the shortest client line in each group."""
    groups = (
        lines.filter(is_side("client"))
        .groupBy(*keys)
        .agg(F.min(struct("size", "id")).alias("best"))
    )
    return groups.select(*keys, "best.*")


def _build_word_profiles(slot_lines: DataFrame, frequency_threshold: int) -> DataFrame:
    """Return each line with its ``rare`` words and its ``common`` tokens, the latter by descending frequency."""
    line_words = (
        materialize(slot_lines).withColumn("word", explode("words")).drop("words")
    )
    vocabulary = (
        line_words.filter(is_side("client"))
        .groupBy(*_SLOT_WORD_KEYS)
        .agg(count("*").alias("lines"), xxhash64(set_fingerprint("id")).alias("token"))
    )
    lines = repartition_across_tasks(
        salted_join(line_words, vocabulary, _SLOT_WORD_KEYS, spread_by=["id"]), "id"
    )
    return lines.groupBy("id", "side", *SLOT_KEYS, "gap", "size").agg(
        expr(
            f"sort_array(collect_list(if(lines > {frequency_threshold}, struct(lines, token), NULL)), false).token AS common"
        ),
        expr(f"collect_list(if(lines > {frequency_threshold}, NULL, word)) AS rare"),
    )


def _join_by_subset(signatures: DataFrame, prefix_length: int) -> DataFrame:
    """Join each bank signature to the shortest client line for every subset of its prefix tokens."""
    prefixes = signatures.withColumn(
        "head", F.slice(array_distinct("common"), 1, prefix_length)
    )
    subsets_sql = "transform(sequence(1, shiftleft(1, size(head)) - 1), m -> filter(head, (w, i) -> bit_get(m, i) = 1))"
    subsets = materialize(prefixes.withColumn("subset", explode(expr(subsets_sql))))
    keys = [*SLOT_KEYS, "subset"]
    shortest = _get_shortest_client_lines(subsets, keys).withColumnsRenamed(
        {"size": "client_size", "id": "client_id"}
    )
    candidates = salted_join(
        select_side_columns(subsets, "bank", keys, "common", "size"), shortest, keys
    )
    return candidates.withColumn("shared", _count_shared_common_words("subset"))


def _best_match_per_signature(candidates: DataFrame) -> DataFrame:
    scored = candidates.select(
        *SLOT_KEYS,
        "bank_common",
        "bank_size",
        "client_id",
        jaccard_similarity(col("shared")),
    )
    best_match = min_by(
        struct("client_id", "similarity"), struct(-col("similarity"), "client_id")
    )
    return (
        scored.groupBy(*SLOT_KEYS, "bank_common", "bank_size")
        .agg(best_match)
        .toDF(*_SIGNATURE_KEYS, "best")
    )


def _best_by_common_words(
    profiles: DataFrame, prefix_length: int, min_similarity: float
) -> DataFrame:
    """Find the best matches per bank line and slot on common words only, using prefix subsets and suffix tokens."""
    lines = profiles.filter("size(common) > 0").drop("rare")
    bank_lines = lines.filter(is_side("bank"))
    signatures = materialize(
        union_sides(
            bank_lines.select(*_SIGNATURE_KEYS).distinct(),
            _get_shortest_client_lines(lines, [*SLOT_KEYS, "common"]),
        )
    )
    matches = _best_match_per_signature(
        _join_by_subset(
            repartition_across_tasks(signatures, *_SIGNATURE_KEYS), prefix_length
        )
    )
    if not signatures.filter(size(array_distinct("common")) > prefix_length).isEmpty():
        matches = materialize(matches)
        threshold = greatest(
            when(is_side("bank"), col("best.similarity")), lit(min_similarity)
        )
        with_threshold = (
            signatures.join(matches, _SIGNATURE_KEYS, "left")
            .withColumn("to_beat", threshold)
            .drop("best")
        )
        matches = matches.unionByName(
            _best_match_per_signature(
                join_by_suffix_token(with_threshold, SLOT_KEYS, prefix_length)
            )
        )
    return salted_join(
        bank_lines, matches, _SIGNATURE_KEYS, spread_by=["id"]
    ).selectExpr("id AS bank_id", "gap", "best.*")


def _candidates_by_rare_words(profiles: DataFrame) -> DataFrame:
    rare_words = profiles.withColumn("word", explode("rare"))
    value_cols = ("id", "size", "common", "rare")
    candidates = salted_join(
        select_side_columns(rare_words, "bank", [*_SLOT_WORD_KEYS, "gap"], *value_cols),
        select_side_columns(rare_words, "client", _SLOT_WORD_KEYS, *value_cols),
        _SLOT_WORD_KEYS,
        spread_by=["bank_id"],
    )
    shared_count = _count_shared_common_words("client_common") + size(
        array_intersect("bank_rare", "client_rare")
    )
    return candidates.select(
        "bank_id", "client_id", "gap", jaccard_similarity(shared_count)
    )


def find_dense_slot_candidates(
    slot_lines: DataFrame,
    frequency_threshold: int,
    prefix_length: int,
    min_similarity: float,
) -> DataFrame:
    """Return (``bank_id``, ``client_id``, ``gap``, ``similarity``) rows that include each bank line's best per slot.

    ``slot_lines`` holds the slots' client lines, plus each bank line once per nearby slot, with their ``words``.
    A word is common if it occurs in more than ``frequency_threshold`` client lines. Subsets are built from up to
    ``prefix_length`` tokens.
    """
    profiles = materialize(_build_word_profiles(slot_lines, frequency_threshold))
    return _candidates_by_rare_words(profiles).unionByName(
        _best_by_common_words(profiles, prefix_length, min_similarity)
    )

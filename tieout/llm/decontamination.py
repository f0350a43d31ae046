"""Benchmark decontamination: find documents that contain an exact or near-duplicate copy of a benchmark item.

Rare word n-grams from the items serve as seeds. Joining on the seeds produces candidate (passage, item) pairs, which
are scored with Smith-Waterman alignment. Only documents that may contain a seed are shuffled, and the benchmark can
be of any size.

An n-gram is rare if its words are unlikely to co-occur by chance, given their corpus-wide frequencies. The n-gram's
own frequency is not used, because that would make the most heavily leaked items look common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    log2,
    posexplode,
    size,
    struct,
    xxhash64,
)

from tieout.llm.alignment import GAP, MATCH, align
from tieout.llm.arrays import (
    LOWERCASE_ALPHANUMERIC_TABLE,
    dictionary_encode,
    to_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    split_words,
)
from tieout.llm.batches import flat_map_texts, document_key, map_texts, valid_utf8_text
from tieout.llm.hash_filter import build_bloom_filter
from tieout.operators.skew import salted_join, repartition_across_tasks
from tieout.storage.scratch import materialize, materialize_step

# Sentinel key for the combined count of words that appear in no benchmark item.
_OTHER_WORDS_KEY = 0


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for matching a passage to a benchmark item.

    A match needs at least ``min_score`` times the alignment score of an exact copy. Unless it is exact, it also needs
    at least the score of ``min_words`` matching words. A seed is an n-gram of ``seed_words`` words. It is rare if it
    would match an item by chance less than once per ``2 ** rare_bits`` words. More common n-grams are added, rarest
    first, until every verbatim span that reaches ``min_score`` is guaranteed to contain a seed.
    """

    seed_words: int = 3
    rare_bits: float = 24.0
    min_score: float = 0.5
    min_words: int = 8


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of the distinct words, each word's index into them, and the word offsets of each text."""
    words, offsets = split_words(pc.utf8_lower(texts), LOWERCASE_ALPHANUMERIC_TABLE)
    distinct_words, word_indices = dictionary_encode(words.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes.view(np.int64), word_indices, offsets


def _ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    words = hashes = words.view(np.uint64)
    for offset in range(1, n):
        hashes = mix64(hashes[:-1]) + words[offset:]
    return hashes.view(np.int64)


def _tokenize_items(texts: pa.Array, n: int) -> tuple:
    hashes, word_indices, offsets = _hash_words(texts)
    words = hashes[word_indices]
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    ngrams = _ngram_hashes(words, n)[concat_ranges(offsets[:-1], counts)]
    return to_list_array(words, offsets), to_list_array(
        ngrams, sizes_to_offsets(counts)
    )


def _count_words(texts: pa.Array, is_wanted: Callable) -> tuple:
    hashes, word_indices, _ = _hash_words(texts)
    counts = np.bincount(word_indices)
    mask = is_wanted(hashes)
    words = np.append(hashes[mask], _OTHER_WORDS_KEY)
    return np.zeros_like(words), words, np.append(counts[mask], counts[~mask].sum())


def _find_seeds(texts: pa.Array, n: int, is_seed: Callable) -> tuple:
    """Return the indices of texts that may contain a seed, with their word hashes and candidate seed hits."""
    hashes, word_indices, offsets = _hash_words(texts)
    words = hashes[word_indices]
    ngrams = _ngram_hashes(words, n)
    positions = np.flatnonzero(is_seed(ngrams))
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    in_bounds = positions + n <= offsets[text_idx + 1]
    positions = positions[in_bounds]
    text_idx = text_idx[in_bounds]
    hit_texts, counts = np.unique(text_idx, return_counts=True)
    hits = pa.StructArray.from_arrays(
        [ngrams[positions], positions - offsets[text_idx]], ["seed", "place"]
    )
    return (
        hit_texts,
        to_list_array(words, offsets).take(hit_texts),
        to_list_array(hits, sizes_to_offsets(counts)),
    )


def _align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        pairs = zip(batch["item_words"], batch["passage"])
        aligned = np.array(
            [
                align(item.values.to_numpy(), passage.values.to_numpy())
                for item, passage in pairs
            ]
        )
        passthrough = batch.drop_columns(["item_words", "passage"])
        yield pa.record_batch(
            [*passthrough.columns, *aligned.T],
            [*passthrough.column_names, "points", "start", "stop"],
        )


def _select_rare_seeds(
    docs: DataFrame, items: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Return each item's seeds, with their first and last positions in the item."""
    item_words = items.select("item", posexplode("item_words").alias("place", "word"))
    count_words = partial(
        _count_words, is_wanted=build_bloom_filter(item_words.select("word"))
    )
    partial_counts = flat_map_texts(
        docs.select(valid_utf8_text()), count_words, "word long, uses long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    total = counts.agg(F.sum("uses")).first()[0] or 0

    ngram_window = (
        Window.partitionBy("item").orderBy("place").rowsBetween(0, rule.seed_words - 1)
    )
    surprisal = F.sum(log2((total + 1) / (coalesce("uses", lit(0)) + 1))).over(
        ngram_window
    )
    surprisals = salted_join(item_words, counts, ["word"], "left").select(
        "item", "place", surprisal.alias("bits")
    )
    occurrences = items.select(
        "item", "item_size", posexplode("ngrams").alias("place", "seed")
    )
    scored_occurrences = occurrences.join(surprisals, ["item", "place"])
    ngrams = materialize(
        scored_occurrences.groupBy("item", "item_size", "seed").agg(
            F.min("place").alias("first_place"),
            F.max("place").alias("last_place"),
            count("*").alias("places"),
            F.max("bits").alias("bits"),
        )
    )
    # Down-weight n-grams shared by many items, such as instructions, which would join a passage to all of them.
    with_item_counts = salted_join(ngrams, ngrams.groupBy("seed").count(), ["seed"])
    scored = with_item_counts.withColumn("bits", col("bits") - log2("count"))
    cumulative_count = F.sum("places").over(Window.partitionBy("item").orderBy("bits"))
    min_match_ngrams = ceil(rule.min_score * col("item_size")) - rule.seed_words + 1
    is_seed = (col("bits") >= rule.rare_bits) | (cumulative_count >= min_match_ngrams)
    return (
        scored.withColumn("is_seed", is_seed)
        .filter("is_seed")
        .drop("bits", "places", "count", "is_seed")
    )


def _find_candidate_passages(
    docs: DataFrame, seeds: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Pair items with the passages around their seed hits, wide enough to cover any match containing a hit."""
    find_seeds = partial(
        _find_seeds, n=rule.seed_words, is_seed=build_bloom_filter(seeds.select("seed"))
    )
    schema = "words array<long>, hits array<struct<seed: long, place: long>>"
    candidate_docs = materialize(
        flat_map_texts(
            docs.select(document_key(), valid_utf8_text()), find_seeds, schema
        )
    )
    hits = salted_join(
        candidate_docs.select("identity", inline("hits")), seeds, ["seed"]
    )

    max_insertions = ceil(col("item_size") * ((1 - rule.min_score) * MATCH / GAP))
    bounds = hits.groupBy(
        "identity", "item", expr("(place - first_place) div item_size").alias("band")
    ).agg(
        greatest(
            F.min(col("place") - col("last_place") - max_insertions), lit(0)
        ).alias("base"),
        F.max(
            col("place") - col("first_place") + col("item_size") + max_insertions
        ).alias("end"),
    )
    passages = bounds.join(
        candidate_docs.select("identity", "words").dropDuplicates(["identity"]),
        "identity",
    )
    return passages.selectExpr(
        "identity",
        "item",
        "base",
        "slice(words, int(base) + 1, int(end - base)) AS passage",
    )


def _score_upper_bound() -> Column:
    """Bound the score by excluding item words missing from the passage. This prunes most spurious pairs."""
    return (col("item_size") - size(array_except("item_words", "passage"))) / col(
        "item_size"
    )


def _find_best_alignments(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    distinct_items = benchmark.select("item_id", valid_utf8_text()).distinct()
    keyed = distinct_items.select(
        struct("item_id", xxhash64("text").alias("digest")).alias("item"), "text"
    )
    tokenized = map_texts(
        keyed,
        partial(_tokenize_items, n=rule.seed_words),
        "item_words array<long>, ngrams array<long>",
    )
    items = materialize(tokenized.withColumn("item_size", size("item_words")))

    passages = materialize(
        _find_candidate_passages(
            docs, materialize(_select_rare_seeds(docs, items, rule)), rule
        )
    )
    candidates = salted_join(passages, items.drop("ngrams"), ["item"])
    pairs = repartition_across_tasks(
        candidates.filter(_score_upper_bound() >= rule.min_score),
        "identity",
        "item",
        "base",
    )
    schema = (
        pairs.drop("item_words", "passage")
        .selectExpr("*", "0L AS points", "0L AS start", "0L AS stop")
        .schema
    )
    aligned = pairs.mapInArrow(_align_pairs, schema).withColumn(
        "score", col("points") / (MATCH * col("item_size"))
    )

    meets_min_words = col("points") >= MATCH * least("item_size", lit(rule.min_words))
    matches = aligned.filter((col("score") >= rule.min_score) & meets_min_words)
    sort_key = expr(
        "struct(-score AS shortfall, base + start AS first_word, base + stop - 1 AS last_word)"
    )
    best = matches.groupBy("identity", col("item.item_id").alias("item_id")).agg(
        F.min(sort_key).alias("best")
    )
    return best.selectExpr(
        "identity",
        "item_id",
        "-best.shortfall AS score",
        "best.first_word",
        "best.last_word",
    )


def _materialize_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    return materialize_step(
        docs.sparkSession, lambda: _find_best_alignments(docs, benchmark, rule)
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per matching pair of a document and a ``benchmark`` item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, ``score`` (1 for an exact copy) and the zero-based ``first_word`` and
    ``last_word`` of the best match. Case and ASCII punctuation are ignored. Texts and items shorter than a seed,
    including null and empty ones, never match. Duplicate rows in either input are reported once, and null ids are
    reported as null.
    """
    return _materialize_leaks(docs, benchmark, rule).select(
        "identity.doc_id", "item_id", "score", "first_word", "last_word"
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all columns."""
    leaks = _materialize_leaks(docs, benchmark, rule).select("identity")
    return (
        docs.select(document_key(), struct("*").alias("doc"))
        .join(leaks, "identity", "left_anti")
        .select("doc.*")
    )

"""A size-bounded Bloom filter for dropping most non-matching rows at scan time, ahead of a join."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Maximum filter size in 64-bit words (32 MiB). Past this limit, extra keys only raise the false positive rate.
MAX_WORDS = 2**22
_WORDS_PER_KEY = 4
# Each key sets four bits in one word. Its low bits select the word, and the six bits at each shift select a bit.
_BIT_SHIFTS = (34, 40, 46, 52)


def build_bloom_filter(hashes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter from a materialized column of 64-bit hashes.

    Returns a membership test for use on executors, with no false negatives and few false positives.
    """
    n_words = min(MAX_WORDS, 2 ** (_WORDS_PER_KEY * hashes.count()).bit_length())
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    by_word = hashes.toDF("key").groupBy(expr(f"key & {n_words - 1}").alias("word"))
    word_masks = by_word.agg(expr(f"bit_or({mask_expr})").alias("bits")).toArrow()
    words = np.zeros(n_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    broadcast_words = hashes.sparkSession.sparkContext.broadcast(words)

    def might_contain(keys: np.ndarray) -> np.ndarray:
        word = broadcast_words.value[keys & (n_words - 1)]
        return reduce(
            np.bitwise_and, (word >> (keys >> shift & 63) for shift in _BIT_SHIFTS), 1
        ).astype(bool)

    return might_contain

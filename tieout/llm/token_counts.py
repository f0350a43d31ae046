"""Token counting for a byte-level BPE vocabulary, without materializing the tokens.

Each word starts as a linked list with one symbol per byte. A min-heap repeatedly yields the adjacent pair with the
lowest merge rank, and the token count is the initial number of symbols minus the number of merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers.pre_tokenizers import ByteLevel

from tieout.llm.arrays import segment_sums
from tieout.llm.batches import (
    doc_id,
    map_texts,
    cache_per_worker,
    valid_utf8_text,
    text_or_empty,
)
from tieout.llm.segments import SEGMENT_CHUNK_BYTES, SegmentCache, supports_segmentation

_WORD_CACHE_SIZE = 2**14


def count_symbols(word: Sequence[str], ranks: dict[tuple[str, str], int]) -> int:
    """Count the symbols left in a word after applying all BPE merges. On a tie, the leftmost pair merges first."""
    # The last slot is a sentinel for both ends of the word. It is empty, as are the slots freed by merges.
    symbols = [*word, ""]
    size = len(word)
    get_rank = ranks.get
    next_idx = list(range(1, size + 2))
    prev_idx = list(range(-1, size))
    pair_ranks = [*map(get_rank, pairwise(symbols)), None]
    heap = [(rank, i) for i, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        if pair_ranks[left] != rank:
            continue
        predecessor = prev_idx[left]
        right = next_idx[left]
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right], pair_ranks[right] = "", None
        n_merges += 1
        rank = pair_ranks[predecessor] = get_rank((symbols[predecessor], merged))
        if rank is not None:
            heappush(heap, (rank, predecessor))
        rank = pair_ranks[left] = get_rank((merged, symbols[successor]))
        if rank is not None:
            heappush(heap, (rank, left))
    return size - n_merges


def _read_vocabulary(path: str) -> tuple[list[tuple[str, str]], list[str]]:
    """Read a tokenizer file's merges in rank order, and its added tokens, each of which always counts as one token."""
    definition = json.loads(Path(path).read_text(encoding="utf-8"))
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if not (
        supports_segmentation(definition)
        and definition["normalizer"] is None
        and definition["pre_tokenizer"]["type"] == "ByteLevel"
        and model["type"] == "BPE"
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(map(model.get, unsupported_options))
        and not any(token["lstrip"] for token in added_tokens)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merges = [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    return merges, [token["content"] for token in added_tokens]


def _build_token_count_cache(
    vocabulary: tuple[list[tuple[str, str]], list[str]],
) -> SegmentCache:
    merges, added_tokens = vocabulary
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    added_token_pattern = re.compile(
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or "(?!)"
    )
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    @lru_cache(_WORD_CACHE_SIZE)
    def count_word_tokens(word: str) -> int:
        return count_symbols(word, ranks)

    def count_segment_tokens(segment: str) -> int:
        parts = added_token_pattern.split(segment)
        return (
            len(parts)
            - 1
            + sum(
                [
                    count_word_tokens(word)
                    for part in parts
                    for word, _ in pre_tokenize(part)
                ]
            )
        )

    return SegmentCache(
        lambda segments: [[count_segment_tokens(segment)] for segment in segments]
    )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, in a single scan with no shuffle.

    Counts match the ``tokenizers`` library for the given file, without adding BOS or EOS tokens. A special token
    inside a text counts as one token. Null and empty texts have zero tokens, and duplicate rows are each counted.
    """
    get_cache = cache_per_worker(
        docs.sparkSession, _read_vocabulary(tokenizer_path), _build_token_count_cache
    )

    def count_batch_tokens(texts: pa.Array) -> tuple:
        return (segment_sums(*get_cache().apply(texts)),)

    texts = docs.select(
        doc_id(),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        valid_utf8_text(),
    )
    return map_texts(texts, count_batch_tokens, "n_tokens long", SEGMENT_CHUNK_BYTES)

"""Pack documents into fixed-length training sequences, preserving document order.

Dynamic programming chooses the split points in the token stream that minimize the sum of padding and the penalties
for splitting within a document. Each block of the stream is packed by a single task, at a cost of at most one
partially filled sequence in a few thousand.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, transform

from tieout.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    chunk_ranges,
    concat_ranges,
)
from tieout.llm.byte_ranges import ByteSlicer, with_byte_slicer
from tieout.llm.token_stream import BLOCK_BYTES, Encoding, TokenChunk, map_token_blocks

# Matches tokens ending in terminal punctuation (plus any closing quotes or brackets) or a newline
# (byte-level: Ċ), optionally followed by an end-of-word marker.
_SENTENCE_END_PATTERN = re.compile(r"""([.!?]["')\]]*|[\nĊ])(</w>)?$""")
_SEQUENCES_PER_BLOCK = 2**40
_TOKENS_PER_BATCH = 2**19
_PIECE_FIELDS = ["doc_id", "start", "length", "doc_tokens", "offset"]
_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and split penalties. Penalties are measured in padding tokens.

    Splitting between documents is free, and splitting between sentences costs ``sentence_penalty``. A sentence longer
    than ``break_penalty`` or ``length`` can also be split every ``break_step`` tokens, at the higher ``break_penalty``.
    """

    length: int = 4096
    pad_id: int = 0
    sentence_penalty: int = 32
    break_penalty: int = 128
    break_step: int = 16


def find_min_cost_splits(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Select minimum-cost splits from sorted ``positions``, at most ``length`` apart and including both endpoints.

    A sequence's padding is ``length`` minus its token count, and the total token count does not depend on the splits.
    Each sequence therefore costs ``length`` plus its split penalty, and a position's best predecessor is the cheapest
    one within ``length`` tokens: the head of a monotonic queue ordered by ascending cost.
    """
    queue = deque([(0, positions[0], 0)])
    predecessors = [0] * len(positions)
    for index in range(1, len(positions)):
        pos = positions[index]
        while queue[0][1] < pos - length:
            queue.popleft()
        cost, _, predecessors[index] = queue[0]
        cost += length + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, pos, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _candidate_splits(
    chunk: TokenChunk, ends_sentence: np.ndarray, rule: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk's candidate split positions and their penalties."""
    between_documents = 1
    between_sentences = 2
    within_sentence = 3
    split_type = np.zeros(len(chunk.tokens) + 1, np.uint8)
    split_type[1:][ends_sentence[chunk.tokens]] = between_sentences
    split_type[chunk.offsets] = between_documents
    bounds = np.flatnonzero(split_type)
    step = min(rule.break_step, rule.length)
    sizes = np.diff(bounds)
    n_breaks = np.where(
        sizes > min(rule.break_penalty, rule.length), (sizes - 1) // step, 0
    )
    split_type[bounds[parent_indices(n_breaks)] + step * concat_ranges(1, n_breaks)] = (
        within_sentence
    )
    positions = np.flatnonzero(split_type)
    return (
        positions,
        np.array([0, 0, rule.sentence_penalty, rule.break_penalty])[
            split_type[positions]
        ],
    )


def _build_pieces(chunk: TokenChunk, splits: np.ndarray) -> pa.ListArray:
    offsets = chunk.offsets
    bounds = np.union1d(
        splits,
        offsets[
            np.searchsorted(offsets, splits[0]) : np.searchsorted(offsets, splits[-1])
        ],
    )
    starts = bounds[:-1]
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    sequence_idx = np.searchsorted(splits, starts, "right") - 1
    fields = [
        chunk.doc_ids.take(doc_idx),
        starts - offsets[doc_idx],
        np.diff(bounds),
        offsets[doc_idx + 1] - offsets[doc_idx],
        starts - splits[sequence_idx],
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, _PIECE_FIELDS),
        np.searchsorted(bounds, splits),
    )


def _padded_ids(
    tokens: np.ndarray, splits: np.ndarray, rule: PackingConfig
) -> pa.Array:
    sizes = np.diff(splits)
    offsets = sizes_to_offsets(
        np.where(np.bitwise_count(sizes) == 1, sizes, rule.length)
    )
    padded = np.full(offsets[-1], rule.pad_id, "<u4")
    for target, start, size in zip(offsets, splits, sizes):
        padded[target : target + size] = tokens[start : start + size]
    return to_binary_array(padded, offsets)


def _pack_block(
    block: int,
    stretches: Iterator[TokenChunk],
    ends_sentence: np.ndarray,
    rule: PackingConfig,
) -> Iterator:
    next_id = block * _SEQUENCES_PER_BLOCK
    for chunk in stretches:
        positions, penalties = _candidate_splits(chunk, ends_sentence, rule)
        splits = np.array(
            find_min_cost_splits(
                memoryview(positions), memoryview(penalties), rule.length
            )
        )
        for start, stop in chunk_ranges(np.diff(splits), _TOKENS_PER_BATCH):
            batch_splits = splits[start : stop + 1]
            ids = _padded_ids(chunk.tokens, batch_splits, rule)
            yield next_id + np.arange(start, stop), np.diff(
                batch_splits
            ), ids, _build_pieces(chunk, batch_splits)
        next_id += len(splits) - 1


def pack_sequences(
    docs: DataFrame,
    encoding: Encoding,
    rule: PackingConfig = PackingConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize every row and pack the tokens in ``doc_id`` order, assigning each token to exactly one sequence.

    Returns ``sequence_id`` (increasing but not consecutive), ``n_tokens``, ``ids`` as little-endian uint32, and
    ``pieces``. The ids are padded to ``rule.length`` unless their count is a power of two. A piece is a span of
    ``length`` tokens beginning at ``start`` in document ``doc_id`` and at ``offset`` in its sequence; ``doc_tokens``
    is the document's total token count.

    A null or empty text produces only the end token. Rows with a null id come first, rows sharing an id are ordered
    by text hash, and duplicate rows are packed separately. Ties between equal-cost splits go to the later one.
    """
    vocabulary = encoding.vocabulary()
    ends_sentence = np.zeros(max(encoding.end_id, *vocabulary.values()) + 1, bool)
    ends_sentence[
        [
            token_id
            for token, token_id in vocabulary.items()
            if _SENTENCE_END_PATTERN.search(token)
        ]
    ] = True
    pack = partial(_pack_block, ends_sentence=ends_sentence, rule=rule)
    return map_token_blocks(docs, encoding, pack, _SCHEMA, block_bytes)


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the ``pieces`` from `pack_sequences` into one row each, with its ``sequence_id`` and slice of ``ids``."""

    def with_ids(piece: Column, slicer: ByteSlicer) -> Column:
        return piece.withField(
            "ids", slicer(4 * piece["offset"], 4 * (piece["offset"] + piece["length"]))
        )

    pieces = with_byte_slicer(
        col("ids"),
        lambda slicer: transform("pieces", lambda piece: with_ids(piece, slicer)),
    )
    return sequences.select(inline(pieces), "sequence_id")

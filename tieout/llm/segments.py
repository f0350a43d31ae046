"""Text segmentation and caching, so that each distinct word is tokenized once.

Byte-pair tokenizers first split a text into words and never merge across them. Texts can therefore be split into
*segments* at guaranteed word boundaries, and the result for each segment can be cached.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.llm.arrays import (
    to_binary_array,
    dictionary_encode,
    flat_bytes,
    flat_integers,
    to_list_array,
)

# Use larger chunks than usual, because each chunk's lookup scans the whole cache.
SEGMENT_CHUNK_BYTES = 2**22
# Size limit for a worker's cached segments and results. The cache is cleared once it exceeds this.
CACHE_BYTES = 2**26

_SEGMENT_BATCH_SIZE = 4096
_PUNCTUATION = ".,;:!?"
# The second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_PENULTIMATE_BYTES = b"\x80\x81\x9a\xc2"

# Tokenizer pipeline steps for which `split_segments` is guaranteed to split at word boundaries.
_SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORDS_WITHOUT_SPACES = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SAFE_PRE_TOKENIZERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [_WORDS_WITHOUT_SPACES, _BYTE_LEVEL | {"use_regex": False}],
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def _get_pipeline_steps(step: dict | None, steps_key: str) -> list[dict]:
    return step.get(steps_key, [step]) if step else []


def supports_segmentation(config: dict) -> bool:
    """Return whether a parsed tokenizer config is known to produce the same tokens with and without segmentation."""
    delimiters = set(string.whitespace + _PUNCTUATION)
    return (
        all(
            step in _SAFE_NORMALIZERS
            for step in _get_pipeline_steps(config["normalizer"], "normalizers")
        )
        and _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
        in _SAFE_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and not any(
            token["rstrip"]
            or token["single_word"]
            or delimiters & set(token["content"])
            for token in config["added_tokens"]
        )
    )


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace begins or punctuation follows a letter. Return the segments and per-text offsets."""
    data, offsets = flat_bytes(texts)
    content = data.tobytes()

    def match_bytes(values: Iterable[int]) -> np.ndarray:
        return np.frombuffer(
            content.translate(bytes(byte in values for byte in range(256))), bool
        )

    is_space = match_bytes(string.whitespace.encode())
    may_be_space = is_space.copy()
    may_be_space[1:] |= match_bytes(_MULTIBYTE_SPACE_PENULTIMATE_BYTES)[:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~may_be_space[:-1]
    is_boundary[1:-1] |= (
        match_bytes(_PUNCTUATION.encode())[1:]
        & match_bytes(string.ascii_letters.encode())[:-1]
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return to_binary_array(data, bounds, pa.string()), np.searchsorted(bounds, offsets)


class SegmentCache:
    """A size-limited cache for a function that maps segments to lists of integers."""

    def __init__(
        self, compute: Callable[[list[str]], list[list[int]]], limit: int = CACHE_BYTES
    ):
        self._compute, self._limit = compute, limit
        self._forget()

    def _forget(self) -> None:
        self._segments, self._results = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _learn(self, segments: pa.Array) -> None:
        results = [self._results]
        for start in range(0, len(segments), _SEGMENT_BATCH_SIZE):
            batch = (
                segments[start : start + _SEGMENT_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            results.append(to_list_array(*flat_integers(self._compute(batch))))
        self._segments, self._results = pa.concat_arrays(
            [self._segments, segments]
        ), pa.concat_arrays(results)

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results for all segments of the texts, and each text's offsets into them."""
        if self._segments.nbytes + self._results.nbytes > self._limit:
            self._forget()
        segments, offsets = split_segments(texts)
        distinct_segments, indices = dictionary_encode(segments)
        match_idx = (
            pc.index_in(self._segments, distinct_segments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(match_idx >= 0)
        cache_idx = np.full(len(distinct_segments), -1)
        cache_idx[match_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._segments) + np.arange(len(misses))
        self._learn(distinct_segments.take(misses))
        results = self._results.take(cache_idx).take(indices)
        return (
            results.values.to_numpy(),
            results.offsets.to_numpy().astype(np.int64)[offsets],
        )

"""Character, word and line features for classifying text quality in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.llm.arrays import (
    dictionary_encode,
    flat_bytes,
    group_offsets,
    parent_indices,
    split_words,
    segment_sums,
)

# ASCII character classes. Any other ASCII byte is a symbol, and bytes from 0x80 up are non-ASCII.
_ASCII_CHAR_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": " \t\r",
    "line_break": "\n",
    "full_stop": ".",
    "comma": ",;:",
    "exclamation": "!?",
    "bar": "|",
    "quote": "'\"()-",
}
_CHAR_CLASSES = (*_ASCII_CHAR_CLASSES, "symbol", "non_ascii")
_WORD_FEATURES = (
    "words",
    "word_bytes",
    "short_words",
    "long_words",
    "repeated_words",
    "top_word",
    "echoed_words",
)
_LINE_FEATURES = ("line_bytes", "repeated_lines", "finished_lines")

FEATURES = (
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    *_WORD_FEATURES,
    *_LINE_FEATURES,
)


def _classify_byte(byte: int) -> int:
    matches = (
        char_class
        for char_class, characters in _ASCII_CHAR_CLASSES.items()
        if chr(byte) in characters
    )
    return _CHAR_CLASSES.index(next(matches, "symbol" if byte < 0x80 else "non_ascii"))


_BYTE_TO_CHAR_CLASS = bytes(map(_classify_byte, range(256)))


def _mean_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(values, offsets) / np.maximum(np.diff(offsets), 1)


def _keys_within_texts(values: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Encode each (text index, value) pair as a single integer key."""
    return parent_indices(np.diff(offsets)) << 32 | dictionary_encode(values)[1]


def _repetition_ratios(
    keys: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of values that repeat any earlier value and that repeat the most frequent one."""
    keys = np.sort(keys)
    sizes = np.maximum(np.diff(offsets), 1)
    key_offsets = group_offsets(keys)
    text_indices = keys[key_offsets[:-1]] >> 32
    repeats = np.diff(key_offsets) - 1
    max_repeats = np.zeros_like(sizes)
    np.maximum.at(max_repeats, text_indices, repeats)
    return np.bincount(text_indices, repeats, len(sizes)) / sizes, max_repeats / sizes


def _character_features(texts: pa.Array) -> np.ndarray:
    data, offsets = flat_bytes(texts)
    bin_indices = np.repeat(
        np.arange(len(texts)) * len(_CHAR_CLASSES), np.diff(offsets)
    )
    bin_indices += np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    counts = np.bincount(
        bin_indices, minlength=len(texts) * len(_CHAR_CLASSES)
    ).reshape(len(texts), -1)
    return counts.T / np.maximum(np.diff(offsets), 1)


def _word_features(texts: pa.Array) -> list[np.ndarray]:
    words, offsets = split_words(texts)
    sizes = pc.binary_length(words).to_numpy()
    keys = _keys_within_texts(words, offsets)
    means = [
        _mean_per_text(values, offsets) for values in (sizes, sizes <= 3, sizes >= 20)
    ]
    return [
        np.diff(offsets),
        *means,
        *_repetition_ratios(keys, offsets),
        _mean_per_text(np.diff(keys, prepend=-1) == 0, offsets),
    ]


def _line_features(texts: pa.Array) -> list[np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_rtrim_whitespace(line_lists.values)
    offsets = line_lists.offsets.to_numpy().astype(np.int64)
    sizes = pc.binary_length(lines).to_numpy()
    has_end_punctuation = (
        pc.binary_length(pc.ascii_rtrim(lines, '.!?"')).to_numpy() < sizes
    )
    duplicate_ratio, _ = _repetition_ratios(_keys_within_texts(lines, offsets), offsets)
    return [
        _mean_per_text(sizes, offsets),
        duplicate_ratio,
        _mean_per_text(has_end_punctuation, offsets),
    ]


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of `FEATURES` per text. All features are zero for an empty text."""
    return np.column_stack(
        [*_character_features(texts), *_word_features(texts), *_line_features(texts)]
    )

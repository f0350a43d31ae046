"""Ragged array helpers for use inside tasks. Texts, words or runs are stored as one flat array plus offsets."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte translation tables for `split_words`. The second also maps non-alphanumeric ASCII bytes to spaces.
LOWERCASE_TABLE = bytes(range(256)).lower()
LOWERCASE_ALPHANUMERIC_TABLE = bytes(
    (
        byte
        if byte > 0x7F or chr(byte) in string.ascii_lowercase + string.digits
        else ord(" ")
    )
    for byte in LOWERCASE_TABLE
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flattened array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment delimited by ``offsets``."""
    return np.diff(sizes_to_offsets(values)[offsets])


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(is_group_start(*columns)), len(columns[0]))


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges. A range may exceed ``target_size``, but by less than the size of its last item."""
    return pairwise(group_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values, using the golden-ratio multiplier."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and its value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flat_symbols(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like `flat_bytes`, but view the data as unsigned integers of ``width`` bytes and scale the offsets to match."""
    data, offsets = flat_bytes(values)
    return data.view(f"<u{width}"), offsets // width


def flat_integers(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of 32-bit integers and return the values and list offsets."""
    return np.fromiter(chain.from_iterable(rows), np.int32), sizes_to_offsets(
        list(map(len, rows))
    )


def to_binary_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow array with one value per segment. ``data_type`` can be binary (the default) or string."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type or pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(
    texts: pa.Array, translation_table: bytes | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Optionally translate bytes, then split on ASCII whitespace. Return the words and their per-text offsets."""
    data, offsets = flat_bytes(texts)
    if translation_table:
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    tokens = pc.ascii_split_whitespace(to_binary_array(data, offsets, pa.string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and the dictionary index of each input value."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()

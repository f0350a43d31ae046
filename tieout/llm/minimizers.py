"""Byte-level winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A window's minimizer is its substring with the smallest hash. Identical windows have the same minimizer, and adjacent
windows usually share one, so a text splits into a small number of tiles whose windows can be processed together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tieout.llm.arrays import (
    is_group_start,
    flat_bytes,
    group_offsets,
    mix64,
    parent_indices,
    concat_ranges,
)

# Windows per chunk, sized to keep the hashes in the CPU cache.
_CHUNK_SIZE = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)


class Tiles(NamedTuple):
    """Runs of consecutive windows with the same minimizer. ``places`` counts its occurrences in each run."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    minimizer: np.ndarray
    places: np.ndarray


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    span = min(length, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) - span + 1, "<u8", padded, strides=(1,))
    hashes = mix64(uint64_view & np.uint64(256**span - 1))
    while span < length:
        step = min(span, length - span)
        combined = hashes[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, span, 2**64))
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & _POSITION_MASK).view(np.int64)


def _minimizer_changes(
    data: np.ndarray, window: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and minimizer hash of each window where the minimizer position changes."""
    chunks = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(data) - window + 1, _CHUNK_SIZE):
        hashes = _substring_hashes(
            data[offset : offset + _CHUNK_SIZE + window - 1], length
        )
        positions = _sliding_argmin(hashes, window - length + 1)
        starts = np.flatnonzero(is_group_start(positions))
        chunks.append(
            np.stack(
                [
                    offset + starts,
                    offset + positions[starts],
                    hashes[positions[starts]].view(np.int64),
                ]
            )
        )
    starts, positions, hashes = np.concatenate(chunks, axis=1)
    changed = is_group_start(positions)
    return starts[changed], hashes[changed]


def tile_windows(texts: pa.Array, window: int, length: int) -> Tiles:
    """Partition each text's sliding windows of ``window`` bytes into tiles, using minimizers of ``length`` bytes."""
    data, offsets = flat_bytes(texts)
    starts, hashes = _minimizer_changes(data, window, length)
    begin = offsets[:-1]
    end = offsets[1:] - window + 1
    first_tile = np.searchsorted(starts, begin, "right") - 1
    counts = np.where(end > begin, np.searchsorted(starts, end) - first_tile, 0)
    text_idx = parent_indices(counts)
    tile_idx = concat_ranges(first_tile, counts)
    low = np.maximum(starts[tile_idx], begin[text_idx]) - begin[text_idx]
    high = (
        np.minimum(np.append(starts, len(data))[tile_idx + 1], end[text_idx])
        - begin[text_idx]
    )

    # Periodic text repeats the same minimizer, so merge consecutive tiles with equal hashes.
    bounds = group_offsets(text_idx, hashes[tile_idx])
    first, last = bounds[:-1], bounds[1:] - 1
    return Tiles(
        text_idx[first],
        low[first],
        high[last] - low[first],
        hashes[tile_idx[first]],
        np.diff(bounds),
    )

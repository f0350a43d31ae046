"""Detect long periodic runs in text, such as a row of dashes or one word repeated many times.

Their ranks would reset every period, producing a large number of short rank runs. However, the whole periodic run is
known to repeat, and the windows in its middle equal those at its start, so only its two ends need to be ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tieout.llm.arrays import to_binary_array, flat_symbols


def _find_periodic_runs(
    text: bytes, window: int, width: int
) -> Iterator[tuple[int, int, int]]:
    """Probe for a period once per window and extend each match in both directions."""
    data = np.frombuffer(text, f"<u{width}")
    low_bytes = text[::width]
    stop = 0
    probe_size = window // 4 + 1
    for pos in range(0, len(data) - window, window):
        period = (
            low_bytes.find(
                low_bytes[pos : pos + probe_size],
                pos + 1,
                pos + probe_size + window // 2,
            )
            - pos
        )
        if period > 0 and pos >= stop:
            mismatches = np.flatnonzero(data[period:] != data[:-period])
            start = mismatches[mismatches < pos].max(initial=-1) + 1
            stop = (
                mismatches[mismatches >= pos].min(initial=len(data) - period) + period
            )
            if stop - start > 2 * window + period:
                yield start, stop, period


def periodic_stretches(texts: pa.Array, window: int, width: int = 1) -> np.ndarray:
    """Find periodic runs longer than two windows in binary texts. Return text index, start, stop and period arrays."""
    indexed_texts = enumerate(texts.to_pylist())
    runs = [
        (index, *run)
        for index, text in indexed_texts
        for run in _find_periodic_runs(text, window, width)
    ]
    return np.array(runs, np.int64).reshape(-1, 4).T


def collapse_periodic_runs(
    texts: pa.Array, window: int, width: int = 1
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Drop the middle of each periodic run, keeping at least one copy of every window.

    Returns the text index, start offset and content of each remaining part.
    """
    data, offsets = flat_symbols(texts, width)
    text_idx, start, stop, period = periodic_stretches(texts, window, width)
    middle_bounds = offsets[text_idx] + np.stack(
        [start + period + window, stop - window]
    )
    bounds = np.union1d(offsets, middle_bounds)
    part_idx = np.flatnonzero(~np.isin(bounds[:-1], middle_bounds[0]))
    parent_idx = np.searchsorted(offsets, bounds[part_idx], "right") - 1
    return (
        parent_idx,
        bounds[part_idx] - offsets[parent_idx],
        to_binary_array(data, bounds).take(part_idx),
    )

"""Elias-Fano encoding of sorted integers, with random access (Vigna, WSDM 2013).

For n values up to u, the low log2(u / n) bits of each value are bit-packed. The high part of value i sets bit
``high + i`` of a bit vector, so it can be recovered by selecting the i-th set bit. This takes about 2 + log2(u / n)
bits per value. The position of every 128th set bit is sampled, and lookups scan word by word from the preceding sample.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_SAMPLE_INTERVAL = 128
# Header fields: value count, low-bit width, and length of the high bit vector in words.
_HEADER_FORMAT = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_ONE = np.uint64(1)


def _pack_bits(bits: np.ndarray, n_words: int) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 8 * n_words - len(packed))).view("<u8")


def _num_low_words(count: int, width: int) -> int:
    """Return the word count for the low bits, plus one padding word because each lookup reads two adjacent words."""
    return count * width // 64 + 2


@dataclass(frozen=True)
class EliasFano:
    count: int
    width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of up to 2 ** 30 unsigned 64-bit values."""
        values, count = values.astype(np.uint64), len(values)
        width = max((int(values.max(initial=0)) // max(count, 1)).bit_length() - 1, 0)
        low_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        set_positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        high_bits = np.zeros(set_positions.max(initial=0) + 1, bool)
        high_bits[set_positions] = True
        lows = _pack_bits(low_bits[:, :width].ravel(), _num_low_words(count, width))
        highs = _pack_bits(high_bits, (len(high_bits) + 63) // 64)
        return cls(
            count, width, lows, highs, set_positions[::_SAMPLE_INTERVAL].astype("<u4")
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.count, self.width, len(self.highs))
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, width, n_high_words = struct.unpack_from(_HEADER_FORMAT, data)
        lows = np.frombuffer(data, "<u8", _num_low_words(count, width), _HEADER_BYTES)
        highs = np.frombuffer(data, "<u8", n_high_words, _HEADER_BYTES + lows.nbytes)
        return cls(
            count,
            width,
            lows,
            highs,
            np.frombuffer(data[_HEADER_BYTES + lows.nbytes + highs.nbytes :], "<u4"),
        )

    def _select(self, indices: np.ndarray) -> np.ndarray:
        """Return the position of the i-th set bit for each i in ``indices``."""
        word_idx, first_bit = np.divmod(
            self.samples[indices // _SAMPLE_INTERVAL].astype(np.uint64), np.uint64(64)
        )
        bits = self.highs[word_idx] >> first_bit << first_bit
        remaining = indices % _SAMPLE_INTERVAL
        active = np.arange(len(indices))
        while (
            active := active[np.bitwise_count(bits[active]) <= remaining[active]]
        ).size:
            remaining[active] -= np.bitwise_count(bits[active])
            word_idx[active] += _ONE
            bits[active] = self.highs[word_idx[active]]
        bit_offset = np.zeros(len(indices), np.uint64)
        for step in np.array([32, 16, 8, 4, 2, 1], np.uint64):
            popcount = np.bitwise_count(bits >> bit_offset & ((_ONE << step) - _ONE))
            skip = popcount <= remaining
            remaining = remaining - popcount * skip
            bit_offset = bit_offset + step * skip
        return word_idx * np.uint64(64) + bit_offset

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        width = np.uint64(self.width)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"There are only {self.count} values")
        word_idx, shift = np.divmod(indices.astype(np.uint64) * width, np.uint64(64))
        low = self.lows[word_idx] >> shift | self.lows[word_idx + _ONE] << _ONE << (
            np.uint64(63) - shift
        )
        return (self._select(indices) - indices.astype(np.uint64)) << width | low & (
            (_ONE << width) - _ONE
        )

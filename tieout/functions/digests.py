"""Fingerprints of row sets, computed by aggregation to avoid collecting a set on one node."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, bit_xor, lit, to_json, xxhash64

_NUM_HASH_LANES = 2


def hash128(*cols: Column | str) -> list[Column]:
    """Return a 128-bit hash as two longs. The collision probability across a trillion values is about 1 in 10**14."""
    return [xxhash64(lit(lane), *cols) for lane in range(_NUM_HASH_LANES)]


def serialize_cells(cells: Column | str) -> Column:
    """Serialize a row's cells to JSON for hashing, because Spark's array hash ignores the position of nulls."""
    return to_json(cells)


def set_fingerprint(*cols: Column | str) -> Column:
    """Aggregate distinct rows into an order-independent fingerprint by XORing their `hash128` values."""
    return array(*(bit_xor(lane) for lane in hash128(*cols)))

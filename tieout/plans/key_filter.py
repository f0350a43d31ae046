"""A Bloom filter over a table's keys that separates definitely new lines from those that may already be stored.

The filter is a blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a table: each key sets a few bits
of one 64-bit word. It scales with the table and is built and probed using shuffles, so it never has to fit on a
single node.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, isnotnull, lit, pmod, xxhash64

from tieout.functions.amounts import normalize_amount_key
from tieout.operators.dedupe import lines_with_valid_key
from tieout.operators.skew import salted_join
from tieout.schemas import LONG, STRING, Table, required
from tieout.storage.scratch import materialize
from tieout.storage.store import Snapshot, Store, Transaction

# Four keys per word and six bits per key give a false positive rate of about 1 in 250.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def key_filter_table(table: Table) -> Table:
    """Return the companion table that stores the filter's non-zero words.

    Every row also records the filter's word count and the content id of the table it was built from.
    """
    metadata_fields = (required("word_count", LONG), required("content_id", STRING))
    return table.companion(
        "key_filter", required("word", LONG), required("bits", LONG), *metadata_fields
    )


def _with_word_and_mask(lines: DataFrame, word_count: int) -> DataFrame:
    key = (normalize_amount_key("amount"), "date", "description")
    hashed = lines.withColumns(
        {"word": pmod(xxhash64(*key), word_count), "mask": xxhash64(lit("mask"), *key)}
    )
    bits = (
        expr(f"shiftleft(1L, int(shiftright(mask, {6 * index}) & 63))")
        for index in range(_BITS_PER_KEY)
    )
    return hashed.withColumn("mask", reduce(Column.bitwiseOR, bits))


def build_key_filter(store: Store, table: Table) -> Snapshot:
    """Build and commit a Bloom filter for the table's current contents."""

    def write_filter(transaction: Transaction) -> None:
        existing_df = transaction.read(table)
        word_count = existing_df.count() // _KEYS_PER_WORD + 1
        masks = _with_word_and_mask(
            lines_with_valid_key(existing_df), word_count
        ).select("word", "mask")
        # Always write word 0, even if no key sets it, so that an empty table's filter still has a metadata row.
        words = (
            masks.union(store.spark.sql("SELECT 0L, 0L"))
            .groupBy("word")
            .agg(bit_or("mask").alias("bits"))
        )
        metadata = {
            "word_count": lit(word_count).cast("long"),
            "content_id": lit(transaction.base.content_id(table)),
        }
        transaction.replace(key_filter_table(table), words.withColumns(metadata))

    return store.transact(write_filter)[0]


def probe_key_filter(snapshot: Snapshot, table: Table, lines: DataFrame) -> DataFrame:
    """Add a ``maybe_stored`` column that is false only if the line's key is definitely not in the table."""
    words = snapshot.read(key_filter_table(table))
    metadata = words.first()
    if metadata is None or metadata["content_id"] != snapshot.content_id(table):
        raise LookupError(
            f"The key filter of {table.name} is missing or out of date, and could miss stored lines"
        )
    probes = materialize(_with_word_and_mask(lines, metadata["word_count"]))
    joined = salted_join(probes, words.select("word", "bits"), ["word"], "left")
    has_key = isnotnull("date") & normalize_amount_key("amount").isNotNull()
    return joined.select(
        *lines.columns, (has_key & expr("(bits & mask) <=> mask")).alias("maybe_stored")
    )

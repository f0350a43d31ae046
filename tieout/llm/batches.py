"""Helpers for passing rows to Python in bounded-size Arrow chunks, regardless of partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.llm.arrays import group_offsets, chunk_ranges, segment_sums

# Bytes of text processed per chunk. Its tokens and hashes use tens of times as much memory.
CHUNK_BYTES = 2**20
# Chunk size for sorted groups, in rows or in units of the weight column.
CHUNK_WEIGHT = 2**17


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return text that is safe to decode, with invalid UTF-8 bytes converted to replacement characters."""
    return make_valid_utf8(text_or_empty()).alias("text")


def document_key() -> Column:
    """Return a join key that distinguishes documents even with null or duplicate ids. It sorts by id first."""
    # Cast to the type the key has when read back from Parquet to avoid an extra shuffle in joins.
    key = struct(doc_id(), xxhash64(doc_id(), text_or_empty()))
    return key.cast("struct<doc_id: long, digest: long>").alias("identity")


def with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting the texts. Expects at most one small row per document."""
    return df.hint("shuffle_hash")


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start_index, chunk)`` pairs without splitting individual texts."""
    for start, stop in chunk_ranges(pc.binary_length(texts).to_numpy(), chunk_bytes):
        yield start, texts[start:stop]


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each row to zero or more rows, replacing the non-null ``text`` column with the output of ``func``.

    ``func`` takes a chunk of texts and returns columns: each result's source text index, then the ``schema`` columns.
    """
    passthrough_schema = df.drop("text").schema
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(schema)])
    names = passthrough_schema.names
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in iter_text_chunks(batch["text"], chunk_bytes):
                idx, *cols = func(texts)
                yield pa.record_batch(
                    [*(batch[name].take(start + idx) for name in names), *cols],
                    schema=arrow_schema,
                )

    return df.mapInArrow(process_partition, output_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the columns returned by ``func``, each holding one value per text."""
    return flat_map_texts(
        df, lambda texts: (np.arange(len(texts)), *func(texts)), schema, chunk_bytes
    )


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Sequence],
    schema: str,
    weight: str | None = None,
) -> DataFrame:
    """Repartition and sort the rows, then call ``func`` with batches of complete groups and their offsets.

    Keys must be non-null integers. The caller must ensure that no group is large.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def get_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return group_offsets(*(batch[key].to_numpy() for key in keys))

    def process_groups(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        weights = (
            segment_sums(batch[weight].to_numpy(), offsets)
            if weight
            else np.diff(offsets)
        )
        for start, stop in chunk_ranges(weights, CHUNK_WEIGHT):
            bounds = offsets[start : stop + 1]
            yield pa.record_batch(
                list(func(batch[bounds[0] : bounds[-1]], bounds - bounds[0])),
                schema=arrow_schema,
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trailing_group = None
        for batch in filter(len, batches):
            pending = (
                batch
                if trailing_group is None
                else pa.concat_batches([trailing_group, batch])
            )
            complete_offsets = get_offsets(pending)[:-1]
            yield from process_groups(pending, complete_offsets)
            trailing_group = pending[complete_offsets[-1] :]
        if trailing_group is not None:
            yield from process_groups(trailing_group, get_offsets(trailing_group))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def cache_per_worker[Data, Built](
    spark: SparkSession, data: Data, build: Callable[[Data], Built]
) -> Callable[[], Built]:
    """Return a getter for use in tasks that computes ``build(data)`` once per Python worker and caches the result."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build

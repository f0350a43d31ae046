"""Tokenize a corpus into a single stream ordered by ``doc_id``, split into blocks that tasks process independently.

Block boundaries are based on cumulative text size, so they depend only on the data and not on the cluster. Documents
are tokenized map-side, so the token ids are shuffled once and the text is never shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tieout.llm.arrays import (
    to_binary_array,
    flat_bytes,
    flat_integers,
    group_offsets,
    sizes_to_offsets,
)
from tieout.llm.batches import (
    doc_id,
    cache_per_worker,
    iter_text_chunks,
    valid_utf8_text,
    text_or_empty,
)
from tieout.llm.segments import SEGMENT_CHUNK_BYTES, SegmentCache, supports_segmentation
from tieout.operators.numbering import running_totals
from tieout.session import get_task_count
from tieout.storage.scratch import materialize, scratch_scope

BLOCK_BYTES = 2**24
# The block size grows as needed to stay within this count, which caps the list of block boundaries at 17 MiB.
MAX_BLOCKS = 2**20
# Approximate number of tokens per chunk. A task holds one chunk of a block in memory at a time.
STRETCH_TOKENS = 2**23

_BYTES_PER_DOCUMENT = 16
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


@dataclass(frozen=True)
class Encoding:
    """The contents of a ``tokenizers`` file, and the end-of-document token id appended to every document."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Encoding:
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def vocabulary(self) -> dict[str, int]:
        return Tokenizer.from_str(self.definition).get_vocab()

    def id_type(self) -> np.dtype:
        """Return the smallest little-endian dtype, uint16 or uint32, that fits every token id."""
        return np.dtype(
            "<u2" if max(self.end_id, *self.vocabulary().values()) < 2**16 else "<u4"
        )


class TokenChunk(NamedTuple):
    """Consecutive complete documents from the stream, stored as concatenated token ids and document offsets."""

    doc_ids: pa.Array
    tokens: np.ndarray
    offsets: np.ndarray


def _segment_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[list[int]]]:
    """Build a segment encoder with a fast path for the common case of a single word of Latin letters.

    Such words can be normalized character by character and passed directly to the tokenizer model.
    """

    def to_model_input(character: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(character)
            if tokenizer.normalizer
            else character
        )
        return "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    translation_table = {
        ord(character): to_model_input(character) for character in f" {_LATIN_LETTERS}"
    }
    has_alpha_added_token = any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    is_latin_word = re.compile(f" ?[{_LATIN_LETTERS}]+").fullmatch
    tokenize = tokenizer.model.tokenize

    def encode(segment: str) -> list[int]:
        if is_latin_word(segment) and not has_alpha_added_token:
            return [
                token.id for token in tokenize(segment.translate(translation_table))
            ]
        return tokenizer.encode(segment, add_special_tokens=False).ids

    return lambda segments: list(map(encode, segments))


def _text_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    can_segment = supports_segmentation(json.loads(definition))
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return flat_integers([encoding.ids for encoding in encodings])

    return (
        SegmentCache(_segment_encoder(tokenizer)).apply
        if can_segment
        else encode_full_texts
    )


def _stream_order() -> list[Column]:
    """Return the sort columns. The text hash allows a block boundary between documents with equal or null ids."""
    return [doc_id(), xxhash64(text_or_empty()).alias("digest")]


def _sort_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return NumPy records that sort the same way Spark sorts the `_stream_order` columns."""
    columns = rows["doc_id"].is_valid(), rows["doc_id"].fill_null(0), rows["digest"]
    return np.asarray(
        np.rec.fromarrays([column.to_numpy(zero_copy_only=False) for column in columns])
    )


def _compute_block_boundaries(docs: DataFrame, block_bytes: int) -> np.ndarray:
    """Return the `_sort_keys` of the first document in each block, excluding the first block."""
    with scratch_scope(docs.sparkSession):
        size = octet_length(text_or_empty()).cast("long") + _BYTES_PER_DOCUMENT
        sizes = materialize(
            docs.groupBy(*_stream_order()).agg(F.sum(size).alias("size"))
        )
        block_bytes = max(
            block_bytes, (sizes.agg(F.sum("size")).first()[0] or 0) // MAX_BLOCKS + 1
        )
        totals = running_totals(sizes, ["doc_id", "digest"], total="size")
        blocks = totals.groupBy(
            expr(f"(total - size) div {block_bytes}").alias("block")
        )
        boundaries = (
            blocks.agg(F.min(struct("doc_id", "digest")).alias("start"))
            .where("block > 0")
            .select("start.*")
        )
        return np.sort(_sort_keys(boundaries.toArrow()))


def _iter_token_chunks(
    batches: Iterable[pa.RecordBatch], id_type: np.dtype, limit: int
) -> Iterator[TokenChunk]:
    """Group a block's rows into chunks by cumulative token count, regardless of input batch boundaries."""

    def assign_chunk_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        base_offset = 0
        for batch in batches:
            offsets = (
                base_offset
                + sizes_to_offsets(pc.binary_length(batch["ids"]).to_numpy())
                // id_type.itemsize
            )
            chunk_ids, base_offset = offsets[:-1] // limit, offsets[-1]
            yield from (
                (chunk_ids[start], batch[start:stop])
                for start, stop in pairwise(group_offsets(chunk_ids))
            )

    for _, group in groupby(assign_chunk_ids(), lambda item: item[0]):
        rows = pa.concat_batches([batch for _, batch in group])
        data, offsets = flat_bytes(rows["ids"])
        yield TokenChunk(
            rows["doc_id"], data.view(id_type), offsets // id_type.itemsize
        )


def map_token_blocks(
    docs: DataFrame,
    encoding: Encoding,
    block_fn: Callable[[int, Iterator[TokenChunk]], Iterable[Sequence]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Call ``block_fn`` with each block's index and token chunks. It must yield lists of columns matching ``schema``.

    Documents with a null id sort first. Those with the same id are ordered by the signed XXH64 (seed 42) of their text.
    """
    spark = docs.sparkSession
    id_type = encoding.id_type()
    end_id = encoding.end_id
    limit = STRETCH_TOKENS
    boundaries = _compute_block_boundaries(docs, block_bytes)
    boundaries_bc = spark.sparkContext.broadcast(boundaries)
    get_encoder = cache_per_worker(spark, encoding.definition, _text_encoder)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in iter_text_chunks(batch["text"], SEGMENT_CHUNK_BYTES):
                rows = batch[start : start + len(texts)]
                block = np.searchsorted(
                    boundaries_bc.value, _sort_keys(rows), "right"
                ).astype(np.int32)
                tokens, offsets = get_encoder()(texts)
                terminated_tokens = np.insert(
                    tokens.astype(id_type), offsets[1:], end_id
                )
                ids = to_binary_array(
                    terminated_tokens, offsets + np.arange(len(offsets))
                )
                yield pa.record_batch(
                    {
                        "block": block,
                        "doc_id": rows["doc_id"],
                        "digest": rows["digest"],
                        "ids": ids,
                    }
                )

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[start:stop]
            for batch in batches
            for start, stop in pairwise(group_offsets(batch["block"].to_numpy()))
        )
        for block, block_slices in groupby(
            slices, lambda batch: batch["block"][0].as_py()
        ):
            for columns in block_fn(
                block, _iter_token_chunks(block_slices, id_type, limit)
            ):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    keyed = docs.select(*_stream_order(), valid_utf8_text())
    encoded = keyed.mapInArrow(
        encode_batches, "block int, doc_id long, digest long, ids binary"
    )
    partitioned = encoded.repartitionById(
        min(len(boundaries) + 1, get_task_count(spark)), "block"
    )
    return partitioned.sortWithinPartitions(
        "block", "doc_id", "digest", "ids"
    ).mapInArrow(process_blocks, schema)

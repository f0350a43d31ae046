"""Binary files of token ids that can be memory-mapped for training.

Each file stores consecutive documents: a 64-byte header, the concatenated token ids as little-endian 16- or 32-bit
integers, and then the document boundaries and ``doc_id`` values, both `EliasFano`-encoded. A Parquet ``manifest``
table in the same folder lists each file with its starting token offset.

Each task attempt writes to unique file names, and the manifest is written last and lists only files from successful
attempts. A lost executor can therefore leave an orphaned file, but cannot corrupt the dataset.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tieout.llm.arrays import to_binary_array, chunk_ranges
from tieout.llm.elias_fano import EliasFano
from tieout.llm.token_stream import BLOCK_BYTES, Encoding, TokenChunk, map_token_blocks
from tieout.operators.numbering import running_totals
from tieout.operators.skew import repartition_across_tasks
from tieout.storage.folders import Folder
from tieout.storage.scratch import materialize_step, scratch_scope

MANIFEST = "manifest"

_MAGIC = b"TOKENS01"
# Magic, bytes per token id, token count, null doc_id count, minimum doc_id, boundary index bytes, doc_id index bytes.
_HEADER = "<8sQQQqQQ8x"
_HEADER_BYTES = struct.calcsize(_HEADER)
_TOKEN_BATCH_SIZE = 2**20
# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3"}


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    scheme, rest = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _write_file(uri: str, chunk: TokenChunk) -> None:
    doc_ids = chunk.doc_ids.drop_null().to_numpy()
    min_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    indexes = [
        EliasFano.encode(values).to_bytes()
        for values in (chunk.offsets, doc_ids - min_doc_id)
    ]
    sizes = chunk.tokens.itemsize, len(chunk.tokens), chunk.doc_ids.null_count
    header = struct.pack(_HEADER, _MAGIC, *sizes, min_doc_id, *map(len, indexes))
    file_system, path = _resolve_uri(uri)
    with file_system.open_output_stream(path) as file:
        for section in (header, chunk.tokens, *indexes):
            file.write(section)


class TokenFile:
    """Random-access reader for an open token file. Only the header and the two indexes are loaded eagerly."""

    def __init__(self, file: pa.NativeFile):
        header = file.read_at(_HEADER_BYTES, 0).ljust(_HEADER_BYTES)
        (
            magic,
            width,
            n_tokens,
            self._unnamed,
            self._smallest,
            boundary_bytes,
            id_bytes,
        ) = struct.unpack(_HEADER, header)
        index_offset = _HEADER_BYTES + width * n_tokens
        if magic != _MAGIC or file.size() != index_offset + boundary_bytes + id_bytes:
            raise ValueError("This is not a complete token file")
        self._file = file
        self._id_type = np.dtype(f"<u{width}")
        self._boundaries = EliasFano.from_bytes(
            file.read_at(boundary_bytes, index_offset)
        )
        self._doc_ids = EliasFano.from_bytes(
            file.read_at(id_bytes, index_offset + boundary_bytes)
        )

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at a zero-based index."""
        return self.tokens(*self.offsets(np.array([index, index + 1])))

    def offsets(self, indices: np.ndarray) -> np.ndarray:
        """Return the starting token offset within the file for each document index."""
        return self._boundaries.take(indices).astype(np.int64)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        width = self._id_type.itemsize
        return np.frombuffer(
            self._file.read_at((stop - start) * width, _HEADER_BYTES + start * width),
            self._id_type,
        )

    def doc_ids(self) -> pa.Array:
        non_null_ids = (
            self._doc_ids.take(np.arange(self._doc_ids.count)).astype(np.int64)
            + self._smallest
        )
        return pa.concat_arrays(
            [pa.nulls(self._unnamed, pa.int64()), pa.array(non_null_ids)]
        )


def _write_block(
    block: int, stretches: Iterator[TokenChunk], folder: str
) -> Iterator[list]:
    for part, chunk in enumerate(stretches):
        file_name = f"{block:07}-{part:06}-{uuid.uuid4().hex}.tokens"
        _write_file(f"{folder}/{file_name}", chunk)
        yield [[file_name], [len(chunk.doc_ids)], [len(chunk.tokens)]]


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        file_system, path = _resolve_uri(f"{folder}/{entry['file']}")
        with file_system.open_input_file(path) as source:
            reader = TokenFile(source)
            doc_ids, offsets = reader.doc_ids(), reader.offsets(
                np.arange(len(reader) + 1)
            )
            for start, stop in chunk_ranges(np.diff(offsets), _TOKEN_BATCH_SIZE):
                bounds = offsets[start : stop + 1]
                ids = to_binary_array(
                    reader.tokens(bounds[0], bounds[-1]).astype("<u4"),
                    bounds - bounds[0],
                )
                columns = [
                    doc_ids[start:stop],
                    entry["start"] + bounds[:-1],
                    np.diff(bounds),
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def write_token_files(
    docs: DataFrame, encoding: Encoding, folder: str, block_bytes: int = BLOCK_BYTES
) -> None:
    """Tokenize each row and write the ids in ascending ``doc_id`` order, with about ``block_bytes`` of text per file.

    ``folder`` must be accessible to all executors and must not already contain a dataset. A null or empty text is
    encoded as just the end-of-document token. Null ids sort first, rows with the same id are ordered by text hash, and
    duplicate rows are preserved. An empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.holds(MANIFEST):
        raise FileExistsError(f"{folder} already holds token files")
    target.create()
    write_fn = partial(_write_block, folder=target.uri)
    schema = "file string, n_docs long, n_tokens long"
    with scratch_scope(spark):
        files = materialize_step(
            spark,
            lambda: map_token_blocks(docs, encoding, write_fn, schema, block_bytes),
        )
        totals = running_totals(files, ["file"], stop="n_tokens")
        totals.selectExpr(*files.columns, "stop - n_tokens AS start").write.parquet(
            f"{target.uri}/{MANIFEST}"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    uri = Folder(spark, folder).uri
    files = repartition_across_tasks(spark.read.parquet(f"{uri}/{MANIFEST}"), "file")
    return files.mapInArrow(
        partial(_read_files, folder=uri),
        "doc_id long, start long, n_tokens long, ids binary",
    )

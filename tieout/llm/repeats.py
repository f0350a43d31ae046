"""Suffix-array deduplication: remove every long substring that is repeated in a corpus (Lee et al., ACL 2022).

Most text is unique, and ranking it byte by byte would shuffle many times the corpus size. A screening pass therefore
first filters out windows with a unique minimizer, which are guaranteed to be unique. The remaining passages are
deduplicated and passed to `prefix_doubling`. Hash collisions during screening cost time but never change the result.

Repeated word sequences are found the same way, using each word's 64-bit hash in place of a byte.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from tieout.llm.arrays import to_binary_array, dictionary_encode, split_words
from tieout.llm.batches import (
    flat_map_texts,
    document_key,
    map_texts,
    text_or_empty,
    with_hash_join_hint,
)
from tieout.llm.byte_ranges import ByteSlicer, with_byte_slicer
from tieout.llm.minimizers import tile_windows
from tieout.llm.prefix_doubling import (
    PREFIXES_PER_BUCKET,
    INITIAL_DEPTH,
    SLOT_SIZE,
    find_repeated_ranges,
)
from tieout.operators.skew import salted_join
from tieout.storage.scratch import materialize, materialize_step

MIN_BYTES = 400
_PASSAGE_WINDOWS = SLOT_SIZE // 2
_PASSAGES_PER_TASK = 2**23
_WORD_WIDTH = 8
# Sized so that a full bucket of word prefixes uses as much memory as a full bucket of byte prefixes.
_WORD_DOUBLING = {
    "first_depth": INITIAL_DEPTH // 2,
    "bucket_prefixes": PREFIXES_PER_BUCKET // 4,
}


def _merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent spans and return one row per ``key`` with its sorted ``spans``."""
    window = Window.partitionBy(key).orderBy("start", "stop")
    max_stop = F.max("stop").over(window.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn(
        "opening", when(max_stop.isNull() | (col("start") > max_stop), col("start"))
    )
    grouped = marked.withColumn("start", F.max("opening").over(window))
    merged = grouped.groupBy(key, "start").agg(F.max("stop").alias("stop"))
    return merged.groupBy(key).agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )


def _build_screening_tiles(texts: pa.Array, min_bytes: int) -> tuple:
    tiles = tile_windows(texts, min_bytes, (min_bytes + 1) // 2)
    return (
        tiles.text,
        tiles.start,
        tiles.start + tiles.windows + min_bytes - 1,
        tiles.minimizer,
        tiles.places,
    )


def _hash_words(texts: pa.Array, width: int) -> pa.Array:
    """Encode each text as its concatenated word hashes, each truncated to ``width`` bytes."""
    words, offsets = split_words(texts)
    vocabulary, indices = dictionary_encode(words.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary.to_pylist()), np.uint64, len(vocabulary)
    )
    return to_binary_array(hashes.astype(f"<u{width}")[indices], offsets)


def _find_candidate_spans(
    docs: DataFrame, tile_fn: Callable[[pa.Array], tuple]
) -> DataFrame:
    """Return spans covering all repeated windows of each document, keyed by its ``digest``."""
    tiles = materialize(
        flat_map_texts(
            docs.select(document_key()["digest"].alias("digest"), text_or_empty()),
            tile_fn,
            "start int, stop int, minimizer long, places int",
        )
    )
    repeated = (
        tiles.groupBy("minimizer")
        .agg(F.sum("places").alias("places"))
        .filter("places > 1")
        .select("minimizer")
    )
    return _merge_spans(
        salted_join(tiles.drop("places"), repeated, ["minimizer"], "left_semi"),
        "digest",
    )


def _find_candidate_documents(
    docs: DataFrame, tile_fn: Callable[[pa.Array], tuple]
) -> DataFrame:
    """Return ``identity``, ``text`` and ``spans`` for documents with at least one candidate span."""
    spans = materialize_step(
        docs.sparkSession, lambda: _find_candidate_spans(docs, tile_fn)
    )
    texts = docs.select(document_key(), text_or_empty())
    return texts.join(
        with_hash_join_hint(spans), col("identity.digest") == col("digest")
    ).drop("digest")


def _extract_candidate_passages(
    candidates: DataFrame, length: int, width: int = 1
) -> DataFrame:
    """Extract the text of candidate spans. Long spans are split with overlap so that each window is in one passage."""
    max_windows = _PASSAGE_WINDOWS // width

    def split_span(span: Column, cut: ByteSlicer) -> Column:
        def extract_passage(start: Column) -> Column:
            stop = least(span["stop"], start + max_windows + length - 1)
            return struct(
                start.alias("start"), cut(start * width, stop * width).alias("text")
            )

        return transform(
            sequence(span["start"], span["stop"] - length, lit(max_windows)),
            extract_passage,
        )

    passages = with_byte_slicer(
        col("text"),
        lambda cut: flatten(transform("spans", lambda span: split_span(span, cut))),
    )
    return (
        candidates.select("identity", inline(passages))
        .filter(F.length("text") >= length * width)
        .withColumns(
            {
                "content": unhex(sha2("text", 256)),
                "size": (F.length("text") / width).cast("int"),
            }
        )
    )


def _passage_id() -> Column:
    """Return Spark's unique row id with fewer bits for the row number, leaving room for positions in the passage."""
    row_idx = monotonically_increasing_id() % 2**33
    checked_idx = when(row_idx < _PASSAGES_PER_TASK, row_idx).otherwise(
        raise_error("Use more shuffle partitions")
    )
    return spark_partition_id().cast("long") * _PASSAGES_PER_TASK + checked_idx


def _find_passage_spans(
    occurrences: DataFrame, min_bytes: int, **doubling: int
) -> DataFrame:
    location = struct("identity", col("start").alias("base"))
    distinct_passages = occurrences.groupBy("content").agg(
        first("text").alias("text"),
        F.min(location).alias("place"),
        count("*").alias("copies"),
    )
    passages = materialize(distinct_passages.withColumn("passage", _passage_id()))
    repeated_ranges = _merge_spans(
        find_repeated_ranges(passages, min_bytes, **doubling), "passage"
    )
    partial_spans = (
        repeated_ranges.join(
            passages.filter("copies = 1").select("passage", "place.*"), "passage"
        )
        .select("identity", "base", inline("spans"))
        .selectExpr("identity", "base + start AS start", "base + stop AS stop")
    )
    # A duplicated passage repeats in full, so it is ranked only to find its matches in other passages.
    duplicates = salted_join(
        occurrences.drop("text"),
        passages.filter("copies > 1"),
        ["content"],
        "left_semi",
    )
    full_spans = duplicates.selectExpr("identity", "start", "start + size AS stop")
    return _merge_spans(partial_spans.unionByName(full_spans), "identity")


def _find_byte_spans(docs: DataFrame, min_bytes: int, **doubling: int) -> DataFrame:
    candidates = _find_candidate_documents(
        docs, partial(_build_screening_tiles, min_bytes=min_bytes)
    )
    return _find_passage_spans(
        materialize(_extract_candidate_passages(candidates, min_bytes)),
        min_bytes,
        **doubling,
    )


def _find_word_spans(docs: DataFrame, min_words: int, **doubling: int) -> DataFrame:
    candidates = _find_candidate_documents(
        docs, lambda texts: _build_screening_tiles(_hash_words(texts, 1), min_words)
    )
    hashed = map_texts(
        candidates, lambda texts: [_hash_words(texts, _WORD_WIDTH)], "text binary"
    )
    passages = materialize(_extract_candidate_passages(hashed, min_words, _WORD_WIDTH))
    spans = _find_passage_spans(
        passages, min_words, width=_WORD_WIDTH, **(_WORD_DOUBLING | doubling)
    )
    return spans.withColumnRenamed("spans", "word_spans")


def _with_spans(
    docs: DataFrame, min_bytes: int, min_words: int | None = None, **doubling: int
) -> DataFrame:
    """Return each row as a ``doc`` struct with its ``text``, repeated ``spans`` and, optionally, ``word_spans``."""
    if not 1 <= min_bytes <= _PASSAGE_WINDOWS:
        raise ValueError(f"min_bytes must be from 1 to {_PASSAGE_WINDOWS}")
    span_finders = {"spans": partial(_find_byte_spans, docs, min_bytes, **doubling)}
    if min_words is not None:
        if not 1 <= min_words <= _PASSAGE_WINDOWS // _WORD_WIDTH:
            raise ValueError(
                f"min_words must be from 1 to {_PASSAGE_WINDOWS // _WORD_WIDTH}"
            )
        span_finders["word_spans"] = partial(
            _find_word_spans, docs, min_words, **doubling
        )

    df = docs.select(document_key(), struct("*").alias("doc"))
    for find_spans in span_finders.values():
        df = df.join(
            with_hash_join_hint(materialize_step(docs.sparkSession, find_spans)),
            "identity",
            "left",
        )
    span_exprs = (f"coalesce({name}, array()) AS {name}" for name in span_finders)
    return df.selectExpr("doc", "coalesce(string(doc.text), '') AS text", *span_exprs)


def _text_outside_spans(cut: ByteSlicer) -> Column:
    starts = array_prepend(col("spans.stop"), 0)
    stops = array_append(col("spans.start"), octet_length("text"))
    return array_join(
        zip_with(starts, stops, lambda start, stop: cut(start, stop).cast("string")), ""
    )


def _character_boundary(offset: Column, direction: int, cut: ByteSlicer) -> Column:
    """Return the nearest offset in ``direction`` that does not point to a UTF-8 continuation byte."""
    positions = [offset + direction * step for step in range(4)]
    mid_char = [
        cut(pos, pos + 1).between(lit(b"\x80"), lit(b"\xbf")) for pos in positions
    ]
    return coalesce(
        *(
            when(~is_mid_char & (pos >= 0), pos)
            for pos, is_mid_char in zip(positions, mid_char)
        ),
        offset,
    )


def _align_span_to_characters(span: Column, cut: ByteSlicer) -> Column:
    start = _character_boundary(span["start"], 1, cut)
    stop = _character_boundary(span["stop"], -1, cut)
    return struct(start.alias("start"), greatest(start, stop).alias("stop"))


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    min_words: int | None = None,
    **doubling: int,
) -> DataFrame:
    """Find all bytes covered by a substring of ``min_bytes`` bytes that also occurs elsewhere in the corpus.

    All occurrences count, including overlapping ones and those within one document. Matches never cross document
    boundaries. For every row, returns ``doc_id``, ``n_bytes``, the maximal ``spans`` (``start`` and ``stop`` as UTF-8
    byte offsets), and the bytes outside them as ``kept``. Texts that are null, empty or shorter than ``min_bytes``
    have no spans. Duplicate rows count as repeats of each other. Extra keyword arguments are passed to
    `find_repeated_ranges`.

    If ``min_words`` is set, also returns ``word_spans``: the maximal spans, as zero-based word offsets, covered by
    repeated sequences of that many words, regardless of byte length. Words are delimited by any run of ASCII
    whitespace and compared by 64-bit hash. These spans do not affect ``kept``.
    """
    return _with_spans(
        docs.select("doc_id", "text"), min_bytes, min_words, **doubling
    ).select(
        col("doc.doc_id").cast("long").alias("doc_id"),
        octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        with_byte_slicer(col("text"), _text_outside_spans).cast("binary").alias("kept"),
        *([] if min_words is None else ["word_spans"]),
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    only_if: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Remove the spans found by `find_repeats` from each document's text, preserving all columns.

    Characters only partly covered by a span are kept, so texts remain valid UTF-8. Documents with no remaining text
    are dropped. Documents without spans, including null and empty ones, are unchanged. If ``only_if`` is set, a span
    is removed only when its text satisfies that predicate.
    """

    def select_spans_to_remove(cut: ByteSlicer) -> Column:
        spans = col("spans")
        if only_if is not None:
            spans = F.filter(
                spans,
                lambda span: only_if(cut(span["start"], span["stop"]).cast("string")),
            )
        return transform(spans, lambda span: _align_span_to_characters(span, cut))

    df = _with_spans(docs, min_bytes).withColumn(
        "spans", with_byte_slicer(col("text"), select_spans_to_remove)
    )
    is_fully_removed = exists(
        "spans", lambda span: span["stop"] - span["start"] == octet_length("text")
    )
    text = when(
        size("spans") > 0, with_byte_slicer(col("text"), _text_outside_spans)
    ).otherwise(col("doc.text"))
    return (
        df.filter(~is_fully_removed)
        .select(col("doc").withField("text", text).alias("doc"))
        .select("doc.*")
    )

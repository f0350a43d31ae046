"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and covering LSH (Pagh, SODA 2016).

Fingerprints are bucketed into one hash table per bit mask. For any set of ``radius`` bits, at least one mask ignores
them all, so every pair within the Hamming radius collides in some bucket and there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    struct,
)

from tieout.llm.arrays import (
    LOWERCASE_TABLE,
    flat_bytes,
    parent_indices,
    concat_ranges,
    split_words,
)
from tieout.llm.batches import (
    document_key,
    map_sorted_groups,
    map_texts,
    text_or_empty,
    with_hash_join_hint,
)
from tieout.operators.components import connected_components
from tieout.operators.skew import salted_join
from tieout.operators.tasks import map_rows
from tieout.storage.scratch import materialize, materialize_step

SHINGLE_WORDS = 4
RADIUS = 4
# Maximum number of fingerprints a task compares per bucket. Larger buckets are split using refined masks.
BUCKET_LIMIT = 2**14

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**18
_SMALL_BUCKET = 64
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_BUCKET_KEYS = ["mask", "key"]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray]:
    words, word_offsets = split_words(texts, LOWERCASE_TABLE)
    data, byte_offsets = flat_bytes(pc.binary_join_element_wise(words, "", " "))
    buffer = data.tobytes()
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices = parent_indices(n_shingles)
    first_words = concat_ranges(word_offsets[:-1], n_shingles)

    bit_counts = np.zeros((len(texts), 8, 8))
    for i in range(0, len(text_indices), _SHINGLE_BATCH_SIZE):
        text_idx, word_idx = (
            text_indices[i : i + _SHINGLE_BATCH_SIZE],
            first_words[i : i + _SHINGLE_BATCH_SIZE],
        )
        stops = (
            byte_offsets[
                np.minimum(word_idx + shingle_words, word_offsets[text_idx + 1])
            ]
            - 1
        )
        shingles = [
            buffer[start:stop]
            for start, stop in zip(byte_offsets[word_idx].tolist(), stops.tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)),
            "<u8",
            len(shingles),
        )
        for byte_idx, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            byte_counts = np.bincount(
                text_idx * 256 + byte_values, minlength=len(texts) * 256
            ).reshape(-1, 256)
            bit_counts[:, byte_idx] += byte_counts @ _BYTE_TO_BITS
    majority = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return (np.packbits(majority, bitorder="little").view("<i8"),)


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks that extend ``base_mask``. For any ``radius`` other bits, some mask excludes them all.

    Each free bit is labelled with a vector of ``radius + 1`` bits, and mask v contains the bits whose label is not
    orthogonal to v. Since ``radius`` labels cannot span the whole space, some v is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    # Assign unit vectors first, so that every mask gains a bit as long as more than ``radius`` bits are free.
    labels = sorted(
        vectors, key=lambda vector: (vector.bit_count() % 2 == 0, vector.bit_count())
    )
    bit_labels = list(
        zip((bit for bit in range(64) if not base_mask >> bit & 1), cycle(labels))
    )
    masks = {
        base_mask
        | sum(((label & v).bit_count() % 2) << bit for bit, label in bit_labels)
        for v in vectors
    }
    return sorted((mask + 2**63) % 2**64 - 2**63 for mask in masks)


def _spanning_edges(fingerprints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of a bucket, which preserves connectivity with fewer edges than fingerprints."""
    unvisited, frontier = fingerprints, []
    while unvisited.size:
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        source = frontier.pop()
        in_radius = np.bitwise_count(unvisited ^ source) <= radius
        if in_radius.any():
            neighbors = unvisited[in_radius]
            unvisited = unvisited[~in_radius]
            frontier.extend(neighbors)
            yield from zip(repeat(source), neighbors)


def _find_candidate_buckets(
    hashes: np.ndarray, sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Return the indices of all large buckets, and of small buckets that contain a pair within the radius.

    With billions of fingerprints, nearly every bucket has a few false positives, so small buckets are checked in bulk.
    """
    bucket_ids = parent_indices(sizes)
    is_candidate = sizes > _SMALL_BUCKET
    for lag in range(1, sizes[~is_candidate].max(initial=0)):
        is_match = (np.bitwise_count(hashes[lag:] ^ hashes[:-lag]) <= radius) & (
            bucket_ids[lag:] == bucket_ids[:-lag]
        )
        is_candidate[bucket_ids[lag:][is_match]] = True
    return np.flatnonzero(is_candidate)


def _link_buckets(
    entries: pa.RecordBatch, buckets: np.ndarray, radius: int
) -> np.ndarray:
    fingerprints = entries["fingerprint"].to_numpy().view(np.uint64)
    candidate_indices = _find_candidate_buckets(fingerprints, np.diff(buckets), radius)
    candidate_buckets = (
        fingerprints[buckets[i] : buckets[i + 1]] for i in candidate_indices
    )
    edges = [
        edge for bucket in candidate_buckets for edge in _spanning_edges(bucket, radius)
    ]
    return np.array(edges, np.uint64).reshape(-1, 2).view(np.int64).T


def _refine_masks(buckets: Iterator[tuple], radius: int) -> Iterator[tuple]:
    return ((mask, key, covering_masks(radius, mask)) for mask, key in buckets)


def link_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges that give the same connected components as all fingerprint pairs within the radius.

    The input must be materialized and have distinct ``fingerprint`` values. Fingerprints in an oversized bucket agree
    on its masked bits, so the bucket is split with covering masks over the remaining bits. Each round roughly halves
    the free bits, and a bucket with f free bits has at most 2 ** f fingerprints.
    """
    limit, edge_dfs = max(bucket_limit, 2**radius), []
    masks = array(*(lit(mask).cast("long") for mask in covering_masks(radius)))
    entries = fingerprints.select("fingerprint", explode(masks).alias("mask"))

    def build_edges(df: DataFrame) -> DataFrame:
        link_fn = partial(_link_buckets, radius=radius)
        return map_sorted_groups(
            df, _BUCKET_KEYS, ["fingerprint"], link_fn, "fingerprint long, other long"
        )

    while True:
        keyed = entries.withColumn("key", expr("fingerprint & mask"))
        oversized_keys = (
            keyed.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(col("count") > limit)
            .select(*_BUCKET_KEYS)
        )
        refine_fn = partial(_refine_masks, radius=radius)
        oversized = materialize(
            map_rows(
                oversized_keys, refine_fn, "mask long, key long, finer array<long>"
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs, build_edges(keyed))
        edge_dfs.append(
            build_edges(salted_join(keyed, oversized, _BUCKET_KEYS, "left_anti"))
        )
        refined = salted_join(keyed, oversized, _BUCKET_KEYS).select(
            "fingerprint", explode("finer").alias("mask")
        )
        entries = materialize(refined.distinct())


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int, bucket_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``fingerprint`` and each fingerprint's ``leader`` (the first document in its cluster)."""
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    doc_hashes = materialize(
        map_texts(
            docs.select(document_key(), text_or_empty()),
            fingerprint_fn,
            "fingerprint long",
        )
    )

    def find_leaders() -> DataFrame:
        sort_key = struct(isnull("identity.doc_id").alias("lacks_id"), "identity")
        unique_hashes = materialize(
            doc_hashes.groupBy("fingerprint").agg(F.min(sort_key).alias("earliest"))
        )
        components = connected_components(
            link_fingerprints(unique_hashes, radius, bucket_limit)
        )
        labelled = unique_hashes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        members = materialize(
            labelled.withColumn("component", coalesce("component", "fingerprint"))
        )
        leaders = members.groupBy("component").agg(
            F.min("earliest")["identity"].alias("leader")
        )
        return salted_join(members.drop("earliest"), leaders, ["component"]).select(
            "fingerprint", "leader"
        )

    return doc_hashes, materialize_step(docs.sparkSession, find_leaders)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its cluster).

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in more than half of
    the shingles' XXH64 hashes; a tie gives 0. A text shorter than a shingle counts as one shingle, and a text that is
    null or has no words gets fingerprint 0. Documents are clustered transitively when at most ``radius`` bits differ.
    Rows with a null id are clustered like any other; a cluster of only such rows has a null ``component_id``.
    """
    doc_hashes, leaders = _cluster_fingerprints(
        docs, shingle_words, radius, bucket_limit
    )
    clustered = salted_join(doc_hashes, leaders, ["fingerprint"])
    return clustered.selectExpr(
        "identity.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the smallest id in each `group_near_duplicates` cluster, preserving all columns.

    Null ids sort last. Ties between rows with the same id are broken deterministically.
    """
    doc_hashes, leaders = _cluster_fingerprints(
        docs, shingle_words, radius, BUCKET_LIMIT
    )
    keyed = docs.select(document_key(), struct("*").alias("doc"))
    if not doc_hashes.groupBy("identity").count().filter("count > 1").isEmpty():
        dedupe_window = Window.partitionBy("identity").orderBy(
            col("doc").dropFields("text").cast("string")
        )
        keyed = keyed.withColumn("copy", row_number().over(dedupe_window)).filter(
            "copy = 1"
        )
    return keyed.join(
        with_hash_join_hint(leaders.selectExpr("leader AS identity")),
        "identity",
        "left_semi",
    ).select("doc.*")

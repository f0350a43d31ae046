"""Test SimHash grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import to_multiset, create_df
from tieout.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)


def _to_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return _to_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def _connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_components(
    fingerprints: set[int], radius: int = 4
) -> dict[int, frozenset]:
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    )
    return _connected_components(fingerprints, edges)


def test_groups_match_brute_force(strained_spark):
    base_text = generate_text(1, 600)
    rows = [(i, f"{base_text} {generate_text(i, i)}") for i in range(1, 40)]
    rows += [
        (50, base_text.upper()),
        (51, "two  WORDS"),
        (52, "Two\twords\n"),
        (53, "one two three four five"),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = brute_force_components(
        {fingerprint for _, fingerprint in fingerprints}
    )

    def get_canonical_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in components[fingerprint] and doc_id
            ),
            default=None,
        )

    assert max(map(len, components.values())) > 3
    expected = [
        (doc_id, fingerprint, get_canonical_id(fingerprint))
        for doc_id, fingerprint in fingerprints
    ]
    assert to_multiset(
        group_near_duplicates(create_documents_df(strained_spark, rows))
    ) == to_multiset(expected)


@pytest.mark.parametrize("bucket_limit", [1, 10**6])
def test_oversized_buckets_preserve_connected_components(strained_spark, bucket_limit):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(64) | 2**63
    fingerprints = {
        _to_int64(base_fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), 3)))
        for _ in range(150)
    }
    edges_df = link_fingerprints(
        create_df(strained_spark, zip(fingerprints), "fingerprint long"),
        2,
        bucket_limit,
    )
    expected = brute_force_components(fingerprints, 2)
    assert _connected_components(
        fingerprints, to_multiset(edges_df)
    ) == expected and 1 < len(set(expected.values())) < len(fingerprints)


@settings(deadline=None, database=None)
@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), max_size=5))
def test_at_least_one_mask_excludes_all_differing_bits(shared_mask, differing_bits):
    diff_mask = sum(1 << bit for bit in differing_bits)
    shared_mask &= ~diff_mask
    masks = covering_masks(len(differing_bits), shared_mask)
    assert any(mask & diff_mask == 0 for mask in masks) and all(
        mask & shared_mask == shared_mask for mask in masks
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 900)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    rows = [
        (7, text_a),
        (3, text_a + " more"),
        (None, text_a),
        (4, text_b),
        (4, text_b),
        (None, text_c),
    ]
    rows += [(9, None), (8, "")]
    expected = [(3, text_a + " more"), (4, text_b), (None, text_c), (8, "")]
    assert to_multiset(
        drop_near_duplicates(create_documents_df(spark, rows))
    ) == to_multiset(with_extra_columns(expected))


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).isEmpty()

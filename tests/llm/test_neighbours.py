"""Test graph-based approximate nearest neighbour search against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.support import to_multiset, create_df
from tieout.llm.neighbours import build_index, exact_neighbours, recall, search_index
from tieout.llm.pruned_graph import NO_NODE, GraphParams, robust_prune

VECTOR_SCHEMA = "vec_id long, embedding array<float>, shard int, score double"


def brute_force_neighbours(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> dict[tuple[int, int], float]:
    """Return the top-k inner products for ids divisible by 20, keyed by (query, neighbour) and excluding self-matches."""
    pair_scores = {}
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = (vectors.astype(float) * vectors[query_idx]).sum(axis=1)
        top_k = [
            neighbour_idx
            for neighbour_idx in np.lexsort((ids, -scores))[: k + 1]
            if neighbour_idx != query_idx
        ][:k]
        pair_scores |= {
            (ids[query_idx], ids[neighbour_idx]): scores[neighbour_idx]
            for neighbour_idx in top_k
        }
    return pair_scores


def _generate_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 48))
    if kind == "uneven lengths":
        vectors *= rng.lognormal(0, 0.5, (len(vectors), 1))
    if kind == "copies":
        vectors[1::3] = vectors[1]
        vectors[2::3] = vectors[2] + 0.05 * vectors[2::3]
    return vectors.astype(np.float32)


@pytest.mark.parametrize("kind", ["plain", "uneven lengths", "copies"])
def test_recall_is_at_least_90_percent(spark, kind):
    vectors = _generate_vectors(kind)
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df, shard_rows=3000)
    queries = vectors_df.filter("vec_id % 20 = 0")
    expected = brute_force_neighbours(np.arange(len(vectors)), vectors, 20)
    hits = search_index(index, queries, 20, block_rows=200).collect()
    actual = {(hit.query_id, hit.vec_id): hit.score for hit in hits}
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.9 * len(expected)
    assert all(score == expected.get(pair, score) for pair, score in actual.items())
    assert index.selectExpr("sum(size(vec_ids))").first()[0] == len(vectors)


def test_handles_invalid_vectors_duplicates_and_ties(strained_spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0, 5.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (5, [-1.0, 0.0]),
    ]
    vectors_df = create_df(
        strained_spark,
        [*valid_rows, (6, [9.0]), (None, [7.0, 7.0]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    index = build_index(vectors_df, shard_rows=2)
    queries = vectors_df.filter("vec_id = 1 OR vec_id > 5")
    approx_df = search_index(index, queries, 20)
    exact_df = exact_neighbours(index, queries, 20)
    assert (
        to_multiset(approx_df)
        == to_multiset(exact_df)
        == to_multiset(
            [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 2.0), (1, 4, 5, -1.0)]
        )
    )
    assert recall(search_index(index, queries, 1), exact_df) == 0.25


def test_empty_index_returns_no_rows(spark):
    index = build_index(create_df(spark, [], VECTOR_SCHEMA))
    assert search_index(
        index, create_df(spark, [(0, [1.0])], VECTOR_SCHEMA), 5
    ).isEmpty()


def test_pruning_keeps_one_edge_per_direction():
    angles = np.radians([0, 10, 12, 14, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = robust_prune(
        points,
        np.array([0]),
        np.array([[3, 0, 2, 1, 4, 4, NO_NODE]]),
        GraphParams(degree=3),
    )
    assert neighbours.tolist() == [[1, 4, NO_NODE]]

"""Batched construction and search of one shard's proximity graph (Vamana: Subramanya et al., NeurIPS 2019).

Search uses the inner product, which is not a distance metric: vectors with a large norm appear close to everything.
Candidates are therefore ranked by inner product but pruned by cosine distance. Rows of ``edges`` are padded with
`NO_NODE`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tieout.llm.arrays import group_offsets, concat_ranges

NO_NODE = -1

_ENTRY_POINTS = 32
_EXPANSION_BATCH_SIZE = 4
_COMPONENTS_PER_BATCH = 2**14


@dataclass(frozen=True)
class GraphParams:
    """Graph build parameters. Each node keeps up to ``degree`` edges from a beam search of width ``build_beam``.

    An edge is pruned if a selected neighbour is closer to its target by a factor of ``relaxation`` in squared distance.
    """

    degree: int = 40
    build_beam: int = 64
    relaxation: float = 1.2


def batch_size(points: np.ndarray) -> int:
    return int(np.clip(_COMPONENTS_PER_BATCH // points.shape[1], 16, 256))


def scale_vectors(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Return float32 vectors, scaled globally or along ``axis`` so that products cannot overflow."""
    return (vectors / np.abs(vectors).max(axis, keepdims=True)).astype(np.float32)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.einsum("...i,...i->...", vectors, vectors) + np.finfo(np.float32).tiny
    )


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best nodes and all expanded nodes for each query. Stops once every node in the beam is expanded."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, entry_points] = seen[:, NO_NODE] = True
    nodes = np.tile(entry_points, (len(queries), 1))
    scores = queries @ points[entry_points].T
    pending, expanded = np.ones(nodes.shape, bool), []
    while True:
        if nodes.shape[1] > beam_width:
            best = np.argpartition(-scores, beam_width, axis=1)[:, :beam_width]
            nodes = nodes[rows, best]
            scores = scores[rows, best]
            pending = pending[rows, best]
        if not pending.any():
            return nodes, np.hstack(expanded)
        to_expand = np.argsort(np.where(pending, -scores, np.inf), axis=1)[
            :, :_EXPANSION_BATCH_SIZE
        ]
        expanded.append(
            np.where(pending[rows, to_expand], nodes[rows, to_expand], NO_NODE)
        )
        pending[rows, to_expand] = False

        discovered = []
        for source in expanded[-1].T:
            targets = np.where(source[:, None] == NO_NODE, NO_NODE, edges[source])
            discovered.append(np.where(seen[rows, targets], NO_NODE, targets))
            seen[rows, targets] = True
        new = np.hstack(discovered)
        is_new = new != NO_NODE
        new_scores = np.full(new.shape, -np.inf, np.float32)
        new_scores[is_new] = np.einsum(
            "ij,ij->i", queries.repeat(is_new.sum(axis=1), axis=0), points[new[is_new]]
        )
        nodes = np.hstack([nodes, new])
        scores = np.hstack([scores, new_scores])
        pending = np.hstack([pending, is_new])


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Select each node's edges greedily: take the nearest candidate, prune those much closer to it, and repeat."""
    rows = np.arange(len(nodes))
    candidates = np.sort(candidates, axis=1)
    is_valid = (np.diff(candidates, axis=1, prepend=NO_NODE) != 0) & (
        candidates != nodes[:, None]
    )
    vectors = points[candidates]
    node_vectors = points[nodes]
    norms = _l2_norms(vectors)
    products = (vectors @ node_vectors[:, :, None])[..., 0]
    unit_vectors = vectors / norms[..., None]
    node_distances = 1 - products / norms / _l2_norms(node_vectors)[:, None]
    pairwise_distances = 1 - unit_vectors @ np.ascontiguousarray(
        unit_vectors.transpose(0, 2, 1)
    )
    scores = np.where(is_valid, products, -np.inf)
    neighbours = np.full((len(nodes), params.degree), NO_NODE, np.int32)
    for slot in range(params.degree):
        nearest = scores.argmax(axis=1)
        neighbours[:, slot] = np.where(
            scores[rows, nearest] > -np.inf, candidates[rows, nearest], NO_NODE
        )
        scores[
            params.relaxation * pairwise_distances[rows, nearest] < node_distances
        ] = -np.inf
        scores[rows, nearest] = -np.inf
    return neighbours


def _update_edges(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    params: GraphParams,
) -> None:
    """Combine the nodes' existing edges with new candidates and prune them, updating ``edges`` in place."""
    size = batch_size(points)
    for start in range(0, len(nodes), size):
        batch = nodes[start : start + size]
        neighbours = robust_prune(
            points,
            batch,
            np.hstack([edges[batch], candidates[start : start + size]]),
            params,
        )
        edges[batch] = NO_NODE
        edges[batch, : params.degree] = neighbours


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, nodes: np.ndarray, params: GraphParams
) -> None:
    """Add reverse edges to new nodes from their neighbours, pruning any adjacency lists that overflow."""
    row, slot = np.nonzero(edges[nodes] != NO_NODE)
    by_target = np.argsort(edges[nodes[row], slot], kind="stable")
    sources = nodes[row][by_target]
    targets = edges[nodes[row], slot][by_target]
    bounds = group_offsets(targets)
    distinct_targets = targets[bounds[:-1]]
    counts = np.diff(bounds)
    degrees = (edges[distinct_targets] != NO_NODE).sum(axis=1)
    overflows = degrees + counts > edges.shape[1]
    fits = ~np.repeat(overflows, counts)
    edges[targets[fits], concat_ranges(degrees, counts)[fits]] = sources[fits]
    candidates = np.full((overflows.sum(), counts.max(initial=0)), NO_NODE, np.int32)
    candidates[np.arange(candidates.shape[1]) < counts[overflows, None]] = sources[
        ~fits
    ]
    _update_edges(points, edges, distinct_targets[overflows], candidates, params)


def _find_unreachable_nodes(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    visited = np.zeros(len(edges) + 1, bool)
    frontier = entry_points
    visited[NO_NODE] = True
    while frontier.size:
        visited[frontier] = True
        targets = np.unique(edges[frontier])
        frontier = targets[~visited[targets]]
    return np.flatnonzero(~visited)


def build_graph(
    points: np.ndarray, params: GraphParams
) -> tuple[np.ndarray, np.ndarray]:
    """Build a graph over distinct points. Return its edges and entry points from which every node is reachable."""
    order = np.random.default_rng(0).permutation(len(points)).astype(np.int32)
    # Spare capacity lets reverse edges accumulate, so a node is not pruned every time one is added.
    edges = np.full(
        (len(points), params.degree + params.degree // 3), NO_NODE, np.int32
    )
    n_inserted = 1
    while n_inserted < len(points):
        nodes = order[n_inserted : n_inserted + min(n_inserted, batch_size(points))]
        entry_points = order[: min(n_inserted, _ENTRY_POINTS)]
        _, candidates = beam_search(
            points, edges, entry_points, points[nodes], params.build_beam
        )
        _update_edges(points, edges, nodes, candidates, params)
        _add_reverse_edges(points, edges, nodes, params)
        n_inserted += len(nodes)
    overfull_nodes = np.flatnonzero((edges[:, params.degree :] != NO_NODE).any(axis=1))
    _update_edges(
        points,
        edges,
        overfull_nodes,
        np.empty((len(overfull_nodes), 0), np.int32),
        params,
    )

    edges = edges[:, : params.degree]
    entry_points = order[:_ENTRY_POINTS]
    return edges, np.union1d(entry_points, _find_unreachable_nodes(edges, entry_points))

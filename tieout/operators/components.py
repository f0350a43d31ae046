"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the smallest hash among itself and its neighbours. This shrinks
any graph by a constant factor, including long chains, so the number of iterations is logarithmic in the graph size.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, xxhash64

from tieout.operators.skew import KeySkew, salted_join
from tieout.operators.tasks import map_rows, ship_with_tasks
from tieout.storage.scratch import materialize

ship_with_tasks(__name__)

# A single task processes this many edges in well under a second, which is faster than another contraction.
FINAL_EDGES = 200_000


def _union_find(edges: Iterator[tuple]) -> Iterator[tuple]:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for node, neighbor in edges:
        parent[find_root(node)] = find_root(neighbor)
    return ((node, find_root(node)) for node in parent)


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    ordered_df = edges.select(
        least(src_col, dst_col).alias("node"), greatest(src_col, dst_col).alias("other")
    )
    return materialize(ordered_df.filter("node != other").distinct())


def _contract(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction and return the node-to-``component`` mapping and the edges between components."""
    directed_edges = edges.unionByName(
        edges.selectExpr("other AS node", "node AS other")
    )
    priorities = (
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("name"))
        for endpoint in ("node", "other")
    )
    mapping_df = materialize(
        directed_edges.groupBy("node").agg(
            F.min(least(*priorities))["name"].alias("component")
        )
    )
    skew = KeySkew.measure(directed_edges, ["node"])
    partly_relabeled_df = skew.join(edges, mapping_df).selectExpr(
        "other AS node", "component AS moved"
    )
    return mapping_df, _normalize_edges(
        skew.join(partly_relabeled_df, mapping_df), "moved", "component"
    )


def connected_components(
    edges: DataFrame, max_final_edges: int = FINAL_EDGES
) -> DataFrame:
    """Return each linked ``node`` of a two-column edge list with its ``component``, identified by a member node."""
    node_type = edges.dtypes[0][1]
    edges = _normalize_edges(edges, *edges.columns)
    mappings = []
    while edges.count() > max_final_edges:
        mapping_df, edges = _contract(edges, seed=len(mappings))
        mappings.append(mapping_df)

    labels_df = materialize(
        map_rows(
            edges.coalesce(1), _union_find, f"node {node_type}, component {node_type}"
        )
    )
    for mapping_df in reversed(mappings):
        final_labels_df = labels_df.selectExpr(
            "node AS component", "component AS final"
        )
        joined_df = salted_join(mapping_df, final_labels_df, ["component"], "left")
        labels_df = materialize(
            joined_df.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels_df

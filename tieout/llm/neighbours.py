"""Approximate nearest neighbour search by inner product, using one pruned graph per shard.

Rows are hash-partitioned into shards of bounded size, so clusters and duplicate vectors cannot cause skew. Each query
block searches every shard, and the per-shard top results are merged. Scores are computed on the original vectors.

Rows are excluded from both the index and the queries if their id is null, or if their vector is null, empty, all zero
or has a null or non-finite component. Rows are deduplicated. A query is only compared with vectors of the same
dimension.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from tieout.llm.arrays import (
    group_offsets,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from tieout.llm.pruned_graph import (
    NO_NODE,
    GraphParams,
    scale_vectors,
    batch_size,
    beam_search,
    build_graph,
)
from tieout.operators.skew import repartition_across_tasks
from tieout.storage.scratch import materialize, materialize_step

SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 8192
BEAM_WIDTH = 96

_INDEX_SCHEMA = "dimensions int, shard int, node int, vec_ids array<long>, vector array<double>, edges array<int>, entry boolean"
_HITS_SCHEMA = "query_id long, vec_id long, score double"


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    return materialize(valid_df.distinct().withColumn("dimensions", size("vector")))


def _assign_buckets(
    df: DataFrame, bucket_col: str, bucket_size: int
) -> tuple[DataFrame, int]:
    """Hash rows into buckets of up to roughly ``bucket_size``. Return the bucketed rows and the bucket count."""
    n_buckets = max(1, math.ceil(df.count() / bucket_size))
    return (
        df.withColumn(
            bucket_col, pmod(xxhash64("vec_id", "vector"), lit(n_buckets)).cast("int")
        ),
        n_buckets,
    )


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _index_shard(rows: pa.Table, graph_params: GraphParams) -> pa.Table:
    """Build a shard's graph with one node per distinct vector, each holding the sorted ids of its rows."""
    vectors, row_nodes, counts = np.unique(
        _to_matrix(rows["vector"]), axis=0, return_inverse=True, return_counts=True
    )
    vec_ids = rows["vec_id"].to_numpy()
    indices = np.arange(len(vectors) + 1, dtype=np.int32)
    edges, entry_nodes = build_graph(scale_vectors(vectors), graph_params)
    columns = {
        "dimensions": rows["dimensions"][: len(vectors)],
        "shard": rows["shard"][: len(vectors)],
        "node": indices[:-1],
        "vec_ids": to_list_array(
            vec_ids[np.lexsort((vec_ids, row_nodes))], sizes_to_offsets(counts)
        ),
        "vector": to_list_array(vectors.ravel(), indices * vectors.shape[1]),
        "edges": to_list_array(edges.ravel(), indices * edges.shape[1]),
        "entry": np.isin(indices[:-1], entry_nodes),
    }
    return pa.table(columns)


def _top_k_rows(
    query_ids: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    vec_ids: pa.ListArray,
    k: int,
) -> pa.Table:
    """Return the top ``k`` rows for each query from its scored nodes, excluding self-matches."""
    offsets = vec_ids.offsets.to_numpy()
    ids = vec_ids.values.to_numpy()
    best = np.lexsort((ids[offsets[:-1][nodes]], -scores, nodes == NO_NODE))[:, : k + 1]
    nodes = np.take_along_axis(nodes, best, 1).ravel()
    scores = np.take_along_axis(scores, best, 1).ravel()
    counts = np.where(nodes == NO_NODE, 0, np.minimum(np.diff(offsets)[nodes], k + 1))
    hit_idx = parent_indices(counts)
    vec_id = ids[concat_ranges(offsets[:-1][nodes], counts)]
    query_idx = hit_idx // best.shape[1]
    ordered = np.lexsort((vec_id, -scores[hit_idx], query_idx))
    ordered = ordered[(vec_id != query_ids[query_idx])[ordered]]
    top_k = ordered[concat_ranges(0, np.diff(group_offsets(query_idx[ordered]))) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": vec_id[top_k],
            "score": scores[hit_idx[top_k]],
        }
    )


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, beam_width: int | None
) -> pa.Table:
    """Run beam search on the shard's graph, or score every node if ``beam_width`` is None."""
    results = [
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    if not (len(shard) and len(queries)):
        return results[0]
    shard = shard.sort_by("node")
    vectors = _to_matrix(shard["vector"])
    edges = _to_matrix(shard["edges"])
    vec_ids = shard["vec_ids"].combine_chunks()
    points = scale_vectors(vectors)
    entry_nodes = np.flatnonzero(shard["entry"].to_numpy()).astype(np.int32)
    for offset in range(0, len(queries), batch_size(points)):
        batch = queries.slice(offset, batch_size(points))
        query_vectors = _to_matrix(batch["vector"])
        if beam_width:
            nodes, _ = beam_search(
                points,
                edges,
                entry_nodes,
                scale_vectors(query_vectors, axis=1),
                beam_width,
            )
        else:
            nodes = np.tile(np.arange(len(vectors)), (len(batch), 1))
        # Use a fixed summation order so that identical vectors get identical scores in every shard.
        scores = np.stack(
            [
                (vectors[node_ids] * query).sum(axis=1)
                for node_ids, query in zip(nodes, query_vectors)
            ]
        )
        results.append(
            _top_k_rows(batch["vec_id"].to_numpy(), nodes, scores, vec_ids, k)
        )
    return pa.concat_tables(results)


def _search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int | None,
    block_rows: int,
) -> DataFrame:
    blocks, n_blocks = _assign_buckets(_prepare_vectors(queries), "block", block_rows)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    group_keys = ["dimensions", "shard", "block"]
    replicated_shards = repartition_across_tasks(
        index.selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS block"),
        *group_keys,
    )
    replicated_queries = repartition_across_tasks(
        blocks.selectExpr("*", f"explode(sequence(0, {n_shards - 1})) AS shard"),
        *group_keys,
    )
    hits = (
        replicated_shards.groupBy(*group_keys)
        .cogroup(replicated_queries.groupBy(*group_keys))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, beam_width),
            _HITS_SCHEMA,
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def build_index(
    vectors: DataFrame,
    graph_params: GraphParams = GraphParams(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Index all valid (``vec_id``, ``embedding``) rows. The result is a regular DataFrame that can be saved."""

    def build() -> DataFrame:
        shards, _ = _assign_buckets(_prepare_vectors(vectors), "shard", shard_rows)
        grouped = repartition_across_tasks(shards, "dimensions", "shard").groupBy(
            "dimensions", "shard"
        )
        return grouped.applyInArrow(
            lambda rows: _index_shard(rows, graph_params), _INDEX_SCHEMA
        )

    return materialize_step(vectors.sparkSession, build)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = BEAM_WIDTH,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query (``vec_id``, ``embedding``), excluding its own id.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the inner product in double precision. Ties
    go to the smaller id. If there are fewer than ``k`` candidates, all are returned. A larger ``beam_width`` improves
    recall.
    """
    return _search(index, queries, k, max(beam_width, k + 1), block_rows)


def exact_neighbours(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Compute the ground truth for `search_index` by brute force, scoring every query against every row in blocks."""
    return _search(index, queries, k, None, QUERY_BLOCK_ROWS)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        retrieved.select(*join_keys, "rank"), join_keys, "left"
    )
    hits, total = joined.agg(count("rank"), count("*")).first()
    return hits / total if total else 1.0

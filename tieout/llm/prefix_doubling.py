"""Distributed prefix doubling (Manber and Myers, 1993) with discarding (Dementiev et al., 2008).

Every byte position has a rank, and two positions share a rank if and only if their next ``depth`` bytes are equal.
Each iteration pairs every rank with the rank ``depth`` positions ahead, sorts the pairs in Spark and reranks them,
which doubles the depth. Positions with a unique rank are discarded. Iteration stops when no positions remain or the
target depth is reached.

Finding repeats needs the groups of the suffix array but not their lexicographic order, so a group's rank is its
smallest position. Within a duplicated passage, ranks then increase by one per byte. Each row therefore encodes a
*run*: ``size`` positions starting at ``position``, with ranks starting at ``rank``. Spark shuffles runs, not bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tieout.llm.arrays import (
    to_binary_array,
    is_group_start,
    dictionary_encode,
    flat_symbols,
    group_offsets,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from tieout.llm.batches import flat_map_texts, map_sorted_groups
from tieout.llm.minimizers import tile_windows
from tieout.llm.periods import periodic_stretches, collapse_periodic_runs
from tieout.operators.skew import salted_join
from tieout.storage.scratch import materialize

# Positions in passage n start at n * SLOT_SIZE. Every passage is shorter than SLOT_SIZE.
SLOT_SIZE = 2**16
# Maximum prefix length compared when computing the initial ranks.
INITIAL_DEPTH = 64
# Maximum prefixes per minimizer that one task compares. Larger buckets are ranked per prefix with an aggregation.
PREFIXES_PER_BUCKET = 2**19
# Runs are split where their ranks cross a multiple of this, which bounds the number of distinct overlapping runs.
_RANK_BLOCK_SIZE = 256

_RUNS_SCHEMA = "position long, size long, rank long"


def _columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy() for name in names]


def _merge_adjacent_runs(
    position: np.ndarray, size: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent runs with equal keys. Return the first input index and the total size of each merged run."""
    bounds = group_offsets(position - sizes_to_offsets(size)[:-1], *keys)
    return bounds[:-1], segment_sums(size, bounds)


def _smallest(group: np.ndarray, position: np.ndarray) -> np.ndarray:
    """For each position, return the minimum position in its group."""
    group_min = np.full(group.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_min, group, position)
    return group_min[group]


def _extract_snippets(passages: pa.Array, depth: int, length: int, width: int) -> tuple:
    """Extract overlapping snippets, each containing ``size`` consecutive prefixes that share a minimizer."""
    passage, start, parts = collapse_periodic_runs(passages, length, width)
    data, offsets = flat_symbols(parts, width)
    tiles = tile_windows(
        to_binary_array(data.astype(np.uint8, copy=False), offsets),
        depth,
        max(1, depth // 3),
    )
    lengths = tiles.windows + depth - 1
    snippets = to_binary_array(
        data[concat_ranges(offsets[tiles.text] + tiles.start, lengths)],
        sizes_to_offsets(lengths),
    )
    return (
        passage[tiles.text],
        start[tiles.text] + tiles.start,
        tiles.windows,
        tiles.minimizer,
        snippets,
    )


def _rank_snippets(
    snippets: pa.RecordBatch, _: np.ndarray, depth: int, width: int
) -> tuple:
    starts, sizes = _columns_to_numpy(snippets, "position", "size")
    data, offsets = flat_symbols(snippets["snippet"], width)
    prefixes = sliding_window_view(data, depth)[concat_ranges(offsets[:-1], sizes)]
    prefix_type = pa.binary(depth * width)
    _, group = dictionary_encode(
        pa.Array.from_buffers(
            prefix_type, len(prefixes), [None, pa.py_buffer(prefixes)]
        )
    )
    is_repeated = np.bincount(group)[group] > 1
    position = concat_ranges(starts, sizes)[is_repeated]
    rank = _smallest(group[is_repeated], position)
    first, size = _merge_adjacent_runs(
        position, np.ones_like(position), rank - position
    )
    return position[first], size, rank[first]


def _compute_initial_ranks(
    passages: DataFrame, depth: int, length: int, bucket_prefixes: int, width: int
) -> DataFrame:
    """Return runs of positions whose next ``depth`` symbols repeat. Minimizer buckets co-locate equal prefixes."""
    extract_fn = partial(_extract_snippets, depth=depth, length=length, width=width)
    extracted = flat_map_texts(
        passages, extract_fn, "start long, size long, bucket long, snippet binary"
    )
    snippets = extracted.selectExpr(
        f"passage * {SLOT_SIZE} + start AS position", "size", "bucket", "snippet"
    )
    bucket_sizes = snippets.groupBy("bucket").agg(F.sum("size").alias("prefixes"))
    skewed_buckets = materialize(
        bucket_sizes.filter(col("prefixes") > bucket_prefixes).select("bucket")
    )

    def rank_by_bucket(df: DataFrame) -> DataFrame:
        rank_fn = partial(_rank_snippets, depth=depth, width=width)
        return map_sorted_groups(
            df, ["bucket"], [], rank_fn, _RUNS_SCHEMA, weight="size"
        )

    if skewed_buckets.isEmpty():
        return rank_by_bucket(snippets)
    prefixes = materialize(
        snippets.join(skewed_buckets, "bucket", "left_semi")
        .selectExpr(
            "position", "snippet", "explode(sequence(0, int(size) - 1)) AS skip"
        )
        .selectExpr(
            "position + skip AS position",
            f"substring(snippet, skip * {width} + 1, {depth * width}) AS prefix",
        )
    )
    ranks = prefixes.groupBy("prefix").agg(
        F.min("position").alias("rank"), count("*").alias("copies")
    )
    # Hint a sort-merge join: these rows compress so well that Spark might broadcast them based on their size on disk.
    skewed_runs = salted_join(
        prefixes, ranks.filter("copies > 1").hint("merge"), ["prefix"]
    )
    return rank_by_bucket(
        snippets.join(skewed_buckets, "bucket", "left_anti")
    ).unionByName(skewed_runs.selectExpr("position", "1L AS size", "rank"))


def _pair_runs(
    runs: pa.RecordBatch, _: np.ndarray, offset: int, shortest_stretch: int
) -> tuple:
    """Return runs that pair each position's rank with the rank ``offset`` positions ahead."""
    position, size, rank = _columns_to_numpy(runs, "position", "size", "rank")
    first, size = _merge_adjacent_runs(position, size, rank - position)
    position, shift = position[first], (rank - position)[first]

    # A full-depth repeat contains no unique position, so short ranges between unique positions can be discarded.
    range_id = np.cumsum(is_group_start(position - sizes_to_offsets(size)[:-1]))
    is_candidate = np.bincount(range_id, size)[range_id] >= shortest_stretch
    begin = position[is_candidate]
    end = (position + size)[is_candidate]
    shift = shift[is_candidate]

    first = np.searchsorted(end, begin + offset, "right")
    overlap_counts = np.searchsorted(begin, end + offset) - first
    left = parent_indices(overlap_counts)
    right = concat_ranges(first, overlap_counts)
    low = np.maximum(begin[left], begin[right] - offset) + shift[left]
    high = np.minimum(end[left], end[right] - offset) + shift[left]

    n_blocks = (high - 1) // _RANK_BLOCK_SIZE - low // _RANK_BLOCK_SIZE + 1
    pair = parent_indices(n_blocks)
    block_start = concat_ranges(low // _RANK_BLOCK_SIZE, n_blocks) * _RANK_BLOCK_SIZE
    rank = np.maximum(low[pair], block_start)
    size = np.minimum(high[pair], block_start + _RANK_BLOCK_SIZE) - rank
    position = rank - shift[left[pair]]
    return position, size, rank, position + offset + shift[right[pair]]


def _rank_pairs(pairs: pa.RecordBatch, groups: np.ndarray) -> tuple:
    """Return the parts of each run whose rank pairs occur more than once, with their new ranks.

    The gap between the two ranks is constant within a group, so two runs have equal pairs exactly where their ranks
    overlap.
    """
    position, size, rank, next_rank, copies = _columns_to_numpy(
        pairs, "position", "size", "rank", "next_rank", "copies"
    )
    low = parent_indices(np.diff(groups)) * _RANK_BLOCK_SIZE + rank % _RANK_BLOCK_SIZE
    bounds = np.union1d(low, low + size)
    first = np.searchsorted(bounds, low)
    counts = np.searchsorted(bounds, low + size) - first
    run = parent_indices(counts)
    part = concat_ranges(first, counts)
    is_repeated = np.bincount(part, copies[run])[part] > 1
    run, part = run[is_repeated], part[is_repeated]

    part_offset = bounds[part] - low[run]
    new_rank = _smallest(part, position[run] + part_offset)
    first, new_size = _merge_adjacent_runs(
        part_offset, bounds[part + 1] - bounds[part], run, new_rank - part_offset
    )
    run = run[first]
    return (
        rank[run],
        next_rank[run],
        size[run],
        part_offset[first],
        new_size,
        new_rank[first],
    )


def _build_rank_pairs(runs: DataFrame, offset: int, shortest_stretch: int) -> DataFrame:
    by_passage = runs.withColumn("passage", expr(f"position div {SLOT_SIZE}"))
    pair_fn = partial(_pair_runs, offset=offset, shortest_stretch=shortest_stretch)
    return map_sorted_groups(
        by_passage,
        ["passage"],
        ["position"],
        pair_fn,
        f"{_RUNS_SCHEMA}, next_rank long",
    )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Sort the rank pairs and assign equal pairs the same rank. Identical runs are deduplicated before sorting."""
    join_keys = ["rank", "next_rank", "size"]
    distinct_pairs = pairs.groupBy(*join_keys).agg(
        F.min("position").alias("position"), count("*").alias("copies")
    )
    ranked = map_sorted_groups(
        distinct_pairs.selectExpr(
            "*", "next_rank - rank AS gap", f"rank div {_RANK_BLOCK_SIZE} AS block"
        ),
        ["gap", "block"],
        ["rank"],
        _rank_pairs,
        "rank long, next_rank long, size long, skip long, new_size long, new_rank long",
    )
    reranked = salted_join(pairs, ranked, join_keys)
    return reranked.selectExpr(
        "position + skip AS position", "new_size AS size", "new_rank AS rank"
    )


def find_repeated_ranges(
    passages: DataFrame,
    length: int,
    first_depth: int = INITIAL_DEPTH,
    bucket_prefixes: int = PREFIXES_PER_BUCKET,
    width: int = 1,
) -> DataFrame:
    """Find the byte ranges covered by substrings of ``length`` bytes that occur more than once. Ranges may overlap.

    Expects materialized rows with a unique ``passage`` number and a binary ``text`` shorter than `SLOT_SIZE`. Returns
    ``passage``, ``start`` and ``stop``. Compares bytes, not hashes. ``first_depth`` and ``bucket_prefixes`` affect
    only the execution plan. With a ``width`` of 2, 4 or 8, texts consist of symbols of that many bytes, and all
    lengths and positions are measured in symbols.
    """
    passages = passages.select("passage", "text")
    depth = length
    while depth > first_depth:
        depth = (depth + 1) // 2
    runs = _compute_initial_ranks(passages, depth, length, bucket_prefixes, width)
    while depth < length:
        offset = min(depth, length - depth)
        runs = pairs = materialize(
            _build_rank_pairs(runs, offset, shortest_stretch=length - depth + 1)
        )
        if pairs.isEmpty():
            break
        runs, depth = _rerank(pairs), depth + offset
    start_expr = f"position % {SLOT_SIZE}"
    ranked = runs.selectExpr(
        f"position div {SLOT_SIZE} AS passage",
        f"{start_expr} AS start",
        f"{start_expr} + size + {length - 1} AS stop",
    )
    find_periodic = partial(periodic_stretches, window=length, width=width)
    periodic = flat_map_texts(
        passages, find_periodic, "start long, stop long, period long"
    )
    return ranked.unionByName(periodic.drop("period"))

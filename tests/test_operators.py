"""Test that skew-aware operators match their plain equivalents and distribute hot keys across partitions."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, row_number, spark_partition_id

from tests.support import to_multiset, create_df
from tieout.operators import windows
from tieout.operators.batches import batch_intake
from tieout.operators.components import connected_components
from tieout.operators.dedupe import keep_latest, prefilter_by_keys
from tieout.operators.layouts import MARKERS, section_bounds
from tieout.operators.numbering import number_rows, running_totals
from tieout.operators.skew import BLOCK_ROWS, KeySkew, extent, join_by_source
from tieout.reports.duplicates import find_superseded_rows
from tieout.sources.tables import read_table


@pytest.fixture(scope="module")
def skewed(strained_spark):
    """Return a DataFrame in which 80% of the rows have key 0."""
    df = strained_spark.range(100_000, numPartitions=4)
    return df.selectExpr(
        "if(id % 5 > 0, 0, id % 1000) AS key", "int(id) AS row_pos", "id % 7 AS value"
    )


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, how):
    lookup_df = create_df(
        skewed.sparkSession,
        [(0, "a"), (0, "b"), (5, "c"), (None, "d")],
        "key bigint, fact string",
    )
    assert to_multiset(
        KeySkew.measure(skewed, ["key"]).join(skewed, lookup_df, how)
    ) == to_multiset(skewed.join(lookup_df, "key", how))


def test_hot_key_is_split_across_partitions(skewed):
    skew = KeySkew.measure(skewed, ["key"])
    key_stats_df = skewed.groupBy("key").agg(*extent())
    assert largest_partition_fraction(skewed.join(key_stats_df, "key")) > 0.8
    assert largest_partition_fraction(skew.join(skewed, key_stats_df)) < 0.5
    assert largest_partition_fraction(join_by_source(skewed, key_stats_df, "key")) < 0.5
    ranked_df = windows.apply_window_functions(
        skewed, skew, ["row_pos"], rank=windows.group_row_number()
    )
    assert largest_partition_fraction(ranked_df.filter("rank > 0")) < 0.5


def test_accepted_lines_are_identical_for_broadcast_and_shuffle_joins(
    strained_spark, awkward_dir
):
    intake = batch_intake(
        read_table(strained_spark, awkward_dir, "client_batches"), by_receipt=True
    )
    assert to_multiset(intake.accepted_lines(source_count=24)) == to_multiset(
        intake.accepted_lines(source_count=10**9)
    )


def test_prefilter_applies_only_within_broadcast_limit(skewed):
    incoming_df = create_df(skewed.sparkSession, [(5,), (5,), (7,)], "key bigint")
    assert to_multiset(
        prefilter_by_keys(skewed, incoming_df, ["key"], limit=3)
    ) == to_multiset(skewed.filter("key = 5"))
    assert prefilter_by_keys(skewed, incoming_df, ["key"], limit=2) is skewed


def test_skew_aware_windows_match_plain_windows(skewed):
    value = col("value")
    ordered_window = Window.partitionBy("key").orderBy("row_pos")
    actual_df = windows.apply_window_functions(
        skewed,
        KeySkew.measure(skewed, ["key"]),
        ["row_pos"],
        rank=windows.group_row_number(),
        so_far=windows.running_sum(value),
        highest=windows.running_max(value),
        size=windows.group_size(),
        last=windows.group_total(F.max, col("row_pos")),
        before=windows.group_lag(value, "row_pos"),
        after=windows.group_lead(value, "row_pos"),
    )
    expected_df = skewed.select(
        "*",
        *(
            expr.over(ordered_window)
            for expr in (row_number(), F.sum(value), F.max(value))
        ),
        *(
            expr.over(Window.partitionBy("key"))
            for expr in (count("*"), F.max("row_pos"))
        ),
        *(expr.over(ordered_window) for expr in (lag(value), lead(value))),
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_row_numbers_and_running_totals_follow_sort_order(strained_spark):
    keys = Random(1).sample(range(-5000, 5000), 3000)
    df = create_df(strained_spark, [(key,) for key in keys], "key bigint")
    assert to_multiset(number_rows(df, ["key"], start=2**40)) == to_multiset(
        zip(sorted(keys), range(2**40, 2**41))
    )
    assert to_multiset(running_totals(df, ["key"], total="key")) == to_multiset(
        zip(sorted(keys), accumulate(sorted(keys)))
    )


@pytest.mark.parametrize("final_edges", [20, 10_000])
def test_connected_components_on_long_chain_star_and_pairs(strained_spark, final_edges):
    rng = Random(2)
    chain = rng.sample(range(200), 200)
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    pairs = [(node, node + 1) for node in range(2000, 2020, 2)]
    edges = [*zip(chain, chain[1:]), *star, *pairs, (3000, 3000), (1001, 1000)]
    rng.shuffle(edges)
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        create_df(strained_spark, edges, "a int, b int"), final_edges
    ).collect():
        nodes_by_component[component].append(node)
    assert to_multiset(map(sorted, nodes_by_component.values())) == to_multiset(
        [list(range(200)), list(range(1000, 1200)), *pairs]
    )


def test_deduplication_is_idempotent_and_accounts_for_every_row(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "bankraw")
    latest_df = keep_latest(raw_df)
    assert to_multiset(keep_latest(latest_df)) == to_multiset(latest_df)
    assert to_multiset(latest_df.select("id")) + to_multiset(
        find_superseded_rows(raw_df).select("id")
    ) == to_multiset(raw_df.select("id"))


def test_section_bounds_finds_first_two_markers_across_blocks(spark):
    markers = {1: [9 * BLOCK_ROWS, 5, 3 * BLOCK_ROWS], 2: range(3 * BLOCK_ROWS), 3: [7]}
    rows = [
        (sheet_id, row_pos, [MARKERS[0]])
        for sheet_id, positions in markers.items()
        for row_pos in positions
    ]
    sheets_df = create_df(
        spark, [*rows, (1, 6, ["a", "b"]), (4, 0, None)], "bank_sheet_rows"
    ).repartition(3)
    bounds_df = section_bounds(sheets_df).select(
        "sheet_id", "markers", "start_pos", "end_pos", "width"
    )
    assert to_multiset(bounds_df) == to_multiset(
        [
            (1, 3, 5, 3 * BLOCK_ROWS, 2),
            (2, 3 * BLOCK_ROWS - 1, 1, 2, 1),
            (3, 1, 7, None, 1),
            (4, 0, None, None, None),
        ]
    )

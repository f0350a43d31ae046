"""Test that multi-pass pairing matches a pure-Python reference implementation and shuffles each line once."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from tests.support import to_multiset, create_df
from tests.test_plan_shapes import explain_plan
from tieout.operators import pairing
from tieout.operators.pairing import pair_in_passes
from tieout.operators.sides import SIDES

SCHEMA = "side string, id bigint, cents bigint, day int, reference string"
PASSES = (("cents", "day", "reference"), ("reference", "cents"), ("cents", "day"))


def create_random_lines_df(spark):
    """Create random lines with some null keys and the same IDs on both sides. About half share one amount."""
    choice = Random(1).choice
    amounts = [None, *range(20), *[99] * 21]
    days = [None, *range(6)]
    references = [None, *"abcd"]
    rows = [
        (side, id_, choice(amounts), choice(days), choice(references))
        for side in SIDES
        for id_ in range(300)
    ]
    return create_df(spark, rows, SCHEMA)


def reference_pairing(lines: list, passes: tuple) -> list[tuple]:
    matches = {}
    for pass_no, keys in enumerate(passes, start=1):
        groups = defaultdict(lambda: defaultdict(list))
        for line in sorted(lines, key=lambda line: line.id):
            if line not in matches and None not in (
                key_values := tuple(line[key] for key in keys)
            ):
                groups[key_values][line.side].append(line)
        for group in groups.values():
            for bank, client in zip(group["bank"], group["client"]):
                matches[bank], matches[client] = ((client.id, client.day), pass_no), (
                    (bank.id, bank.day),
                    pass_no,
                )
    return [
        (line.side, line.id, line.cents, line.day, *matches.get(line, (None, None)))
        for line in lines
    ]


@pytest.mark.parametrize(
    "session, passes",
    [
        ("spark", PASSES),
        ("strained_spark", PASSES),
        ("spark", (("cents", "day"), ("reference",))),
    ],
)
def test_pair_in_passes_matches_reference_implementation(request, session, passes):
    lines_df = create_random_lines_df(request.getfixturevalue(session))
    result_df = pair_in_passes(lines_df, passes, ["cents", "day"], of_partner=["day"])
    assert to_multiset(result_df.collect()) == to_multiset(
        reference_pairing(lines_df.collect(), passes)
    )


def test_passes_with_shared_key_use_one_shuffle_and_no_scratch_table(spark, writes):
    plan = explain_plan(
        pair_in_passes(create_random_lines_df(spark), PASSES, ["cents"])
    )
    assert plan.count("Exchange") == 1 and writes == []


def test_partition_count_scales_with_line_count(spark, monkeypatch):
    monkeypatch.setattr(pairing, "TASK_LINES", 50)
    paired_df = pair_in_passes(create_random_lines_df(spark), PASSES, ["cents"]).filter(
        "partner IS NOT NULL"
    )
    assert paired_df.rdd.getNumPartitions() == 12

"""Tests that approximate queries stay within their stated error bounds of the exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime
from random import Random

import pytest

from tests.awkward_tables import HOT_KEY_LINE, EdgeCaseTableGenerator
from tests.support import read_table_rows, write_tables
from tieout.queries import auditing


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write edge-case tables with enough extra distinct keys to force the sketches to approximate."""
    rng = Random(1)
    tables = EdgeCaseTableGenerator(3).tables()

    def generate_line() -> tuple:
        description = f"payee {int(rng.paretovariate(0.15))}"
        return f"2024-0{rng.randint(1, 2)}-01", description, round(rng.gauss(0, 500), 2)

    lines = [generate_line() for _ in range(60_000)]
    tables["bankraw"] += [
        (10_000 + index, *row)
        for index, row in enumerate(lines + [HOT_KEY_LINE] * 30_000)
    ]
    incoming_lines = lines[:2000] + [generate_line() for _ in range(5000)]
    tables["bank_batches"] += [
        (999, row_pos, datetime(2024, 10, 1), *row)
        for row_pos, row in enumerate(incoming_lines)
    ]
    return write_tables(tmp_path_factory.mktemp("estimates"), **tables)


def key_of(row: dict) -> tuple | None:
    has_key = (
        row["date"] is not None
        and row["amount"] is not None
        and not math.isnan(row["amount"])
    )
    return (row["date"], row["description"], row["amount"]) if has_key else None


def group_keys_by_month(data_dir: str) -> dict[tuple, list[tuple]]:
    groups = defaultdict(list)
    for side in ("bank", "client"):
        for key in filter(None, map(key_of, read_table_rows(data_dir, f"{side}raw"))):
            groups[side, key[0][:7]].append(key)
            groups[side, None].append(key)
    return groups


def test_key_counts(spark, data_dir):
    groups = group_keys_by_month(data_dir)
    rows = auditing.approx_key_counts(spark, data_dir).collect()
    assert {row[:2]: row.row_count for row in rows} == {
        group: len(keys) for group, keys in groups.items()
    }
    for row in rows:
        assert row.distinct_keys == pytest.approx(
            len(set(groups[row[:2]])), rel=0.05, abs=2
        )


def test_amount_quantiles(spark, data_dir):
    keys_by_month = {
        group: keys
        for group, keys in group_keys_by_month(data_dir).items()
        if group[1] is not None
    }
    amounts_by_month = {
        group: [key[2] for key in set(keys) if math.isfinite(key[2])]
        for group, keys in keys_by_month.items()
    }
    rows = auditing.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.line_count for row in rows} == {
        group: len(amounts) for group, amounts in amounts_by_month.items() if amounts
    }
    for row in rows:
        amounts = amounts_by_month[row[:2]]
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.01) * len(amounts) + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.01) * len(amounts) - 1
            )


def test_frequent_descriptions(spark, data_dir):
    exact_counts = Counter(
        row["description"] for row in read_table_rows(data_dir, "bankraw")
    )
    estimated_counts = dict(
        auditing.approx_frequent_descriptions(spark, data_dir).collect()
    )
    total = exact_counts.total()
    assert estimated_counts.keys() >= {
        description
        for description, count in exact_counts.items()
        if count >= 0.002 * total
    }
    for description, estimate in estimated_counts.items():
        assert exact_counts[description] >= 0.001 * total
        assert estimate == pytest.approx(exact_counts[description], abs=0.001 * total)


def test_key_filter_has_no_false_negatives_and_few_false_positives(
    strained_spark, data_dir
):
    stored_keys = set(map(key_of, read_table_rows(data_dir, "bankraw"))) - {None}
    incoming_keys = {
        (row["batch_id"], row["row_pos"]): key_of(row)
        for row in read_table_rows(data_dir, "bank_batches")
    }
    rows = auditing.approx_seen_before(strained_spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(incoming_keys)
    positives, negatives = (
        {incoming_keys[row[:2]] for row in rows if row.maybe_stored is flag}
        for flag in (True, False)
    )
    assert not negatives & (stored_keys | positives) and None not in positives
    assert len(positives - stored_keys) <= 0.02 * len(negatives) + 3


@pytest.mark.parametrize(
    "query",
    [
        auditing.approx_key_counts,
        auditing.approx_amount_quantiles,
        auditing.approx_frequent_descriptions,
        auditing.approx_seen_before,
    ],
)
def test_empty_tables_return_no_estimates(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []

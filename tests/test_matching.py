"""Test the matching jobs against brute-force results, lowering thresholds so small tables cover every code path."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, timedelta
from random import Random
from statistics import mean

import pytest

from tests.support import to_multiset, difference, run_sql, write_tables
from tieout.matching import further_tokens, one_to_one
from tieout.matching.clusters import invoice_groups, name_clusters
from tieout.matching.one_to_one import match_one_to_one
from tieout.matching.similar_text import match_similar_text
from tieout.matching.subsets import match_payment_subsets
from tieout.queries import matching, matching_sql
from tieout.queries.shared_sql import BANK_LINES, CLIENT_LINES
from tieout.sources.tables import read_stored_tables


def day(offset: int) -> str:
    return str(date(2024, 1, 1) + timedelta(offset))


def greedy_pairs(data_dir: str) -> list[tuple]:
    candidates_sql = f"""
        SELECT abs(b.day - c.day) AS gap, b.id AS bank_id, c.id AS client_id, cents
        FROM {BANK_LINES} b JOIN {CLIENT_LINES} c USING (cents) WHERE gap <= 5"""
    matched_bank_ids = set()
    matched_client_ids = set()
    pairs = []
    for gap, bank_id, client_id, cents in sorted(
        to_multiset(run_sql(data_dir, candidates_sql))
    ):
        if bank_id not in matched_bank_ids and client_id not in matched_client_ids:
            matched_bank_ids.add(bank_id)
            matched_client_ids.add(client_id)
            pairs.append((bank_id, client_id, cents, gap))
    return pairs


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_one_to_one_matches_greedy_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert to_multiset(matching.match_one_to_one(spark, data_dir)) == to_multiset(
        greedy_pairs(data_dir)
    )


def test_one_to_one_handles_skewed_amount_exceeding_task_limit(spark, tmp_path):
    rng = Random(1)

    def make_lines(days: list[int]) -> list[tuple]:
        ids = rng.sample(range(1000), 70)
        return [
            (id_, day(rng.choice(days)), f"line {id_}", 10.0 if id_ % 8 else 20.0)
            for id_ in ids
        ]

    data_dir = write_tables(
        tmp_path,
        bankraw=make_lines([0, 2, 4, 20, 26, 40]),
        clientraw=make_lines([1, 3, 5, 23, 29, 45]),
    )
    pairs_df = match_one_to_one(*read_stored_tables(spark, data_dir), task_lines=36)
    assert to_multiset(pairs_df) == to_multiset(greedy_pairs(data_dir))


def spy_on(monkeypatch, module, name: str) -> list:
    """Patch a module's function and return a list that collects the result of each call."""
    results, original_func = [], getattr(module, name)

    def wrapper(*args):
        results.append(original_func(*args))
        return results[-1]

    monkeypatch.setattr(module, name, wrapper)
    return results


@pytest.mark.parametrize(
    ("lines", "ids_follow_days", "steps"), [(40, False, 2), (80, True, 4)]
)
def test_one_to_one_matches_full_chunk_per_step_on_alternating_days(
    spark, tmp_path, monkeypatch, lines, ids_follow_days, steps
):
    def make_lines(first_day: int) -> list[tuple]:
        day_indices = [
            4 * id_ // lines if ids_follow_days else id_ % 4 for id_ in range(lines)
        ]
        return [
            (id_, day(first_day + 2 * index), f"line {id_}", 10.0)
            for id_, index in enumerate(day_indices)
        ]

    data_dir = write_tables(tmp_path, bankraw=make_lines(0), clientraw=make_lines(1))
    step_results = spy_on(monkeypatch, one_to_one, "_pair_by_turns")
    assert to_multiset(
        match_one_to_one(*read_stored_tables(spark, data_dir), task_lines=40)
    ) == to_multiset(greedy_pairs(data_dir))
    assert len(step_results[:-1]) == steps


def test_similar_text_avoids_pairwise_explosion_on_common_tokens(
    spark, tmp_path, monkeypatch
):
    rng = Random(4)
    words = [f"w{i}" for i in range(60)]
    size = 800
    bank, client = (
        [(id_, day(0), " ".join(rng.sample(words, 12)), 10.0) for id_ in range(size)]
        for _ in range(2)
    )
    data_dir = write_tables(tmp_path, bankraw=bank, clientraw=client)
    tiled_dfs = spy_on(monkeypatch, further_tokens, "_tiled")
    matches_df = match_similar_text(*read_stored_tables(spark, data_dir))
    assert (
        difference(
            matches_df.toArrow(), run_sql(data_dir, matching_sql.SIMILAR_TEXT_MATCHES)
        )
        is None
    )
    assert tiled_dfs[0].count() < 0.03 * size**2


def test_similar_text_matches_sql_on_oversized_blocks(
    strained_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(further_tokens, "TILE_KINDS", 5)
    rng = Random(2)
    rare_terms = [f"w{i}" for i in range(150)]

    def make_line(id_: int, boilerplate: list[str]) -> tuple:
        common_terms = [*"abcdefg", *boilerplate]
        words = rng.sample(common_terms, rng.randint(0, 6)) + rng.sample(
            rare_terms, rng.randint(0, 3)
        )
        return (
            id_,
            day(rng.choice([0, 0, 0, 1, 1, rng.randint(2, 30)])),
            " ".join(words),
            10.0,
        )

    bank = [make_line(id_, ["thank you", "for your order"]) for id_ in range(300)]
    client = [make_line(id_, ["thank you for your order"]) for id_ in range(300)]
    data_dir = write_tables(tmp_path, bankraw=bank, clientraw=client)
    matches_df = match_similar_text(
        *read_stored_tables(strained_spark, data_dir), crowd=4, subset_words=3
    )
    assert (
        difference(
            matches_df.toArrow(), run_sql(data_dir, matching_sql.SIMILAR_TEXT_MATCHES)
        )
        is None
    )


def test_clusters_match_sql_using_only_graph_contraction(spark, awkward_dir):
    bank_df, client_df = read_stored_tables(spark, awkward_dir)
    groups_df = invoice_groups(bank_df, client_df, final_edges=0)
    clusters_df = name_clusters(client_df, final_edges=0)
    assert (
        difference(
            groups_df.toArrow(), run_sql(awkward_dir, matching_sql.INVOICE_GROUPS)
        )
        is None
    )
    assert (
        difference(
            clusters_df.toArrow(), run_sql(awkward_dir, matching_sql.NAME_CLUSTERS)
        )
        is None
    )


def validate_and_group_sets(results: list) -> dict[int, list]:
    """Group explained rows by bank ID, asserting that each subset sums to its payment and no client line is reused."""
    subsets = defaultdict(list)
    for row in results:
        if row.status == "explained":
            subsets[row.bank_id].append(row)
    for rows in subsets.values():
        assert sum(row.client_cents for row in rows) == rows[0].bank_cents
        assert len(rows) == rows[0].line_count > 1
    matched_client_ids = [row.client_id for rows in subsets.values() for row in rows]
    assert len(matched_client_ids) == len(set(matched_client_ids))
    return subsets


PAYMENTS = [
    (1, day(300), "BULK PAYMENT RUN 1111111 2222222", 30.0),
    (2, day(301), "PAID AGAIN 2222222/1111111", 30.0),
    (3, day(9), "WIRE 3333333 LESS CREDIT 4444444", -90.0),
    (4, day(5), "BULK NORTH BAKERY", -75.0),
    (5, day(200), "BULK WIRE STRASSE WORKS & PARTNERS T1", -61.0),
    (6, day(1), "nan", 12.0),
    (7, day(1), "WIRE 5555555", 8.0),
    (8, "NaT", "BULK NORTH BAKERY", -75.0),
]
BOOKINGS = [
    (1, day(0), "inv 1111111", 10.0, None, "Acme"),
    (2, day(290), "inv 2222222", 20.0, None, None),
    (3, day(1), "inv 3333333", -100.0, None, "Globex"),
    (4, day(4), "credit note 4444444", 10.0, None, "Globex"),
    (5, day(5), "haulage", -50.0, None, "North Freight"),
    (6, day(5), "leaflets", -25.0, None, "North Print"),
    (7, day(5), "rolls", -3.0, None, "North Bakery"),
    (8, day(20), "order", -70.0, None, "Straße Works & Partners Ltd"),
    (9, day(20), "Straße Works & Partners rebate", 9.0, None, "nan"),
    (10, day(20), "order", -5.0, None, "Straße Works"),
    (11, day(40), "inv 5555555", 8.0, None, "Acme"),
    (0, day(0), "INV  1111111", 10.0, None, "Acme"),
]


@pytest.mark.parametrize("irrelevant", [0, 10_000])
def test_payment_subsets_require_evidence_and_ignore_unrelated_lines(
    strained_spark, tmp_path, irrelevant
):
    noise = [
        (100 + i, day(i % 290), f"inv {9_000_000 + i}", 31.0 + i, None, "Acme")
        for i in range(irrelevant)
    ]
    data_dir = write_tables(tmp_path, bankraw=PAYMENTS, clientraw=BOOKINGS + noise)
    results = match_payment_subsets(
        *read_stored_tables(strained_spark, data_dir)
    ).collect()
    assert to_multiset(results) == to_multiset(
        [
            (1, 1, "explained", "invoices", 3000, 1000, -300, 2),
            (1, 2, "explained", "invoices", 3000, 2000, -10, 2),
            (2, None, "unexplained", None, 3000, None, None, None),
            (3, 3, "explained", "invoices", -9000, -10000, -8, 2),
            (3, 4, "explained", "invoices", -9000, 1000, -5, 2),
            (4, None, "unexplained", None, -7500, None, None, None),
            (5, 8, "explained", "day_total", -6100, -7000, -180, 2),
            (5, 9, "explained", "day_total", -6100, 900, -180, 2),
            (6, None, "unexplained", None, 1200, None, None, None),
        ]
    )


def test_payment_subsets_match_on_same_wording_and_month_total(spark, tmp_path):
    payments = [
        (1, "2024-03-08", "BULK ACME", 30.0),
        (2, "2024-05-02", "BULK ACME", 95.0),
        (3, "2024-05-02", "BULK ACME", 106.0),
    ]
    bookings = [
        (1, "2024-03-05", "Acme paper inv 1111111", 10.0),
        (2, "2024-03-05", "ACME  PAPER inv 2222222", 20.0),
        (3, "2024-03-05", "Acme toner inv 3333333", 7.0),
        (4, "2024-04-01", "desks", 100.0, None, "Acme"),
        (5, "2024-04-30", "rebate", -5.0, None, "Acme"),
        (6, "2024-05-01", "chairs", 11.0, None, "Acme"),
    ]
    data_dir = write_tables(tmp_path, bankraw=payments, clientraw=bookings)
    result_df = match_payment_subsets(*read_stored_tables(spark, data_dir)).select(
        "bank_id", "client_id", "evidence"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (1, 1, "same_wording"),
            (1, 2, "same_wording"),
            (2, 4, "month_total"),
            (2, 5, "month_total"),
            (3, None, None),
        ]
    )


def test_unmatched_payments_are_not_rewritten_per_token_or_pass(
    spark, tmp_path, writes
):
    count = 1000
    payments = [
        (i, day(i % 90), f"CARD PAYMENT TO NORTH BAKERY T{i}", 100.0 + i)
        for i in range(count)
    ]
    bookings = [
        (1, day(0), "rolls", 40.0, None, "North Bakery"),
        (2, day(0), "cake", 60.0, None, "North Bakery"),
    ]
    data_dir = write_tables(tmp_path, bankraw=payments, clientraw=bookings)
    result_df = match_payment_subsets(*read_stored_tables(spark, data_dir)).select(
        "bank_id", "client_id"
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 1), (0, 2), *((i, None) for i in range(1, count))]
    )
    assert max(row_count for _, row_count in writes) == count + len(bookings)
    assert max(
        row_count for columns, row_count in writes if "bank_id" in columns
    ) == len(bookings)


def test_payment_subsets_balance_and_are_disjoint_on_edge_case_tables(
    strained_spark, awkward_dir
):
    results = matching.match_payment_subsets(strained_spark, awkward_dir).collect()
    unexplained_ids = [row.bank_id for row in results if row.status == "unexplained"]
    assert (
        len(unexplained_ids)
        == len(set(unexplained_ids) - validate_and_group_sets(results).keys())
        > 0
    )


def test_sample_payments_match_when_referenced_invoices_sum_to_amount(
    spark, sample_dir
):
    subsets = validate_and_group_sets(
        matching.match_payment_subsets(spark, sample_dir).collect()
    )
    bank, client = (
        list(
            to_multiset(
                run_sql(sample_dir, f"SELECT id, description, cents FROM {lines_sql}")
            )
        )
        for lines_sql in (BANK_LINES, CLIENT_LINES)
    )
    matched_id_sets = {
        frozenset(row.client_id for row in rows) for rows in subsets.values()
    }
    for _, description, cents in bank:
        if len(invoices := re.findall("[1-9][0-9]{6,}", description)) > 1:
            referenced = {
                id_: amount
                for id_, text, amount in client
                if any(invoice in text for invoice in invoices)
            }
            assert (
                frozenset(referenced) in matched_id_sets
                or len(referenced) < 2
                or sum(referenced.values()) != cents
            )

    bulk_ids = {
        bank_id
        for bank_id, description, _ in bank
        if description.upper().startswith("BULK")
    }
    ids_without_invoice = [
        bank_id
        for bank_id, description, _ in bank
        if not re.search("[0-9]{7,}", description)
    ]
    assert (
        mean(
            bank_id in bulk_ids for bank_id in ids_without_invoice if bank_id in subsets
        )
        > 0.95
    )
    assert mean(bank_id in subsets for bank_id in bulk_ids) > 0.75

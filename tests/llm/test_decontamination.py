"""Test detection of injected synthetic benchmark items, and check alignment against a reference Smith-Waterman."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import to_multiset, create_df
from tieout.llm.alignment import align
from tieout.llm.decontamination import drop_leaks, find_leaks

BENCHMARK_ITEMS = {item_id: generate_text(100 + item_id, 36) for item_id in range(8)}
EDGE_CASE_ITEMS = [
    (20, None),
    (21, ""),
    (22, "the of"),
    (None, generate_text(120, 20)),
    (0, BENCHMARK_ITEMS[0]),
    (23, "Quick brown fox jumps"),
]


def _reference_alignment_score(item: list, passage: list) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for row, item_word in enumerate(item):
        for column, passage_word in enumerate(passage):
            diagonal = scores[row][column] + (2 if item_word == passage_word else -1)
            scores[row + 1][column + 1] = max(
                0, diagonal, scores[row][column + 1] - 1, scores[row + 1][column] - 1
            )
    return max(map(max, scores))


def _create_benchmark_df(spark, rows=(*BENCHMARK_ITEMS.items(), *EDGE_CASE_ITEMS)):
    return create_df(
        spark, rows, "item_id long, text string, doc_id long, score double"
    )


def _make_doc_containing(doc_id: int, words: list[str]) -> tuple[int, str]:
    return doc_id, " ".join(
        [generate_text(doc_id, 50), *words, generate_text(1000 + doc_id, 50)]
    )


def _make_contaminated_docs() -> list[tuple]:
    item_words = {item_id: text.split() for item_id, text in BENCHMARK_ITEMS.items()}
    every_fourth_replaced = [
        "other" if position % 4 == 3 else word
        for position, word in enumerate(item_words[2])
    ]
    return [
        _make_doc_containing(1, item_words[0]),
        _make_doc_containing(2, [f"{word.upper()};" for word in item_words[1]]),
        *(
            _make_doc_containing(doc_id, every_fourth_replaced)
            for doc_id in range(30, 60)
        ),
        _make_doc_containing(
            4,
            [
                *item_words[3][:12],
                "some",
                "added",
                "words",
                *item_words[3][12:24],
                *item_words[3][27:],
            ],
        ),
        _make_doc_containing(5, [*item_words[4], *item_words[5]]),
        _make_doc_containing(6, item_words[6][:12]),
        _make_doc_containing(7, item_words[7][::-1]),
        _make_doc_containing(8, "quick brown fox jumps".split()),
        _make_doc_containing(9, "quick brown fox sleeps".split()),
        (None, generate_text(120, 20)),
    ]


def test_finds_leaks_with_scores_matching_reference(strained_spark):
    rows = _make_contaminated_docs()
    leaks = find_leaks(
        create_documents_df(strained_spark, [*rows, rows[0], *EDGE_CASE_ROWS]),
        _create_benchmark_df(strained_spark),
    ).collect()
    expected = [(1, 0), (2, 1), (4, 3), (5, 4), (5, 5), (8, 23), (None, None)]
    expected += [(doc_id, 2) for doc_id in range(30, 60)]
    assert to_multiset((leak.doc_id, leak.item_id) for leak in leaks) == to_multiset(
        expected
    )
    doc_texts = dict(rows)
    item_texts = BENCHMARK_ITEMS | dict(EDGE_CASE_ITEMS)
    for leak in leaks:
        item_words = split_ascii_words(item_texts[leak.item_id].lower())
        doc_words = split_ascii_words(doc_texts[leak.doc_id].lower())
        assert leak.score == pytest.approx(
            _reference_alignment_score(item_words, doc_words) / (2 * len(item_words))
        )
    assert (1, 0, 1.0, 50, 85) in leaks


def test_drops_only_contaminated_documents(spark):
    clean_rows = [
        _make_doc_containing(1, []),
        (2, generate_text(2, 40)),
        *EDGE_CASE_ROWS,
    ]
    contaminated_rows = [
        (2, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[1]),
        (3, f"{generate_text(3, 160_000)} {BENCHMARK_ITEMS[2]}"),
    ]
    assert to_multiset(
        drop_leaks(
            create_documents_df(spark, clean_rows + contaminated_rows),
            _create_benchmark_df(spark),
        )
    ) == to_multiset(with_extra_columns(clean_rows))


def test_finds_leak_with_exactly_half_of_item_words(spark):
    words = [f"word{index}" for index in range(20)]
    docs = create_documents_df(
        spark,
        [
            _make_doc_containing(1, words[:10]),
            _make_doc_containing(2, words[:9]),
            *200 * [_make_doc_containing(3, words[10:])],
        ],
    )
    leaks = find_leaks(docs, _create_benchmark_df(spark, [(1, " ".join(words))]))
    assert to_multiset(leaks) == to_multiset([(1, 1, 0.5, 50, 59), (3, 1, 0.5, 50, 59)])


def test_empty_tables_have_no_leaks(spark):
    assert find_leaks(
        create_documents_df(spark, []), _create_benchmark_df(spark)
    ).isEmpty()
    assert drop_leaks(
        create_documents_df(spark, BENCHMARK_ITEMS.items()),
        _create_benchmark_df(spark, []),
    ).count() == len(BENCHMARK_ITEMS)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
def test_alignment_matches_reference(item, passage):
    score, start, stop = align(np.array(item), np.array(passage))
    assert (
        score
        == _reference_alignment_score(item, passage)
        == _reference_alignment_score(item, passage[start:stop])
    )

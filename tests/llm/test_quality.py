"""Tests for the quality classifier, evaluated on held-out data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import to_multiset, create_df
from tieout.llm import quality
from tieout.llm.additive_model import fit_additive_model
from tieout.llm.quality import filter_by_quality, score_quality, train_quality_model
from tieout.llm.text_features import FEATURES, text_features

LABEL_SCHEMA = "doc_id long, quality int"


def _make_document(number: int) -> tuple[int, str]:
    """Return a ``(doc_id, text)`` row. Every fourth text is deliberately corrupted in one of three ways."""
    words = generate_text(number, 20 + number % 150).split(" ")
    corrupted_texts = [
        " ".join(f"{word}###" for word in words),
        " | ".join(words).upper(),
        " ".join(words[:1] * len(words)),
    ]
    return number, " ".join(words) if number % 4 else corrupted_texts[number % 3]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]
    labels += [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
        (5, 7),
        (777, 0),
        (9001, 0),
        (9005, 1),
    ]
    docs = create_documents_df(
        spark, [*map(_make_document, range(300)), *EDGE_CASE_ROWS]
    )
    return train_quality_model(docs, create_df(spark, labels, LABEL_SCHEMA))


def test_classifies_held_out_documents(spark, model):
    rows = [
        *map(_make_document, range(1000, 1200)),
        (None, generate_text(1, 80)),
        (None, generate_text(1, 80)),
    ]
    clean_rows = [row for row in rows if row[0] is None or row[0] % 4]
    assert to_multiset(
        filter_by_quality(create_documents_df(spark, rows), model)
    ) == to_multiset(with_extra_columns(clean_rows))


def test_score_depends_only_on_document_text(spark, model):
    expected = [
        (doc_id, model.probability(text_features(pa.array([text or ""])))[0])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        score_quality(create_documents_df(spark, EDGE_CASE_ROWS), model)
    ) == to_multiset(expected)
    assert all(0 <= score <= 1 for _, score in expected)


def test_rejects_nothing_when_labels_or_documents_are_empty(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS[:5])
    empty_df = create_documents_df(spark, [])
    model = train_quality_model(docs, create_df(spark, [], LABEL_SCHEMA))
    assert filter_by_quality(docs, model).count() == 5
    assert score_quality(
        empty_df,
        train_quality_model(empty_df, create_df(spark, [(1, 1)], LABEL_SCHEMA)),
    ).isEmpty()


def test_training_respects_row_limit(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "fit_additive_model", lambda features, labels: features.shape
    )
    docs = create_documents_df(spark, 2 * [*map(_make_document, range(400))])
    labels = [(doc_id, 1) for doc_id in range(400)]
    assert train_quality_model(
        docs, create_df(spark, labels, LABEL_SCHEMA), training_rows=25
    ) == (25, len(FEATURES))


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).normal(size=(3000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def evaluate_accuracy(num_pairs: int) -> float:
        model = fit_additive_model(features[:2000], labels[:2000], num_pairs)
        return np.mean((model.probability(features[2000:]) >= 0.5) == labels[2000:])

    assert evaluate_accuracy(0) < 0.6 and evaluate_accuracy(1) > 0.93


def test_extracts_features_from_empty_and_short_text():
    empty_vector, text_vector = text_features(pa.array(["", "Go go go.\nso so\nso so"]))
    features = dict(zip(FEATURES, text_vector))
    assert (
        not empty_vector.any()
        and features["words"] == 7
        and features["upper_share"] == 1 / 21
    )
    assert features["top_word"] == features["echoed_words"] == 3 / 7
    assert features["repeated_lines"] == features["finished_lines"] == 1 / 3

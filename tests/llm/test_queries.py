"""Test the built-in corpus queries on the sample tables against Python reference implementations."""

from __future__ import annotations

import hashlib
import os
import zlib
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.corpora import split_ascii_words, create_documents_df
from tests.llm.test_neighbours import brute_force_neighbours
from tests.llm.test_repeats import brute_force_window_repeats, brute_force_word_repeats
from tests.llm.test_simhash import brute_force_components, reference_simhash
from tests.llm.test_tokens import library_ids
from tests.support import to_multiset, read_table_rows
from tieout.llm import queries
from tieout.llm.license_templates import BASE_TEMPLATES


@pytest.fixture(scope="module")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_table_rows(data_dir, "documents")
        )
    )


def _checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def test_benchmark_leaks_finds_exact_matches(spark, data_dir, texts):
    items = read_table_rows(data_dir, "benchmark")
    expected = [
        (doc_id, item["item_id"])
        for doc_id, text in texts.items()
        for item in items
        if item["text"] in text
    ]
    assert expected and to_multiset(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "item_id")
    ) == to_multiset(expected)


def test_license_labels(spark, data_dir, texts):
    phrases = {
        template.label: split_ascii_words(template.text) for template in BASE_TEMPLATES
    }
    rows = queries.license_labels(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(texts) and any(
        row.labels != row.base_labels for row in rows
    )
    for row in rows:
        words = split_ascii_words(texts[row.doc_id])
        matches = {
            i: label
            for label, p in phrases.items()
            for i in range(len(words))
            if words[i : i + len(p)] == p
        }
        labels = sorted(set(matches.values()))
        first = min(matches, default=None)
        last = max(matches, default=None)
        assert row[1:6] == (len(words), len(matches), first, last, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_quality_scores_are_accurate_on_held_out_rows(spark, data_dir, texts):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    rows = queries.quality_scores(spark, data_dir).collect()
    folds = [(doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in texts]
    assert sorted(row[:2] for row in rows) == folds
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.95


def test_repeated_passages(spark, data_dir, texts):
    byte_stats = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_window_repeats(
            list(texts.items()), 400
        )
    ]
    expected = [
        (*row, sum(stop - start for start, stop in spans), len(spans))
        for row, spans in zip(
            byte_stats, brute_force_word_repeats(list(texts.items()), 51)
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, data_dir)) == to_multiset(
        expected
    )


def test_repeated_passage_below_byte_threshold_is_reported_but_not_removed(
    spark, tmp_path
):
    passage = " ".join(f"w{i}" for i in range(51))
    rows = [
        (1, f"one {passage}"),
        (2, f"{passage} two"),
        (3, passage.removesuffix(" w50")),
    ]
    create_documents_df(spark, rows).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (
            doc_id,
            len(text),
            0,
            0,
            hashlib.sha256(text.encode()).hexdigest(),
            *word_stats,
        )
        for (doc_id, text), word_stats in zip(rows, [(51, 1), (51, 1), (0, 0)])
    ]
    assert to_multiset(queries.repeated_passages(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_token_counts(spark, data_dir, texts):
    counts = {
        doc_id: len(library_ids(text, queries.COUNTING_TOKENIZER))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    ]
    assert to_multiset(queries.token_counts(spark, data_dir)) == to_multiset(expected)


def test_nearest_neighbours(spark, data_dir):
    rows = read_table_rows(data_dir, "embeddings")
    expected = brute_force_neighbours(
        np.array([row["vec_id"] for row in rows]),
        np.array([row["embedding"] for row in rows]),
        20,
    )
    actual = to_multiset(
        queries.nearest_neighbours(spark, data_dir).select("query_id", "vec_id")
    )
    assert actual.total() == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.9 * len(expected)


def test_near_duplicate_groups(spark, data_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = brute_force_components(set(fingerprints.values()))
    canonical_ids = {}
    expected = [
        (
            doc_id,
            f"{fingerprint % 2**64:016x}",
            canonical_ids.setdefault(components[fingerprint], doc_id),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert to_multiset(queries.near_duplicate_groups(spark, data_dir)) == to_multiset(
        expected
    )


def test_token_file_contents(spark, data_dir, texts):
    encoded = [[*library_ids(text), 1] for text in texts.values()]
    expected = zip(
        texts,
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(_checksum, encoded),
    )
    assert to_multiset(queries.token_file_contents(spark, data_dir)) == to_multiset(
        expected
    )


def test_packed_pieces(spark, data_dir, texts):
    encoded = {doc_id: [*library_ids(text), 2] for doc_id, text in texts.items()}
    pieces = (
        queries.packed_pieces(spark, data_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    ids = [
        encoded[piece.doc_id][piece.start : piece.start + piece.length]
        for piece in pieces
    ]
    assert [piece.ids_crc32 for piece in pieces] == [*map(_checksum, ids)]
    assert np.array_equal(np.concatenate(ids), np.concatenate(list(encoded.values())))
    assert sum(map(len, ids)) > 0.98 * 4096 * len(
        {piece.sequence_id for piece in pieces}
    )

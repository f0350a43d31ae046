"""Test suffix-array deduplication against a brute-force sliding-window count."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import to_multiset
from tieout.llm.minimizers import tile_windows
from tieout.llm.periods import periodic_stretches, collapse_periodic_runs
from tieout.llm.repeats import find_repeats, remove_repeats


def brute_force_window_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
                ),
            )
        )
    return results


def brute_force_word_repeats(rows: list[tuple], length: int) -> list[list[tuple]]:
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    ngram_counts = Counter(
        words[i : i + length] for words in texts for i in range(len(words) - length + 1)
    )
    results = []
    for words in texts:
        repeat_mask = bytearray(len(words))
        for i in range(len(words) - length + 1):
            if ngram_counts[words[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        results.append([match.span() for match in re.finditer(b"\1+", repeat_mask)])
    return results


def _random_letters(seed: int, size: int) -> str:
    return "".join(random.Random(seed).choices("abcdefghijklmnop", k=size))


def test_synthetic_repeats_and_edge_cases_match_brute_force(spark):
    passage = _random_letters(1, 1000)
    long_text = _random_letters(2, 90_000)
    rows = [
        (1, f"A{passage[:400]}B"),
        (2, f"C{passage[:400]}D"),
        (3, f"E{passage[500:899]}F"),
        (4, f"G{passage[500:899]}H"),
        (5, _random_letters(3, 450) + "|" + _random_letters(3, 450)),
        (6, "ab" * 201),
        (7, "cd" * 200 + "c"),
        (8, _random_letters(4, 500)[:250]),
        (9, _random_letters(4, 500)[250:]),
        (10, _random_letters(4, 500)),
        (11, long_text),
        (12, "Z" + long_text[:50_000] + "Z" + long_text[50_300:]),
        (13, "<" + "so it is. " * 300 + ">"),
        (14, "[" + "it is. so " * 40 + "]"),
        *EDGE_CASE_ROWS,
    ]
    expected = brute_force_window_repeats(rows, 400)
    assert to_multiset(
        find_repeats(create_documents_df(spark, rows)).collect()
    ) == to_multiset(expected)
    spans = {doc_id: doc_spans for doc_id, _, doc_spans, _ in expected}
    assert (spans[1], spans[3], spans[6], spans[7], spans[10]) == (
        [(1, 401)],
        [],
        [(0, 402)],
        [],
        [],
    )


@pytest.mark.parametrize(
    ("length", "first_depth", "bucket_prefixes"),
    [(13, 2, 10**6), (21, 6, 40), (1, 4, 10**6)],
)
def test_two_letter_alphabet_matches_brute_force(
    strained_spark, length, first_depth, bucket_prefixes
):
    rng = random.Random(length)
    shared = "".join(rng.choices("ab", k=40))
    rows = [(i, "".join(rng.choices("ab", k=rng.randrange(90)))) for i in range(60)]
    rows += [(100 + i, f"{i}{shared[i % 9 : 40 - i % 13]}é{i}") for i in range(40)]
    docs_df = create_documents_df(strained_spark, rows)
    repeats_df = find_repeats(
        docs_df, length, first_depth=first_depth, bucket_prefixes=bucket_prefixes
    )
    assert to_multiset(repeats_df.collect()) == to_multiset(
        brute_force_window_repeats(rows, length)
    )


def test_finds_word_repeats_regardless_of_byte_length(spark):
    passage = _random_letters(1, 200)
    long_text = _random_letters(2, 12_000)
    rows = [
        (1, " ".join(f"A{passage[:51]}B")),
        (2, "\n\t".join(f"CD{passage[:51]}")),
        (3, " ".join(f"E{passage[100:150]}F")),
        (4, " ".join(f"G{passage[100:150]}H")),
        (5, " ".join(_random_letters(3, 60) + "|" + _random_letters(3, 60))),
        (6, " ".join(_random_letters(4, 60)[:30])),
        (7, " ".join(_random_letters(4, 60)[30:])),
        (8, " ".join(_random_letters(4, 60))),
        (9, " ".join(long_text)),
        (10, " ".join(f"Z{long_text[:9000]}Z{long_text[9001:]}")),
        (11, "< " + "so it is. " * 300 + ">"),
        *EDGE_CASE_ROWS,
    ]
    word_spans = brute_force_word_repeats(rows, 51)
    expected = [
        (*row, spans)
        for row, spans in zip(brute_force_window_repeats(rows, 400), word_spans)
    ]
    assert to_multiset(
        find_repeats(create_documents_df(spark, rows), min_words=51).collect()
    ) == to_multiset(expected)
    assert word_spans[:8] == [
        [(1, 52)],
        [(2, 53)],
        [],
        [],
        [(0, 60), (61, 121)],
        [],
        [],
        [],
    ]


def test_word_repeats_with_hash_collisions_match_brute_force(strained_spark):
    # These words collide on the hash byte used to prefilter texts and detect periodic runs.
    colliding_words = [
        word
        for word in map(str, range(2000))
        if xxhash.xxh64_intdigest(word.encode()) % 256 == 0
    ][:2]
    rng = random.Random(0)
    rows = [
        (i, " ".join(rng.choices(colliding_words, [1, 1 + i % 9], k=i)))
        for i in range(80)
    ]
    rows.append(
        (
            80,
            " ".join(
                [colliding_words[0]] * 52
                + [colliding_words[1]]
                + [colliding_words[0]] * 60
            ),
        )
    )
    repeats_df = find_repeats(
        create_documents_df(strained_spark, rows),
        4000,
        min_words=13,
        first_depth=4,
        bucket_prefixes=40,
    )
    expected = zip(range(len(rows)), brute_force_word_repeats(rows, 13))
    assert to_multiset(
        repeats_df.select("doc_id", "word_spans").collect()
    ) == to_multiset(expected)


def test_remove_repeats_preserves_multibyte_characters_and_extra_columns(spark):
    passage = generate_text(1, 100)
    duplicate_text = generate_text(2, 100)
    unchanged_rows = [(5, None), (6, ""), (None, generate_text(3, 100))]
    # The characters before the passage share their last UTF-8 byte, and those after it share their first.
    rows = [
        (1, f"one é{passage}è end"),
        (2, f"two ©{passage}ü stop"),
        (3, duplicate_text),
        (3, duplicate_text),
        *unchanged_rows,
    ]
    expected = [(1, "one éè end"), (2, "two ©ü stop"), *unchanged_rows]
    assert to_multiset(remove_repeats(create_documents_df(spark, rows))) == to_multiset(
        with_extra_columns(expected)
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns and deduplicated_df.isEmpty()


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abé", max_size=50), max_size=5),
    st.integers(1, 24),
    st.integers(0, 12),
)
def test_tiles_cover_each_window_once_with_consistent_minimizers(
    texts, length, extra_length
):
    window_size = length + extra_length
    minimizers = {}
    seen = []
    for text_index, start, num_windows, minimizer, _ in zip(
        *tile_windows(pa.array(texts, pa.string()), window_size, length)
    ):
        for offset in range(start, start + num_windows):
            seen.append((text_index, offset))
            assert (
                minimizers.setdefault(
                    texts[text_index].encode()[offset : offset + window_size], minimizer
                )
                == minimizer
            )
    assert seen == [
        (index, offset)
        for index, text in enumerate(texts)
        for offset in range(len(text.encode()) - window_size + 1)
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.tuples(st.text("ab", max_size=5), st.integers(1, 20)), max_size=4)
    ),
    st.integers(1, 12),
)
def test_collapsing_periodic_runs_drops_only_duplicate_windows(text_specs, window_size):
    texts = [
        "".join(pattern * count for pattern, count in spec).encode()
        for spec in text_specs
    ]
    runs = periodic_stretches(pa.array(texts, pa.binary()), window_size).T.tolist()
    text_indices, starts, parts = collapse_periodic_runs(
        pa.array(texts, pa.binary()), window_size
    )
    retained_windows = {
        (index, start + offset): part[offset : offset + window_size]
        for index, start, part in zip(text_indices, starts, parts.to_pylist())
        for offset in range(len(part) - window_size + 1)
    }
    for index, start, stop, period in runs:
        assert (
            texts[index][start : stop - period] == texts[index][start + period : stop]
        )
    distinct_windows = set(retained_windows.values())
    for index, text in enumerate(texts):
        for offset in range(len(text) - window_size + 1):
            in_run = any(
                text_index == index and start <= offset <= stop - window_size
                for text_index, start, stop, _ in runs
            )
            assert retained_windows.get((index, offset)) == text[
                offset : offset + window_size
            ] or (in_run and text[offset : offset + window_size] in distinct_windows)

"""Test token counts, token files and packing against the tokenizer library's output for unsegmented texts."""

from __future__ import annotations

import json
from functools import cache
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import to_multiset
from tieout.llm import token_stream
from tieout.llm.elias_fano import EliasFano
from tieout.llm.packing import PackingConfig, find_min_cost_splits, pack_sequences
from tieout.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from tieout.llm.segments import SegmentCache, resolve_tokenizer_path
from tieout.llm.token_counts import count_symbols, count_tokens
from tieout.llm.token_files import TokenFile, read_token_files, write_token_files
from tieout.llm.token_stream import Encoding

ROWS = [
    *((3 * number, generate_text(number, 7 * number)) for number in range(60, 0, -1)),
    *EDGE_CASE_ROWS,
]
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\N{EM SPACE}\N{OGHAM SPACE MARK}\N{IDEOGRAPHIC SPACE}.,!'aSéΣİ1漢—"
]
FRAGMENTS += [
    "\N{MEDIUM MATHEMATICAL SPACE}",
    "\N{COMBINING ACUTE ACCENT}",
    "ll",
    "<|endoftext|>",
]


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def library_ids(text: str | None, name: str = TRAINING_TOKENIZER) -> list[int]:
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def _load_encoding(eos_id: int) -> Encoding:
    return Encoding.from_file(resolve_tokenizer_path(TRAINING_TOKENIZER), eos_id)


def _expected_token_stream(rows: list[tuple], eos_id: int) -> list[tuple]:
    """Return each document's ID and its token IDs serialized as uint32, in stream order."""

    def sort_key(row: tuple) -> tuple:
        digest = xxhash.xxh64_digest((row[1] or "").encode(), 42)
        return row[0] is not None, row[0] or 0, int.from_bytes(digest, signed=True)

    sorted_rows = sorted(rows, key=sort_key)
    return [
        (doc_id, np.array([*library_ids(text), eos_id], "<u4").tobytes())
        for doc_id, text in sorted_rows
    ]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER])
@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_segmented_encoding_matches_full_text_encoding(name, texts):
    segment_cache = SegmentCache(
        lambda segments: [library_ids(segment, name) for segment in segments], limit=150
    )
    for batch in (texts, texts[1:] + ["a b"], texts):
        ids, offsets = segment_cache.apply(pa.array(batch))
        assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
            library_ids(t, name) for t in batch
        ]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER])
def test_encoder_matches_library_for_all_latin1_pairs(name):
    characters = [*map(chr, range(256))]
    texts = [" ".join(first + second for second in characters) for first in characters]
    ids, offsets = token_stream._text_encoder(
        Path(resolve_tokenizer_path(name)).read_text()
    )(pa.array(texts))
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        library_ids(t, name) for t in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text("ab", max_size=14),
    st.permutations([*combinations(["a", "a", "b", "aa", "ab", "a", "b", "aa"], 2)]),
)
def test_heap_based_bpe_matches_naive_bpe(word, merges):
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    symbols = list(word)
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(symbols)) if pair in ranks
    ]:
        i = min(candidates)[1]
        symbols[i : i + 2] = ["".join(symbols[i : i + 2])]
    assert count_symbols(word, ranks) == len(symbols)


def test_token_counts_match_library(spark):
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text, COUNTING_TOKENIZER)))
        for doc_id, text in ROWS
    ]
    assert to_multiset(
        count_tokens(
            create_documents_df(spark, ROWS), resolve_tokenizer_path(COUNTING_TOKENIZER)
        )
    ) == to_multiset(expected)
    assert count_tokens(
        create_documents_df(spark, []), resolve_tokenizer_path(COUNTING_TOKENIZER)
    ).isEmpty()


def test_count_tokens_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_documents_df(spark, []), resolve_tokenizer_path(TRAINING_TOKENIZER)
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), max_size=60),
    st.integers(1, 9),
)
def test_elias_fano_round_trip(values, num_copies):
    values = np.array(sorted(num_copies * values), np.uint64)
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert np.array_equal(encoded.take(np.arange(len(values))[::-1]), values[::-1])


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2048, 50_000))
    assert (
        8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)
        < np.log2(1024) + 2.3
    )


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_token_files_round_trip(spark, tmp_path, monkeypatch, end_id):
    monkeypatch.setattr(token_stream, "STRETCH_TOKENS", 5000)
    output_dir = tmp_path / "token files 100%"
    write_token_files(
        create_documents_df(spark, ROWS),
        _load_encoding(end_id),
        str(output_dir),
        block_bytes=30_000,
    )
    files = sorted(output_dir.glob("*.tokens"))
    (output_dir / "left-by-a-lost-task.tokens").write_bytes(files[0].read_bytes()[:99])

    stream = _expected_token_stream(ROWS, end_id)
    starts = accumulate((len(ids) // 4 for _, ids in stream), initial=0)
    expected = [
        (doc_id, start, len(ids) // 4, ids)
        for (doc_id, ids), start in zip(stream, starts)
    ]
    assert (
        to_multiset(read_token_files(spark, str(output_dir))) == to_multiset(expected)
        and len(files) > 6
    )
    assert (
        TokenFile(pa.memory_map(str(files[0])))[4].astype("<u4").tobytes()
        == stream[4][1]
    )
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.memory_map(str(output_dir / "left-by-a-lost-task.tokens")))


@pytest.mark.parametrize("common_id", [None, 7])
def test_skewed_doc_ids_are_distributed_across_files(spark, tmp_path, common_id):
    rows = [(common_id if i % 2 else i - 40, generate_text(i, 200)) for i in range(120)]
    write_token_files(
        create_documents_df(spark, rows),
        _load_encoding(1),
        str(tmp_path),
        block_bytes=10_000,
    )
    sizes = [file.stat().st_size for file in tmp_path.glob("*.tokens")]
    assert max(sizes) < sum(sizes) / 10
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in actual] == _expected_token_stream(rows, 1)


def test_empty_dataset_can_be_read_but_not_overwritten(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), _load_encoding(1), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, []), _load_encoding(1), str(tmp_path)
        )


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(spark):
    definition = json.loads(
        Path(resolve_tokenizer_path(COUNTING_TOKENIZER)).read_text()
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoding = Encoding(json.dumps(definition), 0)
    text = generate_text(1, 50)
    (sequence,) = pack_sequences(
        create_documents_df(spark, [(1, text)]), encoding
    ).collect()
    expected = Tokenizer.from_str(encoding.definition).encode(text).ids
    assert (
        np.frombuffer(sequence.ids, "<u4")[: sequence.n_tokens - 1].tolist() == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_split_cost_matches_brute_force_minimum(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]

    def compute_cost(splits: list[int]) -> float:
        padding = [8 - (stop - start) for start, stop in pairwise(splits)]
        return (
            sum(padding) + sum(penalties[positions.index(split)] for split in splits)
            if min(padding) >= 0
            else np.inf
        )

    candidates = (
        [0, *inner, positions[-1]]
        for size in range(len(steps))
        for inner in combinations(positions[1:-1], size)
    )
    assert compute_cost(find_min_cost_splits(positions, penalties, 8)) == min(
        map(compute_cost, candidates)
    )


def test_packing_preserves_all_tokens_in_order(spark, strained_spark, monkeypatch):
    monkeypatch.setattr(token_stream, "STRETCH_TOKENS", 20_000)
    config = PackingConfig(length=1000, pad_id=9)
    packed = (
        pack_sequences(
            create_documents_df(spark, ROWS), _load_encoding(2), config, 60_000
        )
        .orderBy("sequence_id")
        .collect()
    )
    docs = []
    for sequence in packed:
        size = sequence.n_tokens
        padding = 0 if size.bit_count() == 1 else config.length - size
        assert size <= config.length and np.frombuffer(sequence.ids, "<u4")[
            size:
        ].tolist() == padding * [9]
        offsets = [piece.offset for piece in sequence.pieces]
        assert [*offsets, size] == [
            *accumulate((piece.length for piece in sequence.pieces), initial=0)
        ]
        for piece in sequence.pieces:
            doc_id, ids, _ = docs.pop() if piece.start else (piece.doc_id, b"", 0)
            assert (doc_id, len(ids)) == (piece.doc_id, 4 * piece.start)
            docs.append(
                (
                    doc_id,
                    ids + sequence.ids[4 * piece.offset :][: 4 * piece.length],
                    piece.doc_tokens,
                )
            )
    assert docs == [
        (doc_id, ids, len(ids) // 4) for doc_id, ids in _expected_token_stream(ROWS, 2)
    ]
    assert sum(sequence.n_tokens for sequence in packed) > 0.95 * config.length * len(
        packed
    )
    repacked_df = pack_sequences(
        create_documents_df(strained_spark, ROWS).repartition(7),
        _load_encoding(2),
        config,
        60_000,
    )
    assert to_multiset(repacked_df.collect()) == to_multiset(packed)


def test_splits_prefer_document_then_sentence_boundaries(spark):
    rows = [(1, "a b c. d e."), (2, "f g. h i j."), (3, "k l m n o. p q r s t u v.")]
    packed_df = pack_sequences(
        create_documents_df(spark, rows), _load_encoding(2), PackingConfig(length=12)
    ).orderBy("sequence_id")
    layouts = [
        ([piece[:3] for piece in row.pieces], len(row.ids) // 4)
        for row in packed_df.collect()
    ]
    assert layouts == [
        ([(1, 0, 8)], 8),
        ([(2, 0, 8)], 8),
        ([(3, 0, 6)], 12),
        ([(3, 6, 9)], 12),
    ]
    assert pack_sequences(create_documents_df(spark, []), _load_encoding(2)).isEmpty()

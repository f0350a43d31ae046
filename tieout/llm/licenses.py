"""License detection using a positional index of rare words.

The first pass computes the document frequency of each template word. The second looks up only each template's words
with the highest inverse document frequency (IDF). Each hit gives a candidate position, which is intersected with the
postings of the template's other words by relative position. The remaining candidates must contain the key phrases
verbatim. No text is shuffled, and only one count per template word is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tieout.llm.arrays import (
    LOWERCASE_ALPHANUMERIC_TABLE,
    is_group_start,
    to_list_array,
    sizes_to_offsets,
    split_words,
)
from tieout.llm.batches import doc_id, flat_map_texts, map_texts, text_or_empty
from tieout.llm.license_templates import TEMPLATES, LicenseTemplate

MIN_SCORE = 0.75
# Maximum distance, in words, of a word from its expected position. Allows for insertions and deletions.
POSITION_TOLERANCE = 3

_MATCH_SCHEMA = "struct<label: string, template: int, first_word: long, score: double>"


@dataclass(frozen=True)
class _IndexedTemplate:
    """A template encoded as word ids.

    ``rare_first`` lists its positions by descending IDF. The first ``anchors`` of them are used to find candidates.
    """

    words: np.ndarray
    weights: np.ndarray
    rare_first: np.ndarray
    anchors: int
    key_phrases: list[range]
    shifts: list[int]
    allowed_loss: float


def _tokenize(text: str) -> list[str]:
    return [
        word.decode()
        for word in text.encode().translate(LOWERCASE_ALPHANUMERIC_TABLE).split()
    ]


def _find_phrase_positions(phrase: str, template: LicenseTemplate) -> range:
    words = _tokenize(template.text)
    phrase_words = _tokenize(phrase)
    for start in range(len(words)):
        if phrase_words and words[start : start + len(phrase_words)] == phrase_words:
            return range(start, start + len(phrase_words))
    raise ValueError(f"A template of {template.label} lacks the phrase {phrase!r}")


def _index_template(
    template: LicenseTemplate,
    word_ids: dict[str, int],
    idf: np.ndarray,
    min_score: float,
) -> _IndexedTemplate:
    phrases = [
        _find_phrase_positions(phrase, template)
        for phrase in template.key_phrases or [template.text]
    ]
    words = np.array([word_ids[word] for word in _tokenize(template.text)])
    weights = idf[words] / idf[words].sum()
    tolerance, allowed_loss = (
        (POSITION_TOLERANCE, 1 - min_score) if template.key_phrases else (0, 0.0)
    )
    rare_first = np.argsort(-weights, kind="stable")
    # The total anchor weight exceeds the allowed loss, so every match contains at least one anchor.
    n_anchors = (
        int(np.searchsorted(np.cumsum(weights[rare_first]), allowed_loss, "right")) + 1
    )
    shifts = sorted(range(-tolerance, tolerance + 1), key=abs)
    return _IndexedTemplate(
        words, weights, rare_first, n_anchors, phrases, shifts, allowed_loss
    )


class _Postings:
    """Positional index of the template words in a batch of texts. Positions are relative to the whole batch."""

    def __init__(self, texts: pa.Array, vocabulary: list[str]):
        words, self.offsets = split_words(texts, LOWERCASE_ALPHANUMERIC_TABLE)
        self.words = (
            pc.index_in(words, pa.array(vocabulary, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(self.words >= 0)
        self.places = positions[np.argsort(self.words[positions], kind="stable")]
        self._bounds = sizes_to_offsets(
            np.bincount(self.words[positions], minlength=len(vocabulary))
        )

    def of(self, word_id: int) -> np.ndarray:
        return self.places[self._bounds[word_id] : self._bounds[word_id + 1]]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def has(
        self, word_id: int, text_idx: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        in_bounds = (positions >= self.offsets[text_idx]) & (
            positions < self.offsets[text_idx + 1]
        )
        return in_bounds & (self.words.take(positions, mode="clip") == word_id)


def _document_frequencies(texts: pa.Array, vocabulary: list[str]) -> tuple:
    """Count the texts containing each word. The extra id ``len(vocabulary)`` holds the total number of texts."""
    postings = _Postings(texts, vocabulary)
    words = postings.words[postings.places]
    distinct_per_text = words[is_group_start(words, postings.text_at(postings.places))]
    counts = np.append(
        np.bincount(distinct_per_text, minlength=len(vocabulary)), len(texts)
    )
    word_ids = np.flatnonzero(counts)
    return np.zeros_like(word_ids), word_ids, counts[word_ids]


def _compute_idf(docs: DataFrame, vocabulary: list[str]) -> np.ndarray:
    count_docs = partial(_document_frequencies, vocabulary=vocabulary)
    partial_counts = flat_map_texts(
        docs.select(text_or_empty()), count_docs, "word long, documents long"
    )
    counts = np.zeros(len(vocabulary) + 1)
    for word_id, doc_count in partial_counts.groupBy("word").sum("documents").collect():
        counts[word_id] = doc_count
    return np.log1p((counts[-1] + 1) / (counts[:-1] + 1))


def _intersect_postings(
    postings: _Postings, template: _IndexedTemplate
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start position and missing IDF weight of each candidate within the allowed loss."""
    hits = [
        (postings.of(template.words[pos]), pos)
        for pos in template.rare_first[: template.anchors]
    ]
    text_idx = postings.text_at(np.concatenate([positions for positions, _ in hits]))
    start, loss = np.concatenate(
        [positions - pos for positions, pos in hits]
    ), np.zeros(len(text_idx))
    for pos in template.rare_first:
        if not text_idx.size:
            break
        shift_matches = [
            postings.has(template.words[pos], text_idx, start + pos + shift)
            for shift in template.shifts
        ]
        loss += template.weights[pos] * ~np.any(shift_matches, axis=0)
        is_candidate = loss <= template.allowed_loss
        text_idx, start, loss = (
            text_idx[is_candidate],
            start[is_candidate],
            loss[is_candidate],
        )
    return text_idx, start, loss


def _match_template(
    postings: _Postings, template: _IndexedTemplate
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word position and score of each candidate that contains all key phrases."""
    text_idx, start, loss = _intersect_postings(postings, template)
    if not text_idx.size:
        return text_idx, start, loss

    def has_phrase(phrase: range, shift: int) -> np.ndarray:
        return np.all(
            [
                postings.has(template.words[pos], text_idx, start + pos + shift)
                for pos in phrase
            ],
            axis=0,
        )

    hits = np.array(
        [
            [has_phrase(phrase, shift) for shift in template.shifts]
            for phrase in template.key_phrases
        ]
    )
    verified = np.flatnonzero(hits.any(axis=1).all(axis=0))
    # Several anchors can hit the same notice, so deduplicate on the position of the first key phrase.
    start = start + np.array(template.shifts)[hits[0].argmax(axis=0)]
    ordered = verified[np.lexsort((loss[verified], start[verified]))]
    best = ordered[is_group_start(start[ordered])]
    return (
        text_idx[best],
        np.maximum(start[best] - postings.offsets[text_idx[best]], 0),
        1 - loss[best],
    )


def _scan_texts(
    texts: pa.Array,
    vocabulary: list[str],
    index: list[_IndexedTemplate],
    labels: list[str],
) -> tuple:
    postings = _Postings(texts, vocabulary)
    results = [_match_template(postings, template) for template in index]
    template = np.repeat(
        np.arange(len(index), dtype=np.int32),
        [len(text_idx) for text_idx, _, _ in results],
    )
    text_idx, first_word, score = map(np.concatenate, zip(*results))
    matches = pa.StructArray.from_arrays(
        [pa.array(labels).take(template), template, first_word, score],
        ["label", "template", "first_word", "score"],
    )
    sorted_matches = matches.take(np.lexsort((first_word, text_idx)))
    return np.diff(postings.offsets), to_list_array(
        sorted_matches, sizes_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all template ``matches`` for each row, with matches sorted by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each match has a ``label``,
    a ``template`` index, a zero-based ``first_word``, and a ``score``: the fraction of the template's IDF weight that
    matched. Matches at the same position follow template order. Null and empty texts have no words and no matches.
    Duplicate rows are scanned and counted separately.
    """
    if not templates:
        raise ValueError("There are no templates to scan for")
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    word_ids = {word: word_id for word_id, word in enumerate(vocabulary)}
    idf = _compute_idf(docs, vocabulary)
    index = [
        _index_template(template, word_ids, idf, min_score) for template in templates
    ]
    scan = partial(
        _scan_texts,
        vocabulary=vocabulary,
        index=index,
        labels=[template.label for template in templates],
    )
    return map_texts(
        docs.select(doc_id(), text_or_empty()),
        scan,
        f"n_words long, matches array<{_MATCH_SCHEMA}>",
    )

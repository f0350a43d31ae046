"""Tests for license scanning on synthetic documents."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    create_documents_df,
    get_executed_plan,
    generate_text,
)
from tests.support import to_multiset
from tieout.llm.license_templates import (
    BASE_TEMPLATES,
    NOTICE_TEMPLATES,
    TEMPLATES,
    LicenseTemplate,
)
from tieout.llm.licenses import scan_licenses

MIT_NOTICE = NOTICE_TEMPLATES[0].text


def _brute_force_scan(
    doc_id: int | None, text: str | None, templates: list[LicenseTemplate]
) -> tuple:
    words = split_ascii_words(text)
    phrases = [split_ascii_words(template.text) for template in templates]
    matches = [
        (templates[index].label, index, offset, 1.0)
        for offset in range(len(words))
        for index, phrase in enumerate(phrases)
        if words[offset : offset + len(phrase)] == phrase
    ]
    return doc_id, len(words), matches


def test_exact_phrase_scan_matches_brute_force(spark):
    rng = random.Random(0)
    templates = [*BASE_TEMPLATES, LicenseTemplate("echo", "cc cc")]
    fragments = [
        "under the",
        "MIT license",
        "Apache_License,",
        "version 2",
        "CC",
        "by",
        "-nc",
        "cc by",
        "é",
        "cc by nc",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(fragments, k=rng.randrange(25))))
        for doc_id in range(300)
    ] + EDGE_CASE_ROWS
    expected = [_brute_force_scan(*row, templates) for row in rows]
    assert to_multiset(
        scan_licenses(create_documents_df(spark, rows), templates).collect()
    ) == to_multiset(expected)
    assert {match[0] for *_, matches in expected for match in matches} == {
        template.label for template in templates
    }


def test_each_template_matches_once_at_expected_offset(spark):
    rows = [
        (index, f"{generate_text(index, 10)}\n# {template.text}")
        for index, template in enumerate(TEMPLATES)
    ]
    for row in scan_licenses(create_documents_df(spark, rows)).collect():
        assert [
            (match.first_word, match.score)
            for match in row.matches
            if match.template == row.doc_id
        ] == [(10, 1.0)]


def test_fuzzy_match_requires_key_phrases(spark):
    rows = [
        (
            1,
            MIT_NOTICE.replace("any person", "each and every body").replace(
                "associated ", ""
            ),
        ),
        (2, MIT_NOTICE.replace("free of charge", "for a charge")),
        (
            3,
            "Permission is hereby granted, free of charge, to park here without restriction.",
        ),
        (4, "Covered by the GNU General Public License, version 2."),
    ]
    matches_by_doc = {
        row.doc_id: row.matches
        for row in scan_licenses(create_documents_df(spark, rows)).collect()
    }
    labels = {
        doc_id: [match.label for match in matches]
        for doc_id, matches in matches_by_doc.items()
    }
    assert (
        labels == {1: ["mit"], 2: [], 3: [], 4: ["gpl-2"]}
        and 0.75 <= matches_by_doc[1][0].score < 1
    )


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    assert "Exchange" not in get_executed_plan(
        scan_licenses(spark.range(3).selectExpr("id AS doc_id", "'a' AS text"))
    )


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="lacks the phrase"):
        scan_licenses(
            create_documents_df(spark, []),
            [LicenseTemplate("own", "some words", ("other words",))],
        )

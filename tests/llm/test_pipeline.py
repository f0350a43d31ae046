"""End-to-end tests for the corpus pipeline, using a synthetic corpus with one injected case per stage."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.llm.test_tokens import library_ids
from tests.support import create_arrow_table, to_multiset
from tieout.storage.scratch import materialize

ITEM = generate_text(500, 30)
PASSAGE = generate_text(501, 52)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 40 + 5 * doc_id) for doc_id in range(80)}
# These two documents share a passage that is too short to be removed as a duplicate.
CLEAN_DOCS |= {
    doc_id: f"{generate_text(doc_id, 150)} {generate_text(502, 45)}"
    for doc_id in (80, 81)
}
# Deliberately corrupted for the test.
LOW_QUALITY_DOCS = {
    100 + index: "$$$ ".join(generate_text(100 + index, 60).upper().split())
    for index in range(30)
}
UNIQUE_TEXTS = {doc_id: generate_text(doc_id, 200) for doc_id in (201, 202)}
INJECTED_DOCS = {
    200: CLEAN_DOCS[79] + " more",
    201: f"{UNIQUE_TEXTS[201]} {PASSAGE}",
    202: f"{PASSAGE}\n{UNIQUE_TEXTS[202]}",
    203: f"So. {ITEM}",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = [
        (doc_id, text, None, "web", len(text))
        for doc_id, text in (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    tables = {
        "documents": create_arrow_table(
            docs, "doc_id long, text string, lang string, source string, n_chars long"
        ),
        "labels": create_arrow_table(labels, "doc_id long, quality int"),
        "benchmark": create_arrow_table([(0, ITEM)], "item_id long, text string"),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_applies_every_stage_and_keeps_clean_documents(spark, data_dir):
    token_counts_df = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    )
    assert to_multiset(token_counts_df) == to_multiset(
        (doc_id, len(library_ids(text)) + 1)
        for doc_id, text in (CLEAN_DOCS | UNIQUE_TEXTS).items()
    )


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, *INJECTED_DOCS.items()]], ids=["empty", "odd"]
)
def test_stages_preserve_schema_on_edge_case_inputs(spark, data_dir, rows):
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("NOT n_chars <=> length(text)").isEmpty()
        )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).filter("start = 0")
    expected_ids = (
        [9001, None, 9005, 9006, 9006, 9008, -(2**63), 2**63 - 1, 200, 201, 202]
        if rows
        else []
    )
    assert to_multiset(packed_df.select("doc_id")) == to_multiset(zip(expected_ids))

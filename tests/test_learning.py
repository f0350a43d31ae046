"""Tests for model accuracy on held-out rows, label leakage and edge-case input."""

from __future__ import annotations

import shutil
from collections import Counter
from datetime import date, datetime
from statistics import mean

import pytest

from tests import planted_ledger
from tests.support import (
    to_multiset,
    connect_duckdb,
    run_sql,
    read_table_rows,
    write_tables,
)
from tieout.learning.column_roles import OTHER, ROLES
from tieout.queries import cleaning_sql, learning
from tieout.queries.shared_sql import select_latest_rows
from tieout.sources.tables import INPUT_SCHEMAS, table_path

TEST_SPLIT_FILTER = "date >= '2024-07-01'"
MISSING_TEXT_VALUES = (None, "", "nan")


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    return {
        next(iter(row.values())): row[column]
        for row in read_table_rows(data_dir, table_name)
    }


def copy_with_replaced_columns(data_dir: str, folder, **replacements: str) -> str:
    """Copy the input tables to `folder`, replacing the given columns with SQL expressions."""
    connection = connect_duckdb(data_dir)
    for name in INPUT_SCHEMAS:
        target_path = table_path(str(folder), name)
        if name in replacements:
            connection.execute(
                f"COPY (SELECT * REPLACE ({replacements[name]}) FROM {name}) TO '{target_path}'"
            )
        else:
            shutil.copyfile(table_path(data_dir, name), target_path)
    return str(folder)


def test_coding_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = learning.predict_coding(spark, sample_dir).collect()
    labels = read_column_by_id(sample_dir, "clientraw", "counterpart_coding")
    by_confidence = sorted(
        (row.confidence, row.coding == labels[row.id])
        for row in predictions
        if labels[row.id] not in MISSING_TEXT_VALUES
    )
    correct_flags = [is_correct for _, is_correct in by_confidence]
    assert mean(correct_flags) > 0.88
    assert mean(correct_flags[:50]) < mean(correct_flags[50:])

    relabeled_dir = copy_with_replaced_columns(
        sample_dir,
        tmp_path,
        clientraw=f"if({TEST_SPLIT_FILTER}, 'Other', counterpart_coding) AS counterpart_coding",
    )
    assert to_multiset(learning.predict_coding(spark, relabeled_dir)) == to_multiset(
        predictions
    )


def test_bank_name_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = dict(learning.predict_bank_names(spark, sample_dir).collect())
    labels = read_column_by_id(sample_dir, "clientraw", "talos_name")
    confirmed_matches = [
        row
        for row in read_table_rows(sample_dir, "match_reviews")
        if row["is_match"] and row["bank_id"] in predictions
    ]
    name_pairs = [
        (predictions[row["bank_id"]], labels[row["client_id"]])
        for row in confirmed_matches
    ]
    assert (
        mean(
            prediction == label
            for prediction, label in name_pairs
            if label not in MISSING_TEXT_VALUES
        )
        > 0.75
    )

    relabeled_dir = copy_with_replaced_columns(
        sample_dir,
        tmp_path,
        clientraw=f"if({TEST_SPLIT_FILTER}, 'Other', talos_name) AS talos_name",
        match_reviews=f"is_match != (bank_id IN (SELECT id FROM bankraw WHERE {TEST_SPLIT_FILTER})) AS is_match",
    )
    assert (
        dict(learning.predict_bank_names(spark, relabeled_dir).collect()) == predictions
    )


def test_match_scores_have_high_auc_without_label_leakage(spark, sample_dir, tmp_path):
    scores = {
        row.review_id: row.score
        for row in learning.learned_match_score(spark, sample_dir).collect()
    }
    labels = read_column_by_id(sample_dir, "match_reviews", "is_match")
    pos_scores, neg_scores = (
        [score for id_, score in scores.items() if labels[id_] is label]
        for label in (True, False)
    )
    assert (
        mean((pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores)
        > 0.96
    )

    flip_labels_expr = f"is_match != (bank_id IN (SELECT id FROM bankraw WHERE {TEST_SPLIT_FILTER})) AS is_match"
    rescored_df = learning.learned_match_score(
        spark,
        copy_with_replaced_columns(
            sample_dir, tmp_path, match_reviews=flip_labels_expr
        ),
    )
    assert dict(rescored_df.select("review_id", "score").collect()) == scores


def test_column_role_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = {
        row[:2]: row.role
        for row in learning.infer_client_columns(spark, sample_dir).collect()
    }
    headers = to_multiset(run_sql(sample_dir, cleaning_sql.HEADER_NAMES))
    labels = {
        (sheet_id, col_pos): name if is_selected and name in ROLES else OTHER
        for sheet_id, col_pos, _, name, is_selected in headers
    }
    assert (
        mean(role == labels[column_key] for column_key, role in predictions.items())
        > 0.93
    )

    test_header_filter = "row_pos = 0 AND sheet_id IN (SELECT sheet_id FROM sheet_loads WHERE received_at >= '2024-11-01')"
    reverse_headers_expr = (
        f"if({test_header_filter}, list_reverse(cells), cells) AS cells"
    )
    relabeled_dir = copy_with_replaced_columns(
        sample_dir, tmp_path, client_sheet_rows=reverse_headers_expr
    )
    assert {
        row[:2]: row.role
        for row in learning.infer_client_columns(spark, relabeled_dir).collect()
    } == predictions


def test_models_recover_synthetic_ground_truth_on_held_out_rows(spark, tmp_path):
    data_dir = planted_ledger.write_synthetic_ledger(tmp_path)
    codings_df = learning.predict_coding(spark, data_dir)
    names_df = learning.predict_bank_names(spark, data_dir)
    assert (
        mean(
            row.coding == planted_ledger.get_coding(row.id)
            for row in codings_df.collect()
        )
        > 0.97
    )
    assert (
        mean(
            row.name == planted_ledger.get_counterparty(row.id)
            for row in names_df.collect()
        )
        > 0.97
    )
    scores = learning.learned_match_score(spark, data_dir).collect()
    assert (
        mean((row.score > 0.5) == (row.bank_id == row.client_id) for row in scores)
        > 0.97
    )
    column_roles = (
        learning.infer_client_columns(spark, data_dir)
        .replace(OTHER, "approved")
        .collect()
    )
    assert (
        mean(
            row.role == planted_ledger.get_sheet_headers(row.sheet_id)[row.col_pos]
            for row in column_roles
        )
        > 0.97
    )


def test_predicts_known_label_for_every_edge_case_line(strained_spark, awkward_dir):
    codings_df = learning.predict_coding(strained_spark, awkward_dir)
    test_ids_sql = f"SELECT id FROM {select_latest_rows('clientraw', nulls_equal=True)} WHERE {TEST_SPLIT_FILTER}"
    assert to_multiset(codings_df.select("id")) == to_multiset(
        run_sql(awkward_dir, test_ids_sql)
    )
    assert all(
        row.coding in ("4000 Sales", "6400 Office") and 0 <= row.confidence <= 1
        for row in codings_df.collect()
    )

    name_rows = learning.predict_bank_names(strained_spark, awkward_dir).collect()
    assert to_multiset(row[:1] for row in name_rows) == to_multiset(
        run_sql(awkward_dir, f"SELECT id FROM bankraw WHERE {TEST_SPLIT_FILTER}")
    )
    assert {row.name for row in name_rows} <= set(
        read_column_by_id(awkward_dir, "clientraw", "talos_name").values()
    ) - {"", "nan"}


def test_match_scores_and_column_roles_are_valid_for_edge_cases(
    strained_spark, awkward_dir
):
    scores = [
        row.score
        for row in learning.learned_match_score(strained_spark, awkward_dir).collect()
    ]
    assert scores and all(0 <= score <= 1 for score in scores)
    column_roles = learning.infer_client_columns(strained_spark, awkward_dir).collect()
    assert set(
        Counter(
            (row.sheet_id, row.role) for row in column_roles if row.role != OTHER
        ).values()
    ) == {1}


def test_models_fall_back_to_defaults_without_training_data(
    spark, awkward_dir, tmp_path
):
    line = (1, "2024-08-01", "WIRE ACME", 10.0)
    data_dir = write_tables(
        tmp_path, bankraw=[line], clientraw=[line], match_reviews=[(1, 1, 1, True)]
    )
    assert learning.predict_coding(spark, data_dir).collect() == [(1, None, 0.0)]
    assert learning.predict_bank_names(spark, data_dir).collect() == [(1, None)]
    assert 0.5 < learning.learned_match_score(spark, data_dir).first().score <= 1
    assert (
        learning.learned_match_score(spark, data_dir, cutoff=date(2030, 1, 1)).collect()
        == []
    )
    untrained_roles_df = learning.infer_client_columns(
        spark, awkward_dir, cutoff=datetime(2000, 1, 1)
    )
    assert {row.role for row in untrained_roles_df.collect()} == {OTHER}


@pytest.mark.parametrize(
    "description, name",
    [("CARD *12 STRASSE BAU G T9", "Straße Bau GmbH"), ("CARD NEWCO", None)],
)
def test_matches_truncated_name_and_returns_null_for_unknown_name(
    spark, tmp_path, description, name
):
    known_names = ["Straße Bau GmbH", "Acme Bau", "Globex Bau"] * 3
    client_rows = [
        (id_, "2024-01-05", f"Card {name}", 1.0, None, name)
        for id_, name in enumerate(known_names)
    ]
    data_dir = write_tables(
        tmp_path, clientraw=client_rows, bankraw=[(1, "2024-08-01", description, 1.0)]
    )
    assert learning.predict_bank_names(spark, data_dir).collect() == [(1, name)]

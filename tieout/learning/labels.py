"""Predict the ledger coding of client lines and the counterparty of bank lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, expr, lit, transform

from tieout.functions.text import has_text, wording, split_on_spaces
from tieout.learning.reviews import join_reviewed_pairs
from tieout.learning.votes import apply_rules, learn_rules, unigrams_and_bigrams
from tieout.operators.dedupe import keep_latest

# Only rules with at least this precision can predict a name, so unseen counterparties get no prediction.
MIN_NAME_PRECISION = 0.4


def _select_coding_inputs(lines_df: DataFrame, passthrough_col: str) -> DataFrame:
    return lines_df.select(
        passthrough_col,
        wording(col("description")).alias("text"),
        wording(col("talos_name")).alias("name"),
        expr(
            "CASE WHEN amount < 0 THEN '-' WHEN amount > 0 THEN '+' ELSE '?' END AS direction"
        ),
    )


def _with_coding_features(evidence: DataFrame) -> DataFrame:
    """Add features: text and name n-grams, each token prefixed with the amount's sign, and a constant bias feature."""
    bias_feature = array(lit(""))
    signed_tokens = transform(
        concat("text", "name", bias_feature), lambda token: concat("direction", token)
    )
    tokenized_df = evidence.withColumns(
        {"text": split_on_spaces("text"), "name": split_on_spaces("name")}
    )
    return tokenized_df.withColumn(
        "clues",
        concat(
            unigrams_and_bigrams("text"),
            unigrams_and_bigrams("name"),
            signed_tokens,
            bias_feature,
        ),
    )


def _with_name_features(evidence: DataFrame) -> DataFrame:
    return evidence.withColumn("text", split_on_spaces("text")).withColumn(
        "clues", unigrams_and_bigrams("text")
    )


def predict_coding(client_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on coded lines dated before the cutoff, and predict a ``coding`` for lines dated on or after it."""
    is_before_cutoff = col("date") < cutoff.isoformat()
    history_df, inference_df = (
        keep_latest(client_df.filter(condition), nulls_equal=True)
        for condition in (is_before_cutoff, ~is_before_cutoff)
    )
    train_df = history_df.withColumnRenamed("counterpart_coding", "label").filter(
        has_text(col("label"))
    )
    rules_df = learn_rules(
        _select_coding_inputs(train_df, "label"), _with_coding_features
    )
    return apply_rules(
        _select_coding_inputs(inference_df, "id"), _with_coding_features, rules_df
    ).withColumnRenamed("label", "coding")


def predict_bank_names(
    bank_df: DataFrame, client_df: DataFrame, reviews_df: DataFrame, cutoff: date
) -> DataFrame:
    """Predict a counterparty ``name``, or null, for each bank row dated on or after the cutoff.

    Candidate names come from client lines before the cutoff. The training text for each is the name itself, its
    client descriptions, and the bank descriptions of matches confirmed by review.
    """
    is_before_cutoff = col("date") < cutoff.isoformat()
    labeled_df = client_df.filter(is_before_cutoff & has_text(col("talos_name")))
    client_text_df = labeled_df.selectExpr(
        "talos_name AS label", "explode(array(talos_name, description)) AS text"
    )
    confirmed_df = join_reviewed_pairs(
        reviews_df.filter("is_match"), bank_df.filter(is_before_cutoff), labeled_df
    )
    train_df = client_text_df.unionByName(
        confirmed_df.selectExpr(
            "client.talos_name AS label", "bank.description AS text"
        )
    )
    rules_df = learn_rules(
        train_df.withColumn("text", wording(col("text"))), _with_name_features
    )
    inference_df = bank_df.filter(~is_before_cutoff).select(
        "id", wording(col("description")).alias("text")
    )
    reliable_rules_df = rules_df.filter(col("precision") >= MIN_NAME_PRECISION)
    return apply_rules(inference_df, _with_name_features, reliable_rules_df).selectExpr(
        "id", "label AS name"
    )

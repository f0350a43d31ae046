"""Train on reviewed pairs to estimate the probability that a bank row and a client row record the same payment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, datediff

from tieout.functions.amounts import cents
from tieout.functions.dates import calendar_day
from tieout.functions.text import extract_valid_invoices, wording, split_on_spaces
from tieout.learning.logistic import fit_logistic
from tieout.learning.reviews import join_reviewed_pairs
from tieout.storage.scratch import materialize

# Pairwise similarity features, each ranging from 0 to 1. A feature that evaluates to null is set to 0.
MATCH_FEATURES = {
    "same_amount": "bank_cents = client_cents",
    "same_size": "abs(bank_cents) = abs(client_cents)",
    "same_direction": "sign(bank_cents) = sign(client_cents)",
    "mistyped_amount": "levenshtein(string(bank_cents), string(client_cents)) <= 2",
    "amount_fits_in": "try_divide(client_cents, bank_cents) BETWEEN 0 AND 1",
    "no_other_amount": "coalesce(bank_cents = client_cents, true)",
    "same_day": "days_apart = 0",
    "same_week": "days_apart <= 7",
    "closeness": "exp(-days_apart / 14)",
    "same_invoice": "arrays_overlap(bank_invoices, client_invoices)",
    "no_other_invoice": "size(bank_invoices) = 0 OR size(array_except(client_invoices, bank_invoices)) = 0",
    "same_words": "size(bank_words) > 0 AND bank_words = client_words",
    "shared_words": "try_divide(size(array_intersect(bank_words, client_words)), size(bank_words))",
    "name_mentioned": "array_contains(bank_words, get(name_words, 0))",
    "name_covered": "try_divide(size(array_intersect(name_words, bank_words)), size(name_words))",
}


def _comparison_columns(side: str) -> list[Column]:
    description = col(f"{side}.description")
    return [
        cents(col(f"{side}.amount")).alias(f"{side}_cents"),
        extract_valid_invoices(description).alias(f"{side}_invoices"),
        array_distinct(split_on_spaces(wording(description))).alias(f"{side}_words"),
    ]


def with_match_features(pairs: DataFrame) -> DataFrame:
    """Replace the ``bank`` and ``client`` structs with the `MATCH_FEATURES` columns."""
    passthrough_cols = pairs.drop("bank", "client").columns
    comparison_df = pairs.select(
        *passthrough_cols,
        *_comparison_columns("bank"),
        *_comparison_columns("client"),
        array_distinct(split_on_spaces(wording(col("client.talos_name")))).alias(
            "name_words"
        ),
        F.abs(datediff(calendar_day("bank.date"), calendar_day("client.date"))).alias(
            "days_apart"
        ),
    )
    return comparison_df.selectExpr(
        *passthrough_cols,
        *(
            f"coalesce(double({expr}), 0) AS {name}"
            for name, expr in MATCH_FEATURES.items()
        ),
    )


def score_reviewed_pairs(
    reviews: DataFrame, bank: DataFrame, client: DataFrame, cutoff: date
) -> DataFrame:
    """Train on reviews of bank rows dated before ``cutoff``, and return a ``score`` for the pairs from that date on.

    Falls back to the mean of the match features unless the training set has both matches and non-matches.
    """
    pairs = join_reviewed_pairs(reviews, bank, client).withColumn(
        "is_old", col("bank.date") < cutoff.isoformat()
    )
    features_df = materialize(with_match_features(pairs))
    model = fit_logistic(features_df.filter("is_old"), list(MATCH_FEATURES), "is_match")
    score = (
        model.probability(True)
        if model
        else F.expr(f"({' + '.join(MATCH_FEATURES)}) / {len(MATCH_FEATURES)}")
    )
    return features_df.filter("NOT is_old").select(
        "review_id", "bank_id", "client_id", score.alias("score")
    )

"""A text classifier for vocabularies and label sets that grow with the data.

The model is a decision list (Yarowsky, ACL 1994) with weighted voting. Each rule maps a feature (``clue``), such as
a unigram or bigram, to its most frequent label. Rules are stored in a DataFrame, trained with an aggregation and
applied with a join, so neither the features nor the labels have to fit on a single machine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    concat,
    explode,
    expr,
    lit,
    size,
    struct,
    xxhash64,
    zip_with,
)

from tieout.operators.skew import salted_join, repartition_across_tasks
from tieout.storage.scratch import materialize

# Votes are scaled to integers so that their sum does not depend on task completion order.
_VOTE_SCALE = 1000

# Adds the ``clues`` feature array to the input rows. Rows are deduplicated first, so each is processed only once.
FeatureExtractor = Callable[[DataFrame], DataFrame]


def unigrams_and_bigrams(words: str) -> Column:
    """Return the unigrams and bigrams of an array column of words."""
    next_words = F.slice(words, 2, size(words))
    return concat(
        words,
        array_compact(zip_with(words, next_words, lambda a, b: concat(a, lit(" "), b))),
    )


def learn_rules(train_df: DataFrame, extract_features: FeatureExtractor) -> DataFrame:
    """Learn one rule per feature (``clue``) from labelled rows: its most frequent ``label`` and its ``precision``.

    Precision is smoothed by adding one to the denominator, which avoids overconfidence in rare features.
    """
    features_df = extract_features(train_df.groupBy(*train_df.columns).count())
    occurrences = features_df.select(
        explode(array_distinct("clues")).alias("clue"), "label", "count"
    )
    counts = occurrences.groupBy("clue", "label").agg(F.sum("count").alias("hits"))
    stats = counts.groupBy("clue").agg(
        F.max(struct("hits", "label")).alias("best"), F.sum("hits").alias("seen")
    )
    return stats.selectExpr("clue", "best.label", "best.hits / (seen + 1) AS precision")


def _select_top_labels(matches: DataFrame) -> DataFrame:
    vote = expr(f"ceil({_VOTE_SCALE} * precision * -ln(1 - precision))")
    scores = matches.groupBy("kind", "label").agg(
        F.sum(vote).alias("votes"), F.max("precision").alias("precision")
    )
    top_labels = scores.groupBy("kind").agg(
        F.max(struct("votes", "precision", "label")).alias("winner"),
        F.sum("votes").alias("votes"),
    )
    return top_labels.selectExpr(
        "kind", "winner.label", "winner.precision * winner.votes / votes AS confidence"
    )


def apply_rules(
    df: DataFrame, extract_features: FeatureExtractor, rules: DataFrame
) -> DataFrame:
    """Predict the ``label`` with the most votes for each ``id``, or null if no rule matches.

    A rule's vote weight increases with its precision. ``confidence`` is the precision of the predicted label's best
    matching rule, multiplied by that label's share of the votes.
    """
    df = materialize(df.withColumn("kind", xxhash64(*df.drop("id").columns)))
    features_df = extract_features(
        repartition_across_tasks(df.drop("id").distinct(), "kind")
    )
    occurrences = materialize(
        features_df.select("kind", explode(array_distinct("clues")).alias("clue"))
    )
    top_labels = _select_top_labels(salted_join(occurrences, rules, ["clue"]))
    predictions = salted_join(df.select("id", "kind"), top_labels, ["kind"], "left")
    return predictions.selectExpr(
        "id", "label", "coalesce(confidence, 0) AS confidence"
    )

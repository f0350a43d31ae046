"""Logistic regression on a few numeric columns, trained with MLlib and scored with native column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    lit,
    sort_array,
    struct,
)

from tieout.storage.scratch import materialize

_PENALTY, _ITERATIONS = 0.003, 25
# Task completion order affects the low-order bits of the weights. Rounding makes runs reproducible.
_WEIGHT_DECIMALS = 4


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. For each label, ``weights`` holds the intercept followed by one weight per feature."""

    features: tuple[str, ...]
    labels: tuple
    weights: tuple[tuple[float, ...], ...]

    def _margin(self, label) -> str:
        intercept, *weights = self.weights[self.labels.index(label)]
        return " + ".join(
            [
                f"{intercept}D",
                *(
                    f"{weight}D * {name}"
                    for weight, name in zip(weights, self.features)
                ),
            ]
        )

    def probability(self, label) -> Column:
        """Return the predicted probability of ``label``, computed from the feature columns."""
        odds_against = (
            f"exp({self._margin(other)} - ({self._margin(label)}))"
            for other in self.labels
        )
        return expr(f"1 / ({' + '.join(odds_against)})")

    def ranking(self) -> Column:
        """Return an array of (``margin``, ``label``) structs, most likely first. Margin differences are log-odds."""
        entries = (
            struct(expr(self._margin(label)).alias("margin"), lit(label).alias("label"))
            for label in self.labels
        )
        return sort_array(array(*entries), asc=False)


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LogisticModel | None:
    """Fit a model on finite features and a low-cardinality label. Return None if there are fewer than two classes."""
    train_df = materialize(
        train_df.select(
            label_col, array(*feature_cols).cast("array<double>").alias("values")
        )
    )
    labels = sorted(row[0] for row in train_df.select(label_col).distinct().collect())
    if len(labels) < 2:
        return None
    label_index = array_position(lit(labels), col(label_col)) - 1
    estimator = LogisticRegression(
        family="multinomial", regParam=_PENALTY, maxIter=_ITERATIONS
    )
    model = estimator.fit(
        train_df.select(
            label_index.alias("label"), array_to_vector("values").alias("features")
        )
    )
    rows = zip(
        model.interceptVector.toArray().tolist(),
        model.coefficientMatrix.toArray().tolist(),
    )
    weights = tuple(
        tuple(round(weight, _WEIGHT_DECIMALS) for weight in (intercept, *row))
        for intercept, row in rows
    )
    return LogisticModel(tuple(feature_cols), tuple(labels), weights)

"""An interpretable quality classifier: an additive model of lookup tables over text statistics.

The model is trained on a bounded sample of labelled documents. Scoring is a single scan with no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, crc32, lit, pmod, xxhash64

from tieout.llm.additive_model import AdditiveModel, fit_additive_model
from tieout.llm.batches import doc_id, map_texts, iter_text_chunks, text_or_empty
from tieout.llm.text_features import FEATURES, text_features
from tieout.operators.skew import BROADCAST_ROWS
from tieout.storage.scratch import materialize, scratch_scope

TRAINING_ROWS = 100_000
THRESHOLD = 0.5

_HASH_RANGE = 2**62


def is_held_out() -> Column:
    """Flag a deterministic third of the ids, whose labels are held out from training for evaluation."""
    return (crc32(doc_id().cast("string")) % 3).eqNullSafe(1)


def _sample_by_hash(labelled: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` rows with the smallest id hashes. An approximate prefilter keeps the exact sort small."""
    hashed = labelled.withColumn("lot", pmod(xxhash64("doc_id"), lit(_HASH_RANGE)))
    fraction = min(1.0, (2 * size + 100) / max(labelled.count(), 1))
    return (
        hashed.filter(col("lot") < fraction * _HASH_RANGE)
        .orderBy("lot", "doc_id", "label")
        .limit(size)
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training_rows: int = TRAINING_ROWS,
) -> AdditiveModel:
    """Train a model to predict ``label_col`` (0 or 1) of ``labels`` from document text, joining on ``doc_id``.

    Uses at most ``training_rows`` labelled documents, sampled by a hash of their ids; only their `FEATURES` are
    collected. Labels that are null, have any other value or match no document are ignored. Duplicate labels count
    once, and conflicting labels both count. With no labels, the model scores every text 0.5.
    """
    with scratch_scope(docs.sparkSession):
        valid_labels = labels.select(
            doc_id(), col(label_col).cast("double").alias("label")
        ).filter("label IN (0, 1)")
        labelled = materialize(
            valid_labels.distinct().join(docs.select(doc_id()).distinct(), "doc_id")
        )
        sampled = materialize(_sample_by_hash(labelled, training_rows))
        examples = docs.select(doc_id(), text_or_empty()).join(
            broadcast(sampled) if training_rows <= BROADCAST_ROWS else sampled, "doc_id"
        )
        schema = ", ".join(f"{name} double" for name in FEATURES)
        features = map_texts(examples, lambda texts: text_features(texts).T, schema)
        table = (
            features.orderBy("lot", "label", *FEATURES).limit(training_rows).toArrow()
        )
    return fit_additive_model(
        np.column_stack([table[name].to_numpy() for name in FEATURES]),
        table["label"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 given only the text.

    Null text is scored as empty text, and identical texts get the same score.
    """
    texts = docs.select(doc_id(), text_or_empty())
    return map_texts(
        texts, lambda chunk: [model.probability(text_features(chunk))], "score double"
    )


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose `score_quality` score is at least ``threshold``, preserving all columns."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            model.probability(text_features(chunk))
            for _, chunk in iter_text_chunks(texts)
        ]
        return pa.array(np.concatenate([[], *scores]))

    return docs.filter(score(text_or_empty()) >= threshold)

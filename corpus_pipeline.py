"""Convert raw documents into packed training sequences using five `tieout.llm` stages.

Each stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the data directory with
the labels and benchmark tables. Every stage except the last preserves its input columns. Null, empty and duplicate
rows and extra columns are handled as documented by the package and each operator.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, lit, octet_length, regexp_count

from tieout.llm.decontamination import drop_leaks
from tieout.llm.packing import sequence_pieces
from tieout.llm.quality import filter_by_quality, train_quality_model
from tieout.llm.queries import build_training_sequences
from tieout.llm.repeats import MIN_BYTES, remove_repeats
from tieout.llm.simhash import drop_near_duplicates
from tieout.llm.tables import read_corpus_table, training_labels
from tieout.storage.scratch import materialize_step

# Duplicate passages with more words than this are removed even if they are shorter than MIN_BYTES.
PASSAGE_WORD_THRESHOLD = 50
MIN_PASSAGE_BYTES = 200


def _is_long(passage: Column) -> Column:
    return (octet_length(passage) >= MIN_BYTES) | (
        regexp_count(passage, lit(r"\S+")) > PASSAGE_WORD_THRESHOLD
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop the documents it rejects. Keep all documents if there are no labels."""
    return filter_by_quality(
        docs, train_quality_model(docs, training_labels(spark, sf_dir))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate passages, drop documents left empty as a result, and recompute ``n_chars`` if present."""
    deduped_df = remove_repeats(docs, MIN_PASSAGE_BYTES, only_if=_is_long)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in deduped_df.columns
        else deduped_df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of a benchmark item."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each segment with its position and token ids."""
    return sequence_pieces(build_training_sequences(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""

    def run_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir, "documents")
        *filter_stages, (_, last_stage) = STAGES
        for _, stage in filter_stages:
            docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
        return last_stage(spark, docs, sf_dir)

    return materialize_step(spark, run_stages)

"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.llm.quality import is_held_out
from tieout.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``benchmark``, ``labels``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels, excluding the held-out third."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())

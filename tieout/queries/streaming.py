"""Queries that run a streaming job until it has processed all available input in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.queries.workspace import create_temp_store
from tieout.schemas import BANK
from tieout.sources.tables import read_table_stream
from tieout.streaming.arrival_counts import DAILY_ARRIVALS, count_arrivals
from tieout.streaming.bank_merge import MERGED, merge_bank_stream
from tieout.streaming.client_coding import CURRENT_CODING, follow_client_coding
from tieout.streaming.file_loads import read_live_lines, load_arriving_files
from tieout.streaming.matches import MATCHES, match_streams
from tieout.streaming.new_keys import NEW_KEYS, emit_new_keys


def _read_batch_streams(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table_stream(spark, data_dir, "bank_batches"), read_table_stream(
        spark, data_dir, "client_batches"
    )


def stream_workbook_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks as they arrive and return the bank and client lines with their source file and row."""
    job = load_arriving_files(
        create_temp_store(spark, data_dir),
        read_table_stream(spark, data_dir, "workbook_files"),
    )
    return read_live_lines(job.catch_up())


def stream_bank_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bank batch stream into the bank table with exactly-once semantics and return the result."""
    job = merge_bank_stream(
        create_temp_store(spark, data_dir, BANK),
        read_table_stream(spark, data_dir, "bank_batches"),
    )
    return job.catch_up().read(MERGED)


def stream_client_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest coding and name received for each client line, and whether it was ever recoded."""
    job = follow_client_coding(
        create_temp_store(spark, data_dir),
        read_table_stream(spark, data_dir, "client_batches"),
    )
    return job.catch_up().read(CURRENT_CODING).drop("received_at")


def stream_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated lines from the bank stream that are not already in the bank table."""
    job = emit_new_keys(
        create_temp_store(spark, data_dir, BANK),
        read_table_stream(spark, data_dir, "bank_batches"),
    )
    return job.catch_up().read(NEW_KEYS)


def stream_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, batches, invalid dates, null amounts and late-arriving lines per feed and arrival date."""
    job = count_arrivals(
        create_temp_store(spark, data_dir), *_read_batch_streams(spark, data_dir)
    )
    return job.catch_up().read(DAILY_ARRIVALS)


def stream_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two streams on description and amount, within the transaction and arrival date tolerances."""
    job = match_streams(
        create_temp_store(spark, data_dir), *_read_batch_streams(spark, data_dir)
    )
    return job.catch_up().read(MATCHES)

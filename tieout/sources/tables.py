"""Read the input tables in a data directory with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LINE_DDL = "date string, description string, amount double"
_LABELS_DDL = "counterpart_coding string, talos_name string"
_BATCH_ROW_DDL = "batch_id bigint, row_pos int, received_at timestamp_ntz"
_SHEET_ROW_DDL = "sheet_id bigint, row_pos int, cells array<string>"
_FILE_DDL = "file_id bigint, side string, path string"

INPUT_SCHEMAS = {
    "bankraw": f"id bigint, {_LINE_DDL}",
    "clientraw": f"id bigint, {_LINE_DDL}, {_LABELS_DDL}",
    "clientrawstg": f"id bigint, {_LINE_DDL}, {_LABELS_DDL}",
    "account_bank_lines": f"id bigint, account_id bigint, {_LINE_DDL}",
    "account_client_lines": f"id bigint, account_id bigint, {_LINE_DDL}, {_LABELS_DDL}",
    "bank_batches": f"{_BATCH_ROW_DDL}, {_LINE_DDL}",
    "client_batches": f"{_BATCH_ROW_DDL}, {_LINE_DDL}, {_LABELS_DDL}",
    "bank_sheet_rows": _SHEET_ROW_DDL,
    "client_sheet_rows": _SHEET_ROW_DDL,
    "sheet_loads": (
        "sheet_id bigint, side string, account string, path string, sheet_name string, cols array<string>, "
        "received_at timestamp_ntz"
    ),
    "workbook_files": f"{_FILE_DDL}, sheet_name string, received_at timestamp_ntz, content binary",
    "csv_files": f"{_FILE_DDL}, received_at timestamp_ntz, content binary",
    "match_reviews": "review_id bigint, bank_id bigint, client_id bigint, is_match boolean",
}

# Maximum input bytes per micro-batch for each core in the cluster.
STREAM_BYTES_PER_CORE = 256 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stored_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the bank table and the client table."""
    return read_table(spark, data_dir, "bankraw"), read_table(
        spark, data_dir, "clientraw"
    )


def get_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return file stream source options. By default, Spark would ignore files over a week older than the newest."""
    max_batch_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return {"maxBytesPerTrigger": str(max_batch_bytes), "maxFileAge": "36500d"}


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, ingesting each Parquet file as it arrives."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(
        **get_stream_options(spark)
    )
    # Using a glob lets the path refer to either a single file or a directory.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))

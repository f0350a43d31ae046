"""Queries for deduplication, batch merge strategies and table maintenance."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tieout.operators.batches import batch_intake, validate_batches
from tieout.operators.dedupe import keep_latest
from tieout.operators.sheets import clean_bank_sheets
from tieout.operators.sides import union_sides
from tieout.plans import backfill, loads, tables, upserts, withdrawals
from tieout.queries.workspace import create_temp_store
from tieout.schemas import BANK, CLIENT, CLIENT_STAGING, LINE_COLUMNS, PROCESSED
from tieout.sources.tables import read_table
from tieout.storage.scratch import scratch_scope


def _replace_id_with_position(table: DataFrame) -> DataFrame:
    """Replace a renumbered table's ids with 1-based positions, since the ids depend on the number of loads."""
    min_id = table.agg(F.min("id")).scalar()
    return table.select((col("id") - min_id + 1).alias("position"), *table.columns[1:])


def keep_latest_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bank lines, keeping the latest row per key and all rows with a null amount."""
    return keep_latest(read_table(spark, data_dir, "bankraw"))


def keep_latest_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate client lines, keeping the latest row per key with its coding and name."""
    return keep_latest(read_table(spark, data_dir, "clientraw"))


def keep_latest_nulls_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest bank row per key, treating null amounts as equal so that reloads never add rows."""
    return keep_latest(read_table(spark, data_dir, "bankraw"), nulls_equal=True)


def batch_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each bank and client batch against its target table's constraints."""
    bank_batches = read_table(spark, data_dir, "bank_batches")
    client_batches = read_table(spark, data_dir, "client_batches")
    return union_sides(
        validate_batches(bank_batches), validate_batches(client_batches)
    ).drop("batch_time", "first_pos", "last_pos")


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client batch rows added by an insert-only merge that keeps the first row per key."""
    intake = batch_intake(read_table(spark, data_dir, "client_batches"))
    return upserts.insert_if_absent(
        create_temp_store(spark, data_dir, CLIENT), CLIENT, intake
    ).new_rows.drop("id")


def client_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the client batches and return the change feed of inserted, updated and unchanged lines."""
    batches = read_table(spark, data_dir, "client_batches")
    return upserts.upsert_client_batches(
        create_temp_store(spark, data_dir, CLIENT), batches
    ).new_rows


def merge_touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bank table after a batch merge that rewrites only the affected month partitions."""
    intake = batch_intake(read_table(spark, data_dir, "bank_batches"))
    merged = upserts.merge_by_month(
        create_temp_store(spark, data_dir, BANK), BANK, intake
    )
    return upserts.flag_affected_months(merged.rows(), merged.new_rows, "rewritten")


def reload_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same load twice and return the bank table. Only lines with a null amount are duplicated."""
    store = create_temp_store(spark, data_dir, BANK)
    intake = batch_intake(read_table(spark, data_dir, "bank_batches"))
    loads.load(store, BANK, intake)
    return loads.load(store, BANK, intake).rows()


def concurrent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sheets and batches into the bank table concurrently and return the row count per key."""
    store = create_temp_store(spark, data_dir, BANK)
    with scratch_scope(spark):
        sheet_intake = clean_bank_sheets(
            read_table(spark, data_dir, "bank_sheet_rows")
        ).intake()
        loads.load_concurrently(
            store,
            BANK,
            [sheet_intake, batch_intake(read_table(spark, data_dir, "bank_batches"))],
        )
    return store.read(BANK).groupBy(*LINE_COLUMNS).agg(count("*").alias("copies"))


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a backfill twice, resume it and return the client table."""
    store = create_temp_store(spark, data_dir, CLIENT)
    batches = read_table(spark, data_dir, "client_batches")
    with scratch_scope(spark):
        # Interrupt the first run between write and commit, and the second immediately after its commit.
        next(backfill.pending_commits(store, CLIENT, batches, commits=3), None)
        if pending_commit := next(
            backfill.pending_commits(store, CLIENT, batches, commits=3), None
        ):
            pending_commit.commit()
    backfill.load_backlog(store, CLIENT, batches, commits=2)
    noop_result = backfill.load_backlog(store, CLIENT, batches)
    return _replace_id_with_position(noop_result.read(CLIENT))


def client_table_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 11, 15)
) -> DataFrame:
    """Load all client batches, then use time travel to read the client table as of ``moment``."""
    store = create_temp_store(spark, data_dir, CLIENT)
    as_of_result, _ = backfill.load_by_receipt(
        store, CLIENT, read_table(spark, data_dir, "client_batches"), [moment]
    )
    return _replace_id_with_position(
        store.read(CLIENT, version=as_of_result.snapshot.version)
    )


def withdraw_batches(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 10, 15),
    last_day: date = date(2024, 10, 31),
) -> DataFrame:
    """Load all client batches, roll back those received in the date range and return the table with restored rows."""
    store = create_temp_store(spark, data_dir, CLIENT)
    withdrawals.load_with_lineage(store, read_table(spark, data_dir, "client_batches"))
    return withdrawals.withdraw_batches(store, first_day, last_day).read(
        withdrawals.TRACED
    )


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run table creation twice and return the schemas and row counts of the six ledger tables."""
    store = create_temp_store(spark, data_dir, BANK, CLIENT, CLIENT_STAGING)
    tables.create_tables(store)
    tables.create_tables(store)
    return tables.describe_tables(store.snapshot())


def client_staging_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the client table to staging twice and return the staging table. The second copy is rejected."""
    store = create_temp_store(spark, data_dir, CLIENT, CLIENT_STAGING)
    tables.copy_table(store, CLIENT, CLIENT_STAGING)
    tables.copy_table(store, CLIENT, CLIENT_STAGING)
    return store.read(CLIENT_STAGING)


def compact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber the bank table with consecutive ids and return it with each row's previous id."""
    return tables.compact_ids(create_temp_store(spark, data_dir, BANK), BANK)


def build_client_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed client table from the latest lines, converting missing-text placeholders to null."""
    return tables.build_processed(create_temp_store(spark, data_dir, CLIENT)).read(
        PROCESSED
    )

"""Incremental loads that preserve existing row ids, avoiding a global sort or even a full table rewrite."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from tieout.functions.amounts import nan_to_null
from tieout.functions.dates import extract_year_month
from tieout.operators.batches import BATCH_ORDER, batch_intake
from tieout.operators.dedupe import (
    keep_first,
    keep_latest,
    lines_with_valid_key,
    align_latest_records,
    prefilter_by_keys,
)
from tieout.operators.intake import Intake
from tieout.operators.numbering import get_max_id, number_rows
from tieout.operators.skew import salted_join
from tieout.plans.load_log import LoadReport, register_intake
from tieout.plans.loads import LoadResult
from tieout.schemas import (
    BATCH_ORIGIN_FIELDS,
    CLIENT,
    LABEL_COLUMNS,
    LABEL_FIELDS,
    LINE_FIELDS,
    LINE_KEY,
    LONG,
    STRING,
    Table,
    optional,
    required,
)
from tieout.storage.scratch import materialize
from tieout.storage.store import (
    FALLBACK_MONTH_PARTITION,
    Snapshot,
    Store,
    Transaction,
    collect_month_partitions,
)

CLIENT_CHANGES = CLIENT.companion(
    "changes",
    *BATCH_ORIGIN_FIELDS,
    *LINE_FIELDS,
    *LABEL_FIELDS,
    required("change", STRING),
    optional("old_id", LONG),
    optional("old_coding", STRING),
    optional("old_name", STRING),
)


@dataclass(frozen=True)
class UpsertResult(LoadResult):
    """The result of a committed load, including the ``new_rows`` it wrote to the table."""

    new_rows: DataFrame


def insert_if_absent(store: Store, table: Table, intake: Intake) -> UpsertResult:
    """Insert the first occurrence of each line whose key is not in the table. Only new rows are written."""

    def insert(transaction: Transaction) -> tuple[LoadReport, DataFrame]:
        report, lines_df = register_intake(transaction, table, intake)
        incoming_df = materialize(keep_first(lines_df, intake.order))
        stored_keys_df = lines_with_valid_key(
            transaction.read(table, collect_month_partitions(incoming_df))
        ).select(*LINE_KEY)
        candidate_keys_df = prefilter_by_keys(
            stored_keys_df, lines_with_valid_key(incoming_df), LINE_KEY
        ).distinct()
        new_rows_df = incoming_df.join(candidate_keys_df, list(LINE_KEY), "left_anti")
        numbered_df = number_rows(
            new_rows_df, intake.order, start=get_max_id(transaction.read(table)) + 1
        )
        return report, transaction.append(
            table, numbered_df.select(*intake.order, *table.columns)
        )

    snapshot, result = store.transact(insert)
    return UpsertResult(table, snapshot, *result)


def _with_changes(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the latest record per client line, adding the change type and previous values to incoming ones."""
    old, new = col("left"), col("right")
    same_labels = struct(*(old[name] for name in LABEL_COLUMNS)) == struct(
        *(new[name] for name in LABEL_COLUMNS)
    )
    change_type = (
        when(old.isNull(), "insert").when(same_labels, "same").otherwise("update")
    )
    is_incoming = new.isNotNull()
    superseded = when(is_incoming, old)
    return align_latest_records(stored_df, incoming_df).select(
        "date",
        "description",
        *(
            when(is_incoming, new[name]).otherwise(old[name]).alias(name)
            for name in ("id", "amount", *LABEL_COLUMNS)
        ),
        *(new[name].alias(name) for name in BATCH_ORDER),
        when(is_incoming, change_type).alias("change"),
        superseded["id"].alias("old_id"),
        superseded["counterpart_coding"].alias("old_coding"),
        superseded["talos_name"].alias("old_name"),
    )


def upsert_client_batches(store: Store, batches_df: DataFrame) -> UpsertResult:
    """Upsert client batches and atomically commit a change feed marking each line as insert, update or same."""
    intake = batch_intake(batches_df)

    def upsert(transaction: Transaction) -> tuple[LoadReport, DataFrame]:
        report, lines_df = register_intake(transaction, CLIENT, intake)
        stored_df = transaction.read(CLIENT)
        latest_df = keep_latest(lines_df, intake.order)
        incoming_df = number_rows(
            latest_df, intake.order, start=get_max_id(stored_df) + 1
        )
        merged_df = transaction.replace(CLIENT, _with_changes(stored_df, incoming_df))
        changes_df = merged_df.filter("change IS NOT NULL").select(
            *CLIENT_CHANGES.columns
        )
        return report, transaction.append(CLIENT_CHANGES, changes_df)

    snapshot, result = store.transact(upsert)
    return UpsertResult(CLIENT, snapshot, *result)


def partition_by_month(store: Store, table: Table) -> Snapshot:
    """Partition a table by month, unless it is already partitioned."""

    def partition(transaction: Transaction) -> None:
        if not transaction.base.is_by_month(table):
            df = transaction.read(table).withColumn("amount", nan_to_null("amount"))
            transaction.replace(table, df, by_month=True)

    return store.transact(partition)[0]


def flag_affected_months(
    df: DataFrame, lines_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a ``month`` column and a flag indicating whether ``lines_df`` has any rows in that month."""
    months_df = lines_df.select(
        extract_year_month("date").alias("month"), lit(True).alias(flag_col)
    ).distinct()
    flagged_df = salted_join(
        df.withColumn("month", extract_year_month("date")),
        months_df,
        ["month"],
        "left",
        spread_by=["id"],
    )
    return flagged_df.select(*df.columns, "month", isnotnull(flag_col).alias(flag_col))


def merge_by_month(store: Store, table: Table, intake: Intake) -> UpsertResult:
    """Merge lines into their month partitions, leaving all other partitions untouched.

    The date is part of the key, so a line can only supersede rows in the same month.
    """

    def merge(transaction: Transaction) -> tuple[LoadReport, DataFrame]:
        report, lines_df = register_intake(transaction, table, intake)
        first_id = get_max_id(transaction.read(table)) + 1
        latest_df = keep_latest(lines_df, intake.order)
        incoming_df = number_rows(latest_df, intake.order, start=first_id).select(
            *table.columns
        )
        months = collect_month_partitions(incoming_df)
        stored_df = transaction.read(table, months)
        if FALLBACK_MONTH_PARTITION in months:
            # Malformed months share the fallback partition; unaffected ones must keep their duplicates.
            flagged_df = flag_affected_months(stored_df, incoming_df, "touched")
            merged_df = keep_latest(
                flagged_df.filter("touched")
                .select(*table.columns)
                .unionByName(incoming_df)
            )
            merged_df = merged_df.unionByName(
                flagged_df.filter("NOT touched").select(*table.columns)
            )
        else:
            merged_df = keep_latest(stored_df.unionByName(incoming_df))
        return report, transaction.replace_months(table, merged_df, months).filter(
            col("id") >= first_id
        )

    partition_by_month(store, table)
    snapshot, result = store.transact(merge)
    return UpsertResult(table, snapshot, *result)

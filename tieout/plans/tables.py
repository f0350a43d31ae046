"""Table maintenance: create, describe, copy, truncate, renumber and derive stored tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tieout.functions.dates import is_storable_date
from tieout.functions.text import text_or_null
from tieout.operators.dedupe import keep_latest
from tieout.operators.numbering import get_max_id, number_rows
from tieout.schemas import (
    CLIENT,
    ID_FIELD,
    LEDGER_TABLES,
    LONG,
    PROCESSED,
    Table,
    required,
)
from tieout.storage.store import Snapshot, Store, Transaction

log = logging.getLogger(__name__)


def register_external_tables(store: Store, locations: dict[Table, str]) -> Snapshot:
    """Register external Parquet data as tables. The source files are never copied or modified."""

    def register(transaction: Transaction) -> None:
        for table, location in locations.items():
            transaction.adopt(table, location)

    return store.transact(register)[0]


def create_tables(store: Store, tables: Sequence[Table] = LEDGER_TABLES) -> Snapshot:
    """Create any missing tables as empty tables in one transaction. Nothing is committed if all exist."""

    def create(transaction: Transaction) -> None:
        for table in tables:
            if table not in transaction.base:
                transaction.clear(table)

    return store.transact(create)[0]


def describe_tables(snapshot: Snapshot) -> DataFrame:
    """Return one row per column of every table in the snapshot, with the table's row count."""

    def describe(table: Table) -> DataFrame:
        column_structs = [
            struct(
                *map(
                    lit,
                    (
                        position,
                        field.name,
                        field.dataType.simpleString(),
                        not field.nullable,
                    ),
                )
            )
            for position, field in enumerate(table.fields, start=1)
        ]
        row_count_df = snapshot.read(table).agg(count("*").alias("row_count"))
        metadata = inline(array(*column_structs)).alias(
            "position", "column_name", "data_type", "required"
        )
        return row_count_df.select(
            lit(table.name).alias("table_name"), metadata, "row_count"
        )

    return reduce(
        DataFrame.unionByName,
        (describe(snapshot.table(name)) for name in snapshot.tables),
    )


def empty_table(store: Store, table: Table) -> Snapshot:
    """Truncate the table. Earlier versions remain readable."""
    return store.transact(lambda transaction: transaction.clear(table))[0]


def restore_version(store: Store, version: int) -> Snapshot:
    """Roll back bad loads by restoring every table and log to ``version``, committed as a new version."""
    target_snapshot = store.snapshot(version)

    def restore(transaction: Transaction) -> None:
        if transaction.base.progress != target_snapshot.progress:
            raise ValueError(
                f"A stream has advanced since version {version}, and would not deliver its rows again"
            )
        for name in transaction.base.tables:
            transaction.restore(transaction.base.table(name), target_snapshot)

    return store.transact(restore)[0]


def compact_files(store: Store, table: Table) -> Snapshot:
    """Compact the files left by repeated appends. If partitioned by month, rewrite only fragmented partitions."""

    def compact(transaction: Transaction) -> None:
        if transaction.base.is_by_month(table):
            if fragmented_months := transaction.base.scattered_months(table):
                transaction.replace_months(
                    table, transaction.read(table, fragmented_months), fragmented_months
                )
        elif len(transaction.base.parts(table)) > 1:
            transaction.replace(table, transaction.read(table).hint("rebalance"))

    return store.transact(compact)[0]


@dataclass(frozen=True)
class CopyResult:
    """The result of `copy_table`, with the target's column names."""

    colliding_ids: int
    columns: list[str]

    @property
    def refused(self) -> bool:
        return self.colliding_ids > 0


def copy_table(store: Store, source: Table, target: Table) -> CopyResult:
    """Append all rows of ``source`` to ``target``, preserving ids. Nothing is copied if any ids collide."""

    def copy(transaction: Transaction) -> CopyResult:
        source_df = transaction.read(source)
        target_df = transaction.read(target)
        result = CopyResult(
            source_df.join(target_df, "id", "left_semi").count(), target_df.columns
        )
        if result.refused:
            log.warning(
                "Not copying %s: %d of its ids are in %s",
                source.name,
                result.colliding_ids,
                target.name,
            )
        else:
            transaction.append(target, source_df)
            log.info(
                "Copying %s to %s (%s)",
                source.name,
                target.name,
                ", ".join(result.columns),
            )
        return result

    return store.transact(copy)[1]


def id_map_table(table: Table) -> Table:
    """Return the companion table that maps old ids to new ids for every `compact_ids` run."""
    return table.companion("id_map", required("old_id", LONG), ID_FIELD)


def compact_ids(store: Store, table: Table) -> DataFrame:
    """Assign consecutive ids above the current maximum and return the rows with both ``old_id`` and ``id``."""

    def renumber(transaction: Transaction) -> DataFrame:
        stored_df = transaction.read(table)
        numbered_df = number_rows(
            stored_df.withColumnRenamed("id", "old_id"),
            ["old_id"],
            start=get_max_id(stored_df) + 1,
        )
        written_df = transaction.replace(
            table, numbered_df.select("old_id", *table.columns)
        )
        transaction.share(table, id_map_table(table))
        return written_df

    return store.transact(renumber)[1]


def processed_lines(client_df: DataFrame, entity: str | None = None) -> DataFrame:
    """Return the latest client lines, numbered from 1, with missing text normalized to null."""
    if entity is not None and len(entity) > 5:
        raise ValueError("An entity code has five characters at most")
    return number_rows(
        keep_latest(client_df.filter(is_storable_date("date"))), ["id"]
    ).select(
        "id",
        "date",
        text_or_null(col("description")).alias("description"),
        "amount",
        text_or_null(col("counterpart_coding")).alias("coding"),
        lit(entity).cast("string").alias("entity"),
        text_or_null(col("talos_name")).alias("name"),
    )


def build_processed(store: Store, entity: str | None = None) -> Snapshot:
    """Overwrite the processed client table with `processed_lines`, tagged with the accounting entity code."""

    def build(transaction: Transaction) -> None:
        transaction.replace(
            PROCESSED, processed_lines(transaction.read(CLIENT), entity)
        )

    return store.transact(build)[0]

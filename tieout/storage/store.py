"""Versioned Parquet tables with atomic commits.

Jobs write to new directories and never modify existing ones. A small, versioned manifest lists the directories in
each table, and a commit creates the next manifest. As a result, readers only see complete versions, uncommitted
output is ignored, and earlier versions remain readable.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_set,
    lit,
    regexp_substr,
    when,
)
from pyspark.sql.types import StructType

from tieout.functions.dates import extract_year_month
from tieout.schemas import Table
from tieout.storage.folders import Folder
from tieout.storage.scratch import scratch_scope

log = logging.getLogger(__name__)
T = TypeVar("T")

MAX_COMMIT_ATTEMPTS = 10
FALLBACK_MONTH_PARTITION = "other"
_MONTH_COLUMN = "stored_month"
_TABLE_COLUMN = "stored_table"


class ConflictError(RuntimeError):
    """A concurrent commit changed a table that this transaction read or wrote."""


class UnsafeFileSystem(RuntimeError):
    """The file system lacks atomic file creation, so concurrent writers could commit the same version."""


class TableSize(NamedTuple):
    rows: int
    last_id: int


def to_month_partition(date: Column | str = "date") -> Column:
    """Return the month partition for a date. Malformed dates share a fallback to bound the partition count."""
    month = regexp_substr(extract_year_month(date), lit("[0-9]{4}-(?:0[1-9]|1[0-2])"))
    return coalesce(month, lit(FALLBACK_MONTH_PARTITION))


def collect_month_partitions(rows: DataFrame, date: Column | str = "date") -> list[str]:
    """Collect the distinct month partitions of ``rows`` into a sorted list."""
    return sorted(
        row[0] for row in rows.select(to_month_partition(date)).distinct().collect()
    )


def _read_parquet(
    spark: SparkSession, schema: StructType, paths: list[str]
) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths)


def _write_by_month(rows: DataFrame, date_col: str, path: str) -> list[dict]:
    observation = Observation()
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    rebalanced = rows.withColumn(_MONTH_COLUMN, to_month_partition(date_col)).hint(
        "rebalance", _MONTH_COLUMN
    )
    observed = rebalanced.observe(
        observation, array_join(collect_set(_MONTH_COLUMN), " ").alias("months")
    )
    observed.write.partitionBy(_MONTH_COLUMN).parquet(path)
    return [
        {"path": f"{path}/{_MONTH_COLUMN}={month}", "month": month}
        for month in sorted(observation.get["months"].split())
    ]


@dataclass(frozen=True)
class Snapshot:
    """A read-only view of the store at a specific version.

    ``tables`` maps each table name to its definition and ``parts``. Each part has a ``path`` and, if it is a month
    partition, a ``month``. ``progress`` records the last committed position of each stream.
    """

    spark: SparkSession
    version: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    def __contains__(self, table: Table) -> bool:
        return table.name in self.tables

    def table(self, name: str) -> Table:
        """Return the table definition recorded in the manifest."""
        if name not in self.tables:
            raise LookupError(
                f"Version {self.version} has no table {name}, only: {', '.join(self.tables)}"
            )
        entry = self.tables[name]
        return Table(
            name, tuple(StructType.fromJson(entry["schema"])), entry["dated_by"]
        )

    def parts(self, table: Table) -> list[dict]:
        return self.tables[table.name]["parts"] if table in self else []

    def content_id(self, table: Table) -> str:
        """Return a hash of the table's part list, which changes whenever its data does."""
        return hashlib.sha256(json.dumps(self.parts(table)).encode()).hexdigest()

    def is_settled(self, table: Table) -> bool:
        """Return whether the last writer marked the table as having unique keys and consecutive ids."""
        return self.settled_size(table) is not None

    def settled_size(self, table: Table) -> TableSize | None:
        size = self.tables.get(table.name, {}).get("settled_size")
        return TableSize(*size) if size else None

    def is_by_month(self, table: Table) -> bool:
        return all(part["month"] for part in self.parts(table))

    def scattered_months(self, table: Table) -> set[str]:
        """Return the month partitions that are fragmented across multiple parts."""
        return {
            month
            for month, count in Counter(
                part["month"] for part in self.parts(table)
            ).items()
            if count > 1
        }

    def read(self, table: Table, months: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given months. A table that does not exist yet reads as empty."""
        parts = [
            part
            for part in self.parts(table)
            if months is None or not part["month"] or part["month"] in months
        ]
        months_to_merge = self.scattered_months(table) if table.fold else ()
        rows = _read_parquet(
            self.spark,
            table.schema,
            [part["path"] for part in parts if part["month"] not in months_to_merge],
        )
        if paths_to_merge := [
            part["path"] for part in parts if part["month"] in months_to_merge
        ]:
            rows = rows.unionByName(
                table.fold(_read_parquet(self.spark, table.schema, paths_to_merge))
            )
        if months is None or self.is_by_month(table):
            return rows
        return rows.filter(to_month_partition(table.dated_by).isin(*months))


class Store:
    """A directory of versioned tables.

    Writes require a file system with atomic create-if-absent. On any other, such as an object store, the caller
    must set ``single_writer`` to confirm that there are no concurrent writers.
    """

    def __init__(self, spark: SparkSession, location: str, single_writer: bool = False):
        self.spark = spark
        self._single_writer = single_writer
        self.folder = Folder(spark, location)
        self._versions = Folder(spark, f"{self.folder.uri}/_versions")

    @staticmethod
    def _manifest(version: int) -> str:
        return f"{version:012d}.json"

    def latest_version(self) -> int:
        """Return the latest version. Versions are consecutive, so an exponential search avoids listing them all."""
        version, step = 0, 1
        while step:
            if self._versions.holds(self._manifest(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        version = self.latest_version() if version is None else version
        manifest = (
            json.loads(self._versions.read_text(self._manifest(version)))
            if version
            else {}
        )
        return Snapshot(self.spark, version, **manifest)

    def read(self, table: Table, version: int | None = None) -> DataFrame:
        return self.snapshot(version).read(table)

    def begin(self, base: Snapshot | None = None) -> Transaction:
        if not (self._single_writer or self.folder.creates_atomically):
            raise UnsafeFileSystem(
                f"{self.folder.uri} can be written only as a store with a single writer"
            )
        return Transaction(self, base or self.snapshot())

    def transact(
        self, operation: Callable[[Transaction], T], base: Snapshot | None = None
    ) -> tuple[Snapshot, T]:
        """Run ``operation`` in a transaction and commit it, retrying against the latest version on conflict."""
        attempts_left = MAX_COMMIT_ATTEMPTS
        while True:
            transaction = self.begin(base)
            with scratch_scope(self.spark):
                result = operation(transaction)
            try:
                return transaction.commit(), result
            except ConflictError as conflict:
                attempts_left, base = attempts_left - 1, None
                if not attempts_left:
                    raise
                log.info("Starting over. %s", conflict)

    def try_publish(self, snapshot: Snapshot) -> bool:
        """Write the snapshot's manifest. Return False if another job has already committed that version."""
        manifest_json = json.dumps(
            {"tables": snapshot.tables, "progress": snapshot.progress}
        )
        return self._versions.create_once(
            self._manifest(snapshot.version), manifest_json
        )


class Transaction:
    """Changes to multiple tables that become visible atomically on `commit`.

    Write methods return the written rows, read back from the new files. Columns outside a table's schema are
    also written, so that a second table can reuse the same files through `share`.
    """

    def __init__(self, store: Store, base: Snapshot):
        self.spark = store.spark
        self.base = base
        self._store = store
        self._tables: dict[str, dict] = {}
        self._progress: dict[str, int] = {}
        self._read: set[str] = set()

    def _applied_to(self, snapshot: Snapshot) -> Snapshot:
        tables = snapshot.tables | self._tables
        progress = snapshot.progress | self._progress
        return Snapshot(self.spark, snapshot.version + 1, tables, progress)

    @property
    def current(self) -> Snapshot:
        """The base snapshot with this transaction's uncommitted changes applied."""
        return self._applied_to(self.base)

    def _set(self, table: Table, parts: list[dict]) -> None:
        self._tables[table.name] = {
            "schema": table.schema.jsonValue(),
            "dated_by": table.dated_by,
            "parts": parts,
        }

    def _write(
        self, table: Table, rows: DataFrame, retained_parts: list[dict], by_month: bool
    ) -> DataFrame:
        rows = table.conform(rows)
        path = self._store.folder.unused_path(f"{table.name}/data")
        if by_month:
            new_parts = _write_by_month(rows, table.dated_by, path)
        else:
            rows.write.parquet(path)
            new_parts = [{"path": path, "month": None}]
        self._set(table, retained_parts + new_parts)
        return _read_parquet(
            self.spark, rows.schema, [part["path"] for part in new_parts]
        )

    def read(self, table: Table, months: Collection[str] | None = None) -> DataFrame:
        """Read a table, including this transaction's uncommitted changes."""
        self._read.add(table.name)
        return self.current.read(table, months)

    def replace(
        self, table: Table, rows: DataFrame, by_month: bool = False
    ) -> DataFrame:
        return self._write(table, rows, [], by_month)

    def append(
        self, table: Table, rows: DataFrame, by_month: bool = False
    ) -> DataFrame:
        return self._write(table, rows, self.current.parts(table), by_month)

    def append_either(
        self, rows: DataFrame, condition: Column, table: Table, otherwise: Table
    ) -> None:
        """Append matching rows to ``table`` and the rest to ``otherwise`` in one write. Both need the same columns."""
        rows = otherwise.conform(table.conform(rows))
        folder = Folder(
            self.spark, self._store.folder.unused_path(f"{table.name}/data")
        )
        routed_rows = rows.withColumn(_TABLE_COLUMN, when(condition, 0).otherwise(1))
        routed_rows.write.partitionBy(_TABLE_COLUMN).parquet(folder.uri)
        for index, target in enumerate((table, otherwise)):
            partition = f"{_TABLE_COLUMN}={index}"
            new_parts = (
                [{"path": f"{folder.uri}/{partition}", "month": None}]
                if folder.holds(partition)
                else []
            )
            self._set(target, self.current.parts(target) + new_parts)

    def replace_months(
        self, table: Table, rows: DataFrame, months: Collection[str]
    ) -> DataFrame:
        """Overwrite the given partitions of a month-partitioned table, leaving the files of other months unchanged."""
        parts = self.current.parts(table)
        if not all(part["month"] for part in parts):
            raise ValueError(f"{table.name} is not stored by month")
        return self._write(
            table,
            rows,
            [part for part in parts if part["month"] not in months],
            by_month=True,
        )

    def clear(self, table: Table) -> None:
        """Truncate the table, keeping its schema."""
        self._set(table, [])

    def adopt(self, table: Table, location: str) -> None:
        """Register existing Parquet data as the table's contents. The files are never copied or modified."""
        self._set(table, [{"path": Folder(self.spark, location).uri, "month": None}])

    def share(self, source: Table, target: Table) -> None:
        """Append the files this transaction wrote for ``source`` to ``target``, without copying them."""
        committed_paths = {part["path"] for part in self.base.parts(source)}
        new_parts = [
            part
            for part in self.current.parts(source)
            if part["path"] not in committed_paths
        ]
        self._set(target, self.current.parts(target) + new_parts)

    def restore(self, table: Table, snapshot: Snapshot) -> None:
        """Restore a table to an earlier snapshot without copying data."""
        self._set(table, snapshot.parts(table))

    def mark_settled(self, table: Table, size: TableSize) -> None:
        """Mark the table just written as having unique keys and consecutive ids. Any later change clears the mark."""
        self._tables[table.name]["settled_size"] = list(size)

    def record_progress(self, stream: str, position: int) -> None:
        self._progress[stream] = position

    def commit(self) -> Snapshot:
        """Commit the changes. Raise `ConflictError` if a table that was read or written has changed concurrently."""
        if not self._tables and not self._progress:
            return self.base
        latest = self.base
        while not self._store.try_publish(new_snapshot := self._applied_to(latest)):
            attempted_version, latest = new_snapshot.version, self._store.snapshot()
            if latest.version < attempted_version:
                raise OSError(
                    f"Could not publish version {attempted_version} in {self._store.folder.uri}"
                )
            accessed = self._read | self._tables.keys()
            conflicts = sorted(
                name
                for name in accessed
                if latest.tables.get(name) != self.base.tables.get(name)
            )
            if conflicts:
                raise ConflictError(
                    f"Changed since version {self.base.version}: {', '.join(conflicts)}"
                )
        log.info(
            "Published version %d: %s", new_snapshot.version, ", ".join(self._tables)
        )
        return new_snapshot

"""The record that every load publishes together with its table: which sources went in, and why others did not."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    expr,
    isnotnull,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import TimestampType

from tieout.functions.dates import is_storable_date
from tieout.operators.intake import OK, Intake
from tieout.schemas import INT, LONG, STRING, Table, optional, required
from tieout.storage.store import Snapshot, Transaction

log = logging.getLogger(__name__)


def load_log_table(table: Table) -> Table:
    """One row per sheet, file or batch that was ever offered to ``table``. Only files have a ``path``."""
    return table.companion(
        "load_log",
        required("source_kind", STRING),
        required("source_id", LONG),
        optional("path", STRING),
        required("status", STRING),
        required("inserted", LONG),
        optional("first_bad_pos", INT),
        required("loaded_at", TimestampType()),
    )


def get_pending_batches(
    state: Snapshot | Transaction, table: Table, verdicts: DataFrame
) -> DataFrame:
    """The verdicts on the batches that the table's `load_log` does not name yet."""
    done = (
        state.read(load_log_table(table))
        .filter("source_kind = 'batch'")
        .selectExpr("source_id AS batch_id")
    )
    return verdicts.join(done, "batch_id", "left_anti")


class LoadBounds(NamedTuple):
    """Bounds on the source ids and row positions of a load's lines."""

    first_source: int
    last_source: int
    first_pos: int
    last_pos: int


@dataclass(frozen=True)
class LoadReport:
    """What one load was offered. ``inserted`` counts lines before deduplication, so it is not the net change."""

    sources: int
    rejected: int
    inserted: int
    verdicts: DataFrame
    extent: LoadBounds

    def rejections(self) -> DataFrame:
        return self.verdicts.filter(col("status") != OK)


def _record_validation_results(
    transaction: Transaction, table: Table, intake: Intake
) -> LoadReport:
    totals = Observation()
    bounds = ("min(source_id)", "max(source_id)", "min(first_pos)", "max(last_pos)")
    verdicts = intake.verdicts.withColumnRenamed(intake.source, "source_id").observe(
        totals,
        expr("count(*) AS sources"),
        expr(f"count(nullif(status, '{OK}')) AS rejected"),
        expr("coalesce(sum(inserted), 0) AS inserted"),
        *(
            expr(f"coalesce({bound}, 0) AS {name}")
            for name, bound in zip(LoadBounds._fields, bounds)
        ),
    )
    entries = verdicts.withColumns(
        {"source_kind": lit(intake.kind), "loaded_at": current_timestamp()}
    )
    logged = transaction.append(load_log_table(table), entries)
    found = dict(totals.get)
    extent = LoadBounds(*map(found.pop, LoadBounds._fields))
    report = LoadReport(verdicts=logged, extent=extent, **found)
    log.info(
        "%s: %d lines to insert; %d of %d sources rejected, see %s",
        *(
            table.name,
            report.inserted,
            report.rejected,
            report.sources,
            load_log_table(table).name,
        ),
    )
    return report


def register_intake(
    transaction: Transaction, table: Table, intake: Intake
) -> tuple[LoadReport, DataFrame]:
    """Add the intake's verdicts to the table's `load_log`, and return their totals with the accepted lines.

    Should an accepted line break the table's constraints after all, the job that reads it fails.
    """
    report = _record_validation_results(transaction, table, intake)
    logged = replace(
        intake, verdicts=report.verdicts.withColumnRenamed("source_id", intake.source)
    )
    lines = logged.accepted_lines(report.sources)
    holds = is_storable_date("date") & isnotnull("description")
    complaint = concat_ws(
        " ", lit(f"{table.name} needs a full date and a description, at"), *intake.order
    )
    return report, lines.withColumn(
        "date", when(holds, col("date")).otherwise(raise_error(complaint))
    )

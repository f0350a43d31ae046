"""Load client sheets, quarantining invalid rows instead of rejecting the whole sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from tieout.operators.intake import OK, Intake
from tieout.operators.numbering import get_max_id
from tieout.operators.rules import CURRENT, ParsingRules
from tieout.operators.sheets import SHEET_ORDER, CleanedSheets, clean_client_sheets
from tieout.operators.skew import extent
from tieout.plans.load_log import register_intake
from tieout.plans.loads import merge_and_renumber, replace_with_stats
from tieout.schemas import CLIENT, LONG, SHEET_ORIGIN_FIELDS, STRING, optional, required
from tieout.storage.store import Snapshot, Store, Transaction

QUARANTINE = CLIENT.companion(
    "quarantine",
    *SHEET_ORIGIN_FIELDS,
    required("cells", ArrayType(STRING)),
    required("reason", STRING),
)
ROW_OUTCOMES = CLIENT.companion(
    "row_outcomes",
    *SHEET_ORIGIN_FIELDS,
    required("outcome", STRING),
    optional("id", LONG),
)


def _row_level_intake(sheets: CleanedSheets) -> Intake:
    """Build an intake of all parseable lines. A whole sheet is rejected only if its layout is invalid."""
    is_data_row = expr("in_section AND fault IS NULL")
    validation_results = sheets.rows.groupBy(
        "sheet_id", coalesce("fault", lit(OK)).alias("status")
    ).agg(
        *extent(),
        count_if(is_data_row & isnotnull("date")).alias("inserted"),
        F.min(when(is_data_row & isnull("date"), col("row_pos"))).alias(
            "first_bad_pos"
        ),
    )
    return Intake(
        "sheet",
        "sheet_id",
        sheets.lines().filter("date IS NOT NULL"),
        validation_results,
    )


def load_with_quarantine(
    store: Store, rows: DataFrame, rules: ParsingRules = CURRENT
) -> Snapshot:
    """Atomically update the client table, `QUARANTINE`, and `ROW_OUTCOMES`, which records every row's outcome.

    Each row is ``stored`` with its new id, ``superseded`` by a later row, or quarantined with its raw cells.
    """

    def load_rows(transaction: Transaction) -> None:
        sheets = clean_client_sheets(rows, rules)
        intake = _row_level_intake(sheets)
        (report, lines), existing_df = register_intake(
            transaction, CLIENT, intake
        ), transaction.read(CLIENT)
        merged_df = merge_and_renumber(
            existing_df,
            intake,
            lines,
            report.extent,
            get_max_id(existing_df),
            origin=SHEET_ORDER,
        )
        replace_with_stats(transaction, CLIENT, merged_df)
        quarantined_df = transaction.append(QUARANTINE, sheets.bad_rows())

        loaded_df = intake.lines.join(
            merged_df.select(*SHEET_ORDER, "id"), list(SHEET_ORDER), "left"
        )
        load_outcomes = loaded_df.selectExpr(
            *SHEET_ORDER, "if(id IS NULL, 'superseded', 'stored') AS outcome", "id"
        )
        quarantine_outcomes = quarantined_df.selectExpr(
            *SHEET_ORDER, "reason AS outcome"
        )
        transaction.append(
            ROW_OUTCOMES,
            load_outcomes.unionByName(quarantine_outcomes, allowMissingColumns=True),
        )

    return store.transact(load_rows)[0]

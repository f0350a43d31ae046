"""Reconcile the bank and client tables and commit the matched pairs and open (unmatched) lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tieout.functions.dates import extract_year_month
from tieout.matching.accounts import match_accounts
from tieout.operators.pairing import is_pair, pair_in_order, get_unpaired_lines
from tieout.operators.sheets import clean_bank_sheets, clean_client_sheets
from tieout.operators.sides import (
    SIDES,
    union_sides,
    sum_cents_where,
    is_side,
    valid_lines,
)
from tieout.plans.loads import load_and_commit_in_order
from tieout.schemas import (
    BANK,
    CLIENT,
    ID_FIELD,
    LONG,
    STRING,
    Table,
    optional,
    required,
)
from tieout.storage.scratch import materialize
from tieout.storage.store import Snapshot, Store, Transaction

_MATCH_KEY_FIELDS = (required("date", STRING), required("cents", LONG))

PAIRS = Table(
    "reconciled_pairs",
    (required("bank_id", LONG), required("client_id", LONG), *_MATCH_KEY_FIELDS),
)
OPEN_LINES = Table(
    "open_lines", (required("side", STRING), ID_FIELD, *_MATCH_KEY_FIELDS)
)

_SIDE = required("side", STRING)
_ACCOUNT = required("account_id", LONG)
_STATUS = required("status", STRING)

ACCOUNT_LINES = Table(
    "account_lines",
    (
        _SIDE,
        ID_FIELD,
        _ACCOUNT,
        required("cents", LONG),
        _STATUS,
        optional("partner_id", LONG),
    ),
)
ACCOUNT_TOTALS = Table(
    "account_totals",
    (_ACCOUNT, _SIDE, _STATUS, required("lines", LONG), required("cents", LONG)),
)


def reconcile(store: Store) -> Snapshot:
    """Match the loaded lines on date and amount, in id order, and atomically replace `PAIRS` and `OPEN_LINES`.

    The ids in both outputs refer to the bank and client tables in the returned snapshot.
    """

    def write_matches(transaction: Transaction) -> None:
        match_keys = ["cents", "date"]
        lines = union_sides(
            valid_lines(transaction.read(BANK)), valid_lines(transaction.read(CLIENT))
        )
        match_results = materialize(
            pair_in_order(lines.select("side", "id", *match_keys), match_keys)
        )
        transaction.replace(
            PAIRS, match_results.filter(is_pair()).select(*PAIRS.columns)
        )
        transaction.replace(
            OPEN_LINES,
            get_unpaired_lines(match_results, match_keys).select(*OPEN_LINES.columns),
        )

    return store.transact(write_matches)[0]


def reconcile_accounts(
    store: Store, bank_df: DataFrame, client_df: DataFrame
) -> Snapshot:
    """Atomically replace `ACCOUNT_LINES` and `ACCOUNT_TOTALS` with the `match_accounts` results and their totals."""

    def write_account_matches(transaction: Transaction) -> None:
        lines = transaction.replace(ACCOUNT_LINES, match_accounts(bank_df, client_df))
        grouped = lines.groupBy("account_id", "side", "status")
        transaction.replace(
            ACCOUNT_TOTALS,
            grouped.agg(count("*").alias("lines"), F.sum("cents").alias("cents")),
        )

    return store.transact(write_account_matches)[0]


def load_and_reconcile(
    store: Store, bank_rows: DataFrame, client_rows: DataFrame
) -> Snapshot:
    """Load the landed bank and client sheets, then `reconcile` the two tables."""
    intakes = {
        BANK: lambda: clean_bank_sheets(bank_rows).intake(),
        CLIENT: lambda: clean_client_sheets(client_rows).intake(),
    }
    load_and_commit_in_order(store, intakes)
    return reconcile(store)


def monthly_summary(snapshot: Snapshot) -> DataFrame:
    """Summarize a committed reconciliation by month: the pair count and each side's open line count and total."""
    rows = snapshot.read(PAIRS).unionByName(
        snapshot.read(OPEN_LINES), allowMissingColumns=True
    )
    return rows.groupBy(extract_year_month("date").alias("month")).agg(
        count("bank_id").alias("pairs"),
        *(count_if(is_side(side)).alias(f"{side}_open") for side in SIDES),
        *(sum_cents_where(is_side(side)).alias(f"{side}_open_cents") for side in SIDES),
    )

"""DuckDB batch queries that compute the final results of the streaming jobs from the full input."""

from __future__ import annotations

from tieout.queries.shared_sql import (
    CLIENT_COLUMNS,
    KEY_COLUMNS,
    filter_accepted_batches,
    union_sides,
    select_latest_rows,
    parse_iso_date,
    replace_nan_with_null,
)


def _select_valid_rows(batches: str) -> str:
    return f"(SELECT DISTINCT * FROM {replace_nan_with_null(batches)} WHERE length(date) >= 10 AND amount IS NOT NULL)"


_STORED_AND_STREAMED_ROWS = f"""(
    SELECT false AS streamed, id AS stored_id, {KEY_COLUMNS} FROM bankraw
    UNION ALL BY NAME SELECT true AS streamed, * FROM {filter_accepted_batches("bank_batches")})"""

MERGED_BANK_ROWS = f"""
    SELECT stored_id, batch_id, row_pos, {KEY_COLUMNS}
    FROM {select_latest_rows(_STORED_AND_STREAMED_ROWS, "streamed, stored_id, batch_id, row_pos")}"""

CURRENT_CODINGS = f"""
    SELECT batch_id, row_pos, {CLIENT_COLUMNS}, count(*) OVER line AS copies,
           count(DISTINCT [counterpart_coding]) OVER line > 1 AS recoded
    FROM {_select_valid_rows("client_batches")}
    WINDOW line AS (PARTITION BY {KEY_COLUMNS})
    QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY received_at DESC, batch_id DESC, row_pos DESC) = 1"""

NEW_BANK_KEYS = f"SELECT {KEY_COLUMNS} FROM {_select_valid_rows('bank_batches')} EXCEPT SELECT {KEY_COLUMNS} FROM bankraw"

DAILY_ARRIVALS = f"""
    SELECT side, received_at::DATE AS day, count(*) AS row_count, count(DISTINCT batch_id) AS batches,
           count(*) FILTER (date IS NULL OR length(date) < 10) AS bad_dates, count(*) - count(amount) AS null_amounts,
           count(*) FILTER (received_at::DATE - {parse_iso_date("date")} > 30) AS late_rows
    FROM (SELECT DISTINCT * FROM {replace_nan_with_null(union_sides("bank_batches", "client_batches"))})
    GROUP BY side, day"""


def _select_dated_keys(batches: str) -> str:
    return f"(SELECT DISTINCT {KEY_COLUMNS}, {parse_iso_date('date')} AS day, received_at::DATE AS received FROM {_select_valid_rows(batches)})"


FEED_MATCHES = f"""
    SELECT DISTINCT b.date AS bank_date, c.date AS client_date, description, amount
    FROM {_select_dated_keys("bank_batches")} b JOIN {_select_dated_keys("client_batches")} c USING (description, amount)
    WHERE abs(b.day - c.day) <= 5 AND abs(b.received - c.received) <= 14"""

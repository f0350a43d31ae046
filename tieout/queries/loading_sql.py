"""DuckDB SQL reference queries for the sheet loads."""

from __future__ import annotations

from tieout.queries.cleaning_sql import (
    CLEANED_BANK_ROWS,
    CLEANED_CLIENT_ROWS,
    CLIENT_DATA_ROWS,
    SECTION_ROWS,
)
from tieout.queries.shared_sql import (
    BANK_COLUMNS,
    CLIENT_COLUMNS,
    parse_amount,
    format_date,
    parse_date_candidates,
    upsert_lines,
    parse_plain_amount,
    strip_whitespace,
    with_parsed_date,
    with_legacy_date,
    strip_time,
)

_ORDER = "sheet_id, row_pos"


def _build_bank_load_query(lines: str) -> str:
    return f"SELECT id, {BANK_COLUMNS} FROM {upsert_lines('bankraw', lines, BANK_COLUMNS, _ORDER)}"


def _build_client_load_query(lines: str) -> str:
    return f"SELECT id, {CLIENT_COLUMNS} FROM {upsert_lines('clientraw', lines, CLIENT_COLUMNS, _ORDER)}"


def _filter_valid_sheets(lines: str) -> str:
    return f"(SELECT * FROM ({lines}) QUALIFY bool_and(date IS NOT NULL) OVER (PARTITION BY sheet_id))"


ACCEPTED_BANK_LINES = f"(SELECT * FROM ({CLEANED_BANK_ROWS}) WHERE sheet_ok)"

BANK_AFTER_SHEETS = _build_bank_load_query(ACCEPTED_BANK_LINES)
CLIENT_AFTER_SHEETS = _build_client_load_query(
    f"(SELECT * FROM ({CLEANED_CLIENT_ROWS}) WHERE sheet_ok)"
)

_LEGACY_BANK_LINES = f"""
    SELECT {_ORDER}, legacy_date AS date, coalesce({strip_whitespace("cells[3]")}, 'nan') AS description,
           {parse_plain_amount("cells[4]")} AS amount
    FROM {with_legacy_date(SECTION_ROWS)} WHERE width = 4"""

BANK_AFTER_LEGACY_SHEETS = _build_bank_load_query(
    _filter_valid_sheets(_LEGACY_BANK_LINES)
)

_LEGACY_CLIENT_LINES = f"""
    SELECT {_ORDER}, legacy_date AS date, coalesce({strip_whitespace("cells[description_at]")}, 'nan') AS description,
           {parse_plain_amount("cells[amount_at]")} AS amount,
           cells[coding_at] AS counterpart_coding, cells[name_at] AS talos_name
    FROM {with_legacy_date(CLIENT_DATA_ROWS)} WHERE key_columns = 3 AND coding_at > 0 AND name_at > 0"""

CLIENT_AFTER_LEGACY_SHEETS = _build_client_load_query(
    _filter_valid_sheets(_LEGACY_CLIENT_LINES)
)

_DATE_ORDER_CANDIDATES = f"""(
    SELECT *, coalesce(days[5], days[7], days[9]) AS by_month, coalesce(days[6], days[8], days[10]) AS by_day
    FROM (SELECT *, {parse_date_candidates(strip_time(strip_whitespace("date_cell")))} AS days FROM {with_parsed_date(SECTION_ROWS)}))"""

_DAY_FIRST_LINES = f"""
    SELECT {_ORDER}, coalesce({strip_whitespace("cells[3]")}, 'nan') AS description, {parse_amount("cells[4]")} AS amount,
           CASE WHEN by_day IS NOT NULL AND bool_or(by_day IS NOT NULL AND by_month IS NULL) OVER sheet
                     AND NOT bool_or(by_day IS NULL AND by_month IS NOT NULL) OVER sheet
                THEN {format_date("by_day")} ELSE date END AS date
    FROM {_DATE_ORDER_CANDIDATES} WHERE width = 4 WINDOW sheet AS (PARTITION BY sheet_id)"""

BANK_AFTER_DAY_FIRST_SHEETS = _build_bank_load_query(
    _filter_valid_sheets(_DAY_FIRST_LINES)
)

_HEADER_MAPPED_CELLS = f"""(
    SELECT {_ORDER}, cells[list_position(cols, 'date')] AS date_cell,
           cells[coalesce(list_position(cols, 'description'), list_position(cols, 'transaction'))] AS text_cell,
           cells[list_position(cols, 'amount')] AS amount_cell
    FROM {SECTION_ROWS} JOIN sheet_loads USING (sheet_id)
    WHERE len(cols) = width AND list_unique(cols) = width
          AND list_has_all(cols, ['date', 'unnamed1', 'transaction', 'amount']))"""

_HEADER_MAPPED_LINES = f"""
    SELECT {_ORDER}, date, coalesce({strip_whitespace("text_cell")}, 'nan') AS description, {parse_amount("amount_cell")} AS amount
    FROM {with_parsed_date(_HEADER_MAPPED_CELLS)}"""

BANK_AFTER_HEADER_MAPPED_SHEETS = _build_bank_load_query(
    _filter_valid_sheets(_HEADER_MAPPED_LINES)
)

ROW_OUTCOMES = f"""
    WITH cleaned AS ({CLEANED_CLIENT_ROWS}), readable AS (SELECT * FROM cleaned WHERE date != 'NaT')
    SELECT {_ORDER},
           CASE WHEN cleaned.date IS NULL THEN 'missing_column' WHEN cleaned.date = 'NaT' THEN 'bad_date'
                WHEN id IS NULL THEN 'superseded' ELSE 'stored' END AS outcome, id
    FROM client_sheet_rows LEFT JOIN cleaned USING ({_ORDER})
    LEFT JOIN {upsert_lines("clientraw", "readable", CLIENT_COLUMNS, _ORDER)} USING ({_ORDER})
    WHERE row_pos > 0"""

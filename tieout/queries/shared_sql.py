"""DuckDB SQL fragments shared by the ``*_sql`` modules. They favour readability over performance."""

from __future__ import annotations

WHITESPACE_PATTERN = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
SECTION_MARKERS = (
    "('Plus Unreconciled Statement Lines', 'Total Unreconciled Statement Lines')"
)
KEY_COLUMNS = "date, description, amount"
BANK_COLUMNS = KEY_COLUMNS
CLIENT_COLUMNS = f"{KEY_COLUMNS}, counterpart_coding, talos_name"

# (regex, strptime format) for each supported date format, in order of precedence.
DATE_FORMATS = (
    (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    (r"\d{4}-\d\d?", "%Y-%m"),
    (r"\d{4}", "%Y"),
    (r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
    (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    (r"\d\d?-\d\d?-\d{4}", "%m-%d-%Y"),
    (r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y"),
    (r"\d\d?\.\d\d?\.\d{4}", "%m.%d.%Y"),
    (r"\d\d?\.\d\d?\.\d{4}", "%d.%m.%Y"),
    (r"\d\d? [A-Za-z]{3} \d{4}", "%d %b %Y"),
    (r"[A-Za-z]{3} \d\d?, \d{4}", "%b %d, %Y"),
    (r"\d\d-[A-Za-z]{3}-\d\d", "%d-%b-%Y"),
    (r"\d{8}", "%Y%m%d"),
)


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def strip_time(text: str) -> str:
    return rf"regexp_replace({text}, '(?s)[ T]\d\d?:\d\d.*', '')"


def parse_date_candidates(text: str) -> str:
    """Build a SQL list with one parsed date per format, or null where the format does not match."""

    def parse_with_format(pattern: str, date_format: str) -> str:
        normalized = (
            f"{text}[:7] || '20' || {text}[8:]" if date_format == "%d-%b-%Y" else text
        )
        return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({normalized}, '{date_format}')::DATE END"

    return "[" + ", ".join(parse_with_format(*spec) for spec in DATE_FORMATS) + "]"


def format_date(date: str) -> str:
    return f"CASE WHEN {date} BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN strftime({date}, '%Y-%m-%d') END"


def with_parsed_date(source: str) -> str:
    """Add a ``date`` column parsed from ``date_cell``, or null if parsing fails."""
    return f"""(
        SELECT * EXCLUDE (bare, first_day), {format_date("first_day")} AS date
        FROM (SELECT *, list_any_value({parse_date_candidates("bare")}) AS first_day
              FROM (SELECT *, {strip_time(strip_whitespace("date_cell"))} AS bare FROM {source})))"""


def with_legacy_date(source: str) -> str:
    """Apply `with_parsed_date` and add ``legacy_date``, parsed using the format of the sheet's first date."""
    return f"""(
        WITH read AS (
            SELECT *, {parse_date_candidates("bare")} AS days, bare != date_cell AS timed
            FROM (SELECT *, {strip_time("date_cell")} AS bare FROM {with_parsed_date(source)})
        ), styles AS (
            SELECT sheet_id, timed AS sheet_timed,
                   list_position(list_transform(days, lambda d: d IS NOT NULL), true) AS form
            FROM read WHERE date_cell IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY sheet_id ORDER BY row_pos) = 1
        )
        SELECT read.* EXCLUDE (bare, days, timed),
               CASE WHEN form IS NULL THEN date WHEN timed = sheet_timed THEN {format_date("days[form]")} END
                   AS legacy_date
        FROM read LEFT JOIN styles USING (sheet_id))"""


def parse_amount(cell: str) -> str:
    text = f"replace({strip_whitespace(cell)}, ',', '')"
    digits = r"\d+(_\d+)*"
    pattern = rf"[+-]?(({digits}\.?|({digits})?\.{digits})([eE][+-]?{digits})?|(?i:inf|infinity))"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {_cast_to_double(f"replace({text}, '_', '')")} END"


def parse_plain_amount(cell: str) -> str:
    text = rf"regexp_replace({cell}, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')"
    return rf"""CASE WHEN regexp_full_match({text}, '(?i)[+-]?inf(inity)?')
                       OR (regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                           AND isfinite({_cast_to_double(text)})) THEN {_cast_to_double(text)} END"""


def _cast_to_double(number: str) -> str:
    return f"coalesce(try_cast({number} AS DOUBLE), if({number} LIKE '-%', '-inf', 'inf')::DOUBLE)"


def cents(value: str) -> str:
    return f"CASE WHEN abs({value}) < 1e12 THEN round({value} * 100)::BIGINT END"


def replace_nan_with_null(table: str) -> str:
    return f"(SELECT * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount) FROM {table})"


def select_latest_rows(
    source: str, order: str = "id", nulls_equal: bool = False
) -> str:
    """Select the latest row per key, ordered by the comma-separated ``order`` columns."""
    order_desc = ", ".join(f"{name} DESC" for name in order.split(", "))
    return f"""(
        SELECT * FROM {replace_nan_with_null(source)}
        QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY {order_desc}) = 1
                {"" if nulls_equal else "OR amount IS NULL"})"""


def upsert_lines(table: str, lines: str, columns: str, order: str) -> str:
    """Select the result of upserting the lines as in a standard load. Loaded rows keep their ``order`` columns."""
    all_rows = f"""(SELECT 0 AS part, id AS seq, {columns} FROM {table}
                    UNION ALL BY NAME
                    SELECT 1 AS part, row_number() OVER (ORDER BY {order}) AS seq, {order}, {columns} FROM {lines})"""
    return f"""(
        SELECT (SELECT coalesce(max(id), 0) FROM {table}) + row_number() OVER (ORDER BY part, seq) AS id,
               * EXCLUDE (part, seq)
        FROM {select_latest_rows(all_rows, "part, seq")})"""


def filter_accepted_batches(batches: str) -> str:
    return f"""(
        SELECT * FROM (SELECT DISTINCT * FROM {replace_nan_with_null(batches)})
        QUALIFY bool_and(coalesce(length(date), 0) >= 10) OVER (PARTITION BY batch_id))"""


def parse_iso_date(date: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({date}, '\d{{4}}-\d\d-\d\d') AND {date} >= '0001' "
        + (f"THEN try_cast({date} AS DATE) END")
    )


def select_valid_lines(source: str) -> str:
    return f"""(
        SELECT * FROM (SELECT *, {parse_iso_date("date")} AS day, {cents("amount")} AS cents FROM {source})
        WHERE day IS NOT NULL AND cents IS NOT NULL)"""


def union_sides(bank: str, client: str) -> str:
    return f"(SELECT 'bank' AS side, * FROM {bank} UNION ALL BY NAME SELECT 'client' AS side, * FROM {client})"


BANK_LINES = select_valid_lines(select_latest_rows("bankraw"))
CLIENT_LINES = select_valid_lines(select_latest_rows("clientraw"))

"""DuckDB reference SQL for the cleaning queries."""

from __future__ import annotations

from tieout.queries.shared_sql import (
    KEY_COLUMNS,
    SECTION_MARKERS,
    parse_amount,
    union_sides,
    cents,
    parse_plain_amount,
    strip_whitespace,
    with_parsed_date,
    with_legacy_date,
)

_BOUNDS = f"""(
    SELECT sheet_id, coalesce(len(found), 0) AS markers, found[1] AS start_pos, found[2] AS end_pos, width
    FROM (SELECT sheet_id, max(len(cells))::INT AS width,
                 list(row_pos ORDER BY row_pos) FILTER (row_pos > 0 AND cells[1] IN {SECTION_MARKERS}) AS found
          FROM bank_sheet_rows GROUP BY sheet_id))"""

SECTION_ROWS = f"""(
    SELECT r.*, cells[1] AS date_cell, width
    FROM bank_sheet_rows r JOIN {_BOUNDS} USING (sheet_id) WHERE row_pos > start_pos AND row_pos < end_pos)"""

SECTION_BOUNDS = f"""
    SELECT sheet_id, markers, start_pos, end_pos,
           CASE WHEN markers >= 2 THEN coalesce(lines, 0) END AS line_count, width,
           CASE WHEN markers < 2 THEN 'no_markers' WHEN width != 4 THEN 'bad_width' ELSE 'ok' END AS status
    FROM {_BOUNDS} LEFT JOIN (SELECT sheet_id, count(*) AS lines FROM {SECTION_ROWS} GROUP BY 1) USING (sheet_id)"""

HEADER_NAMES = r"""
    SELECT *, col_pos = max(col_pos) OVER (PARTITION BY sheet_id, name) AS wins
    FROM (SELECT *, coalesce(lower(trim(regexp_replace(header, '[^\p{L}\p{N}]+', '_', 'g'), '_')),
                             'unnamed_' || col_pos) AS name
          FROM (SELECT sheet_id, (generate_subscripts(cells, 1) - 1)::INT AS col_pos, unnest(cells) AS header
                FROM client_sheet_rows WHERE row_pos = 0))"""

_BANK_DATA_ROWS = (
    "(SELECT *, cells[1] AS date_cell FROM bank_sheet_rows WHERE row_pos > 0)"
)

DATES = f"SELECT sheet_id, row_pos, coalesce(date, 'NaT') AS date FROM {with_parsed_date(_BANK_DATA_ROWS)}"
AMOUNTS = f"SELECT sheet_id, row_pos, {parse_amount('cells[4]')} AS amount FROM {_BANK_DATA_ROWS}"
PLAIN_AMOUNTS = f"SELECT sheet_id, row_pos, {parse_plain_amount('cells[4]')} AS amount FROM {_BANK_DATA_ROWS}"
LEGACY_DATES = f"SELECT sheet_id, row_pos, legacy_date AS date FROM {with_legacy_date(SECTION_ROWS)}"

CLEANED_BANK_ROWS = f"""
    SELECT sheet_id, row_pos, coalesce(r.date, 'NaT') AS date, coalesce({strip_whitespace("cells[3]")}, 'nan') AS description,
           {parse_amount("cells[4]")} AS amount, bool_and(r.date IS NOT NULL) OVER (PARTITION BY sheet_id) AS sheet_ok
    FROM {with_parsed_date(SECTION_ROWS)} r WHERE width = 4"""

_CLIENT_LAYOUTS = f"""(
    SELECT sheet_id,
           max(col_pos + 1) FILTER (name = 'date') AS date_at,
           max(col_pos + 1) FILTER (name = 'description') AS description_at,
           max(col_pos + 1) FILTER (name = 'amount') AS amount_at,
           max(col_pos + 1) FILTER (name = 'counterpart_coding') AS coding_at,
           max(col_pos + 1) FILTER (name = 'talos_name') AS name_at,
           count(*) FILTER (name IN ('date', 'description', 'amount')) AS key_columns
    FROM ({HEADER_NAMES}) GROUP BY sheet_id
    HAVING date_at IS NOT NULL AND description_at IS NOT NULL AND amount_at IS NOT NULL)"""

CLIENT_DATA_ROWS = f"""(
    SELECT *, cells[date_at] AS date_cell
    FROM client_sheet_rows JOIN {_CLIENT_LAYOUTS} USING (sheet_id) WHERE row_pos > 0)"""

CLEANED_CLIENT_ROWS = f"""
    SELECT sheet_id, row_pos, coalesce(r.date, 'NaT') AS date,
           coalesce({strip_whitespace("cells[description_at]")}, 'nan') AS description,
           {parse_amount("cells[amount_at]")} AS amount,
           CASE WHEN coding_at > 0 THEN nullif(coalesce({strip_whitespace("cells[coding_at]")}, 'nan'), '') END
               AS counterpart_coding,
           CASE WHEN name_at > 0 THEN nullif(coalesce({strip_whitespace("cells[name_at]")}, 'nan'), '') END AS talos_name,
           bool_and(r.date IS NOT NULL) OVER (PARTITION BY sheet_id) AS sheet_ok
    FROM {with_parsed_date(CLIENT_DATA_ROWS)} r"""

SHEET_VALIDATION_RESULTS = f"""
    WITH sheets AS (
        SELECT 'bank' AS side, sheet_id, nullif(status, 'ok') AS fault FROM ({SECTION_BOUNDS})
        UNION ALL
        SELECT DISTINCT 'client', sheet_id, CASE WHEN date_at IS NULL THEN 'missing_column' END
        FROM client_sheet_rows LEFT JOIN {_CLIENT_LAYOUTS} USING (sheet_id)
    ), lines AS (
        SELECT side, sheet_id, count(*) AS lines, min(row_pos) FILTER (date = 'NaT') AS first_bad_pos
        FROM {union_sides(f"({CLEANED_BANK_ROWS})", f"({CLEANED_CLIENT_ROWS})")} GROUP BY side, sheet_id
    )
    SELECT side, sheet_id, coalesce(fault, if(first_bad_pos IS NULL, 'ok', 'bad_date')) AS status,
           if(first_bad_pos IS NULL, coalesce(lines, 0), 0) AS inserted, first_bad_pos
    FROM sheets LEFT JOIN lines USING (side, sheet_id)"""

SECTION_TOTALS = f"""
    WITH read AS (
        SELECT sheet_id, row_pos < end_pos AS is_line, {parse_amount("cells[4]")} AS amount
        FROM bank_sheet_rows JOIN {_BOUNDS} USING (sheet_id) WHERE row_pos > start_pos AND row_pos <= end_pos
    ), totals AS (
        SELECT sheet_id, count(*) FILTER (is_line) AS line_count,
               count(*) FILTER (is_line AND cents IS NULL) AS unusable,
               coalesce(sum(cents) FILTER (is_line), 0)::BIGINT AS line_cents,
               max(cents) FILTER (NOT is_line) AS stated_cents
        FROM (SELECT *, {cents("amount")} AS cents FROM read) GROUP BY sheet_id
    )
    SELECT *, CASE WHEN stated_cents IS NULL THEN 'no_total' WHEN stated_cents = line_cents THEN 'agrees'
                   ELSE 'differs' END AS status
    FROM totals"""

RULE_DIFFERENCES = f"""
    SELECT * FROM (
        SELECT sheet_id, row_pos, date, legacy_date,
               {parse_amount("cells[4]")} AS amount, {parse_plain_amount("cells[4]")} AS legacy_amount
        FROM {with_legacy_date(SECTION_ROWS)})
    WHERE date IS DISTINCT FROM legacy_date OR amount IS DISTINCT FROM legacy_amount"""

DATE_ORDER_EVIDENCE = rf"""
    WITH parts AS (
        SELECT sheet_id, unnest(regexp_extract({strip_whitespace("date_cell")},
                   '(?s)^(\d\d?)([-/.])(\d\d?)([-/.])(\d{{4}})(?:[ T].*)?$', ['a', 'mark', 'b', 'again', 'y']))
        FROM {_BANK_DATA_ROWS}
    ), readings AS (
        SELECT sheet_id, try_cast(concat_ws('-', y, b, a) AS DATE) AS by_day,
               try_cast(concat_ws('-', y, a, b) AS DATE) AS by_month
        FROM parts WHERE mark = again AND y > '0000'
    ), counts AS (
        SELECT sheet_id, count(by_day) FILTER (by_month IS NULL) AS day_first,
               count(by_month) FILTER (by_day IS NULL) AS month_first, count(*) FILTER (by_day != by_month) AS ambiguous
        FROM readings GROUP BY sheet_id
    )
    SELECT *, CASE WHEN day_first > 0 AND month_first > 0 THEN 'conflict' WHEN day_first > 0 THEN 'day_first'
                   WHEN month_first > 0 THEN 'month_first' ELSE 'unknown' END AS verdict
    FROM counts WHERE greatest(day_first, month_first, ambiguous) > 0"""

HEADER_DRIFT = f"""
    WITH layouts AS (
        SELECT sheet_id, account, coalesce(names, []) AS names
        FROM client_sheet_rows JOIN sheet_loads USING (sheet_id)
        LEFT JOIN (SELECT sheet_id, list(name ORDER BY col_pos) AS names FROM ({HEADER_NAMES}) GROUP BY 1)
            USING (sheet_id)
        WHERE row_pos = 0 AND account IS NOT NULL
    ), compared AS (
        SELECT *, lag(sheet_id) OVER turns AS previous_sheet_id, lag(names) OVER turns AS old_names
        FROM layouts WINDOW turns AS (PARTITION BY account ORDER BY sheet_id)
    )
    SELECT sheet_id, account, previous_sheet_id,
           list_sort(list_distinct(list_filter(names, lambda n: n NOT IN old_names))) AS added,
           list_sort(list_distinct(list_filter(old_names, lambda n: n NOT IN names))) AS removed,
           list_has_all(names, ['date', 'description', 'amount']) AS loadable
    FROM compared WHERE names != old_names"""

DUPLICATE_SHEETS = f"""
    SELECT side, sheet_id, min(sheet_id) OVER (PARTITION BY side, content) AS original_id, len(content) AS row_count
    FROM (SELECT side, sheet_id, list(cells ORDER BY row_pos) AS content
          FROM {union_sides("bank_sheet_rows", "client_sheet_rows")} GROUP BY side, sheet_id)
    QUALIFY original_id < sheet_id"""

SIMILAR_SHEETS = """
    WITH lines AS (
        SELECT *, count(*) OVER (PARTITION BY sheet_id) AS size
        FROM (SELECT DISTINCT sheet_id, cells[1] AS date, cells[3] AS description, cells[4] AS amount
              FROM bank_sheet_rows WHERE row_pos > 0 AND cells[3] IS NOT NULL)
        QUALIFY size >= 5
    )
    SELECT a.sheet_id AS sheet_a, b.sheet_id AS sheet_b, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM lines a JOIN lines b ON a.sheet_id < b.sheet_id AND a.description = b.description
         AND a.date IS NOT DISTINCT FROM b.date AND a.amount IS NOT DISTINCT FROM b.amount
    GROUP BY a.sheet_id, b.sheet_id, a.size, b.size HAVING similarity >= 0.8"""

OPEN_LINE_HISTORY = f"""
    WITH reports AS (
        SELECT sheet_id, account FROM ({SHEET_VALIDATION_RESULTS}) v JOIN sheet_loads USING (sheet_id)
        WHERE v.side = 'bank' AND status = 'ok' AND account IS NOT NULL
    ), listed AS (
        SELECT account, {KEY_COLUMNS}, min(sheet_id) AS first_sheet_id, max(sheet_id) AS last_sheet_id,
               count(DISTINCT sheet_id) AS times_listed
        FROM ({CLEANED_BANK_ROWS}) JOIN reports USING (sheet_id) WHERE amount IS NOT NULL GROUP BY account, {KEY_COLUMNS}
    )
    SELECT *,
           (SELECT min(sheet_id) FROM reports r WHERE r.account = l.account AND sheet_id > last_sheet_id)
               AS cleared_sheet_id,
           times_listed < (SELECT count(*) FROM reports r
                           WHERE r.account = l.account AND sheet_id BETWEEN first_sheet_id AND last_sheet_id)
               AS reopened
    FROM listed l"""

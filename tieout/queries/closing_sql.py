"""DuckDB SQL reference queries for the period-end close checks."""

from __future__ import annotations

from tieout.queries.shared_sql import (
    BANK_LINES,
    CLIENT_LINES,
    KEY_COLUMNS,
    WHITESPACE_PATTERN,
    filter_accepted_batches,
    union_sides,
    select_valid_lines,
)

_LINES_WITH_INVOICE_REFS = rf"""(
    SELECT DISTINCT side, cents, day, lower(regexp_replace(description, '{WHITESPACE_PATTERN}', '', 'g')) AS text,
           array_to_string(list_sort(list_distinct(
               list_filter(regexp_extract_all(description, '\d{{7,}}'), lambda n: trim(n, '0') != '')
           )), ' ') AS invoices,
           day BETWEEN DATE '1980-01-01' AND current_date + INTERVAL 12 MONTH AS plausible
    FROM {union_sides(BANK_LINES, CLIENT_LINES)} WHERE invoices != '' AND cents != 0)"""

DUPLICATE_PAYMENTS = f"""
    WITH lines AS {_LINES_WITH_INVOICE_REFS}, counted AS (
        SELECT invoices, paid.cents,
               count(*) FILTER (side = 'bank' AND plausible AND lines.cents = paid.cents) AS payments,
               count(*) FILTER (side = 'bank' AND plausible AND lines.cents != paid.cents) AS reversals,
               coalesce(sum(lines.cents // paid.cents) FILTER (side = 'client' AND plausible), 0)::BIGINT AS bookings,
               count(*) FILTER (side = 'bank' AND NOT plausible) AS misdated_lines,
               sum(lines.cents // paid.cents) FILTER (side = 'bank') AS with_misdated,
               (min(day) FILTER (side = 'bank' AND plausible))::VARCHAR AS first_date,
               (max(day) FILTER (side = 'bank' AND plausible))::VARCHAR AS last_date
        FROM (SELECT DISTINCT invoices, cents FROM lines) paid JOIN lines USING (invoices)
        WHERE abs(lines.cents) = abs(paid.cents) GROUP BY invoices, paid.cents
    )
    SELECT invoices, cents, if(payments - reversals > greatest(bookings, 1), 'paid_twice', 'doubtful_date') AS status,
           payments, reversals, bookings, misdated_lines, first_date, last_date,
           cents * greatest(payments - reversals - greatest(bookings, 1), 0) AS excess_cents
    FROM counted
    WHERE payments >= reversals AND greatest(payments - reversals, with_misdated) > greatest(bookings, 1)"""

BOOKING_LAG = f"""
    WITH once AS (
        SELECT * FROM {_LINES_WITH_INVOICE_REFS} WHERE plausible QUALIFY count(*) OVER (PARTITION BY side, invoices, cents) = 1
    )
    SELECT *, sum(payments) OVER (ORDER BY days_apart) / sum(payments) OVER () AS share_within
    FROM (SELECT abs(c.day - b.day)::INT AS days_apart, count(*) AS payments,
                 count(*) FILTER (c.day > b.day) AS booked_later
          FROM once b JOIN once c USING (invoices, cents)
          WHERE b.side = 'bank' AND c.side = 'client' GROUP BY days_apart)"""


def _select_new_lines(side: str) -> str:
    return select_valid_lines(f"""(
        SELECT {KEY_COLUMNS}, min(batch_time) AS batch_time
        FROM (SELECT *, max(received_at) OVER (PARTITION BY batch_id) AS batch_time
              FROM {filter_accepted_batches(f"{side}_batches")}) ANTI JOIN {side}raw USING ({KEY_COLUMNS})
        GROUP BY {KEY_COLUMNS})""")


LATE_LINES_BY_MONTH = f"""
    SELECT side, date[:7] AS month, count(*) AS late_lines, sum(cents)::BIGINT AS late_cents,
           max(batch_time::DATE - last_day(day))::INT AS most_days_late
    FROM {union_sides(_select_new_lines("bank"), _select_new_lines("client"))}
    WHERE batch_time::DATE - last_day(day) > 15 GROUP BY side, month"""

OVERDUE_ACCOUNTS = """
    WITH days AS (SELECT DISTINCT side, account, received_at::DATE AS day FROM sheet_loads)
    SELECT side, account, max(day) AS last_day, sum(gap) / count(gap) AS usual_gap,
           ((SELECT max(day) FROM days) - max(day))::INT AS days_silent
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY side, account ORDER BY day) AS gap FROM days)
    WHERE account IS NOT NULL GROUP BY side, account HAVING count(*) >= 3 AND days_silent > 3 * usual_gap"""

CODING_OUTLIERS = f"""
    WITH counted AS (
        SELECT *, count(*) OVER (PARTITION BY talos_name, counterpart_coding) AS alike FROM {CLIENT_LINES}
        WHERE talos_name NOT IN ('', 'nan') AND counterpart_coding NOT IN ('', 'nan')
    )
    SELECT id, talos_name, cents, counterpart_coding, mode(counterpart_coding) OVER party AS usual_coding,
           max(alike) OVER party / count(*) OVER party AS usual_share
    FROM counted WINDOW party AS (PARTITION BY talos_name)
    QUALIFY alike = 1 AND count(*) OVER party >= 10 AND usual_share >= 0.6"""

"""DuckDB reference SQL for the auditing queries."""

from __future__ import annotations

from tieout.queries.shared_sql import (
    CLIENT_LINES,
    KEY_COLUMNS,
    WHITESPACE_PATTERN,
    filter_accepted_batches,
    union_sides,
    cents,
    select_latest_rows,
    replace_nan_with_null,
)

_STORED_ROWS = replace_nan_with_null(union_sides("bankraw", "clientraw"))

SUPERSEDED_ROWS = f"""
    SELECT *, lead(id) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY id) AS next_id, max(id) OVER (PARTITION BY {KEY_COLUMNS}) AS kept_id
    FROM bankraw WHERE NOT isnan(amount) QUALIFY next_id IS NOT NULL"""

DUPLICATE_KEYS = f"""
    SELECT side, {KEY_COLUMNS}, count(*) AS copies, min(id) AS first_id, max(id) AS last_id
    FROM {_STORED_ROWS} WHERE amount IS NOT NULL GROUP BY side, {KEY_COLUMNS} HAVING copies > 1"""

NEAR_DUPLICATE_LINES = f"""
    SELECT *, max(id) OVER alike AS newest_id, count(*) OVER alike AS spellings
    FROM {select_latest_rows("bankraw")} WHERE amount IS NOT NULL
    WINDOW alike AS (PARTITION BY date, amount, lower(regexp_replace(description, '{WHITESPACE_PATTERN}', '', 'g')))
    QUALIFY spellings > 1"""

INTRA_BATCH_DUPLICATES = f"""
    SELECT batch_id, max(row_pos) AS kept_pos, {KEY_COLUMNS}, count(*) AS copies,
           {cents("amount")} * (count(*) - 1) AS lost_cents
    FROM {filter_accepted_batches("bank_batches")} WHERE abs(amount) < 1e12 GROUP BY batch_id, {KEY_COLUMNS} HAVING copies > 1"""

CODING_VERSIONS = f"""
    WITH marked AS (
        SELECT *, lag(id) OVER copies IS NULL
                  OR counterpart_coding IS DISTINCT FROM lag(counterpart_coding) OVER copies
                  OR talos_name IS DISTINCT FROM lag(talos_name) OVER copies AS starts
        FROM clientraw WHERE NOT isnan(amount) WINDOW copies AS (PARTITION BY {KEY_COLUMNS} ORDER BY id)
    ), runs AS (
        SELECT min(id) AS from_id, {KEY_COLUMNS}, version, counterpart_coding, talos_name, count(*) AS copies
        FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY id) AS version FROM marked)
        GROUP BY {KEY_COLUMNS}, version, counterpart_coding, talos_name
    )
    SELECT from_id, lead(from_id) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY version) AS to_id, * EXCLUDE (from_id) FROM runs"""

STAGING_DIFFERENCES = f"""
    SELECT coalesce(o.date, n.date) AS date, coalesce(o.description, n.description) AS description,
           coalesce(o.amount, n.amount) AS amount,
           CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
           o.id AS old_id, n.id AS new_id, o.counterpart_coding AS old_coding, n.counterpart_coding AS new_coding,
           o.talos_name AS old_name, n.talos_name AS new_name
    FROM {select_latest_rows("clientrawstg", nulls_equal=True)} o FULL JOIN {select_latest_rows("clientraw", nulls_equal=True)} n
         ON o.date = n.date AND o.description = n.description AND o.amount IS NOT DISTINCT FROM n.amount
    WHERE change != 'changed' OR old_coding IS DISTINCT FROM new_coding OR old_name IS DISTINCT FROM new_name"""

LOAD_HISTORY = f"""
    WITH lines AS {filter_accepted_batches("bank_batches")}, lasting AS (
        SELECT batch_id FROM lines ANTI JOIN bankraw USING ({KEY_COLUMNS})
        QUALIFY amount IS NULL OR row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY batch_id, row_pos) = 1
    ), sizes AS (
        SELECT batch_id, inserted, (SELECT count(*) FROM {select_latest_rows("bankraw")})
               + (SELECT count(*) FROM lasting WHERE lasting.batch_id <= loads.batch_id) AS table_rows
        FROM (SELECT batch_id, count(*) AS inserted FROM lines GROUP BY batch_id) loads
    ), ids AS (
        SELECT *, coalesce(lag(table_rows) OVER (ORDER BY batch_id), (SELECT count(*) FROM bankraw)) AS rows_before,
               (SELECT coalesce(max(id), 0) FROM bankraw) + sum(table_rows) OVER (ORDER BY batch_id) AS last_id
        FROM sizes
    )
    SELECT batch_id, inserted, rows_before + inserted - table_rows AS removed, table_rows,
           (last_id - table_rows + 1)::BIGINT AS first_id, last_id::BIGINT AS last_id
    FROM ids"""

CODING_TOTALS = f"""
    SELECT ['month_coding', 'month', 'coding', 'total'][grouping(month, coding) + 1] AS level, month, coding,
           count(*) AS line_count, sum(greatest(cents, 0))::BIGINT AS in_cents,
           sum(least(cents, 0))::BIGINT AS out_cents
    FROM (SELECT date[:7] AS month, nullif(nullif(counterpart_coding, ''), 'nan') AS coding, cents
          FROM {CLIENT_LINES})
    GROUP BY CUBE (month, coding) HAVING count(*) > 0"""

MONTHLY_PROFILE = f"""
    SELECT side, date[:7] AS month, count(*) AS row_count,
           count(*) - count(amount) + count(DISTINCT ({KEY_COLUMNS})) FILTER (amount IS NOT NULL) AS kept_rows,
           count(*) - count(amount) AS null_amounts,
           count(*) FILTER (description IN ('', 'nan')) AS missing_descriptions,
           count(*) FILTER (isinf(amount)) AS infinite_amounts,
           min(amount) FILTER (isfinite(amount)) AS min_amount, max(amount) FILTER (isfinite(amount)) AS max_amount,
           max(length(description))::INT AS longest_description
    FROM {_STORED_ROWS} GROUP BY side, month"""

AMOUNT_OUTLIERS = f"""
    WITH centred AS (
        SELECT id, talos_name, cents, quantile_disc(abs(cents), 0.5) OVER (PARTITION BY talos_name) AS median_cents
        FROM {CLIENT_LINES} WHERE talos_name NOT IN ('', 'nan') QUALIFY count(*) OVER (PARTITION BY talos_name) >= 20
    )
    SELECT *, quantile_disc(abs(abs(cents) - median_cents), 0.5) OVER (PARTITION BY talos_name) AS spread_cents
    FROM centred QUALIFY spread_cents > 0 AND abs(abs(cents) - median_cents) > 10 * spread_cents"""

"""DuckDB SQL reference queries for deduplication, batch merges and table maintenance."""

from __future__ import annotations

from tieout.queries.loading_sql import ACCEPTED_BANK_LINES
from tieout.queries.shared_sql import (
    BANK_COLUMNS,
    CLIENT_COLUMNS,
    KEY_COLUMNS,
    filter_accepted_batches,
    union_sides,
    select_latest_rows,
    upsert_lines,
    replace_nan_with_null,
)

_ORDER = "batch_id, row_pos"
_BANK_BATCHES = filter_accepted_batches("bank_batches")
_CLIENT_BATCHES = filter_accepted_batches("client_batches")

LATEST_BANK_ROWS = f"SELECT * FROM {select_latest_rows('bankraw')}"
LATEST_CLIENT_ROWS = f"SELECT * FROM {select_latest_rows('clientraw')}"
LATEST_BANK_ROWS_NULLS_EQUAL = (
    f"SELECT * FROM {select_latest_rows('bankraw', nulls_equal=True)}"
)

BATCH_VALIDATION_RESULTS = f"""
    SELECT side, batch_id, count(*) AS row_count, count(*) FILTER (bad) AS bad_dates,
           min(row_pos) FILTER (bad) AS first_bad_pos, count(*) - count(amount) AS null_amounts,
           NOT bool_or(bad) AS accepted
    FROM (SELECT DISTINCT *, date IS NULL OR length(date) < 10 AS bad
          FROM {replace_nan_with_null(union_sides("bank_batches", "client_batches"))})
    GROUP BY side, batch_id"""

NEW_CLIENT_ROWS = f"""
    SELECT {_ORDER}, {CLIENT_COLUMNS} FROM {_CLIENT_BATCHES} ANTI JOIN clientraw USING ({KEY_COLUMNS})
    QUALIFY amount IS NULL OR row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY {_ORDER}) = 1"""

CLIENT_CHANGES = f"""
    SELECT fresh.* EXCLUDE (received_at),
           CASE WHEN stored.id IS NULL THEN 'insert'
                WHEN fresh.counterpart_coding IS NOT DISTINCT FROM stored.counterpart_coding
                     AND fresh.talos_name IS NOT DISTINCT FROM stored.talos_name THEN 'same'
                ELSE 'update' END AS change,
           stored.id AS old_id, stored.counterpart_coding AS old_coding, stored.talos_name AS old_name
    FROM {select_latest_rows(_CLIENT_BATCHES, _ORDER)} fresh LEFT JOIN {select_latest_rows("clientraw")} stored USING ({KEY_COLUMNS})"""

BANK_AFTER_MONTH_MERGE = f"""
    WITH arrivals AS (
        SELECT *, date[:7] AS month, bool_or(is_new) OVER (PARTITION BY date[:7]) AS rewritten
        FROM (SELECT false AS is_new, * FROM {replace_nan_with_null("bankraw")}
              UNION ALL BY NAME SELECT true AS is_new, * FROM {_BANK_BATCHES})
    ), kept AS (
        SELECT * FROM arrivals WHERE NOT rewritten
        UNION ALL SELECT * FROM {select_latest_rows("arrivals", f"is_new, id, {_ORDER}")} WHERE rewritten
    )
    SELECT coalesce(kept.id, (SELECT coalesce(max(id), 0) FROM bankraw)
                             + row_number() OVER (PARTITION BY is_new ORDER BY {_ORDER})) AS id,
           {KEY_COLUMNS}, month, rewritten
    FROM kept"""

BANK_AFTER_TWO_LOADS = f"""
    WITH once AS {upsert_lines("bankraw", _BANK_BATCHES, BANK_COLUMNS, _ORDER)}
    SELECT id, {BANK_COLUMNS} FROM {upsert_lines("once", _BANK_BATCHES, BANK_COLUMNS, _ORDER)}"""

KEY_COUNTS_AFTER_BOTH_LOADS = f"""
    SELECT {KEY_COLUMNS}, if(amount IS NULL, count(*), 1) AS copies
    FROM (SELECT {KEY_COLUMNS} FROM {replace_nan_with_null("bankraw")} UNION ALL SELECT {KEY_COLUMNS} FROM {ACCEPTED_BANK_LINES}
          UNION ALL SELECT {KEY_COLUMNS} FROM {_BANK_BATCHES})
    GROUP BY {KEY_COLUMNS}"""

CLIENT_AFTER_BATCHES = f"""
    SELECT row_number() OVER (ORDER BY id) AS position, {CLIENT_COLUMNS}
    FROM {upsert_lines("clientraw", _CLIENT_BATCHES, CLIENT_COLUMNS, _ORDER)}"""

CLIENT_AS_OF_TIMESTAMP = f"""
    WITH earlier AS (
        SELECT *, max(received_at) OVER (PARTITION BY batch_id) AS batch_time FROM {_CLIENT_BATCHES}
        QUALIFY batch_time < TIMESTAMP '2024-11-15 00:00:00'
    )
    SELECT row_number() OVER (ORDER BY id) AS position, {CLIENT_COLUMNS}
    FROM {upsert_lines("clientraw", "earlier", CLIENT_COLUMNS, f"batch_time, {_ORDER}")}"""

TABLE_COLUMNS = """
    WITH ledger(table_name, further, row_count) AS (
        VALUES ('bankraw', [], (SELECT count(*) FROM bankraw)),
               ('bankrawstg', [], 0),
               ('clientraw', ['counterpart_coding', 'talos_name'], (SELECT count(*) FROM clientraw)),
               ('clientrawstg', ['counterpart_coding', 'talos_name'], (SELECT count(*) FROM clientrawstg)),
               ('clientprocessed', ['coding', 'entity', 'name'], 0),
               ('clientprocessedstg', ['coding', 'entity', 'name'], 0)
    ), listed AS (
        SELECT table_name, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name, row_count
        FROM (SELECT *, ['id', 'date', 'description', 'amount'] || further AS names FROM ledger)
    )
    SELECT table_name, position, column_name,
           CASE column_name WHEN 'id' THEN 'bigint' WHEN 'amount' THEN 'double' ELSE 'string' END AS data_type,
           position <= if(table_name LIKE '%processed%', 2, 3) AS required, row_count
    FROM listed"""

STAGING_AFTER_COPY = """
    SELECT * FROM clientrawstg
    UNION ALL SELECT * FROM clientraw WHERE NOT EXISTS (SELECT 1 FROM clientraw JOIN clientrawstg USING (id))"""

RENUMBERED_BANK_ROWS = f"""
    SELECT b.id AS old_id, max(b.id) OVER () + row_number() OVER (ORDER BY b.id) AS id, {KEY_COLUMNS} FROM bankraw b"""

PROCESSED_CLIENT_ROWS = f"""
    SELECT row_number() OVER (ORDER BY c.id) AS id, date, nullif(nullif(description, 'nan'), '') AS description,
           amount, nullif(nullif(counterpart_coding, 'nan'), '') AS coding, NULL::VARCHAR AS entity,
           nullif(nullif(talos_name, 'nan'), '') AS name
    FROM {select_latest_rows("clientraw")} c WHERE length(date) >= 10"""

_ARRIVALS_WITH_LINEAGE = f"""(
    SELECT 0 AS part, id AS stored_id, {CLIENT_COLUMNS}, false AS withdrawn FROM clientraw
    UNION ALL BY NAME
    SELECT 1 AS part, {_ORDER}, {CLIENT_COLUMNS},
           (max(received_at) OVER (PARTITION BY batch_id))::DATE BETWEEN '2024-10-15' AND '2024-10-31' AS withdrawn
    FROM {_CLIENT_BATCHES})"""

CLIENT_AFTER_WITHDRAWAL = f"""
    WITH arrivals AS (SELECT *, row_number() OVER (ORDER BY part, stored_id, {_ORDER}) AS id FROM {_ARRIVALS_WITH_LINEAGE})
    SELECT stored_id, {_ORDER}, {CLIENT_COLUMNS}, id NOT IN (SELECT id FROM {select_latest_rows("arrivals")}) AS restored
    FROM {select_latest_rows("(SELECT * FROM arrivals WHERE NOT withdrawn)")}"""

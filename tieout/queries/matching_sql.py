"""DuckDB SQL reference queries for matching and reconciliation."""

from __future__ import annotations

from tieout.queries.loading_sql import BANK_AFTER_SHEETS, CLIENT_AFTER_SHEETS
from tieout.queries.shared_sql import (
    BANK_LINES,
    CLIENT_LINES,
    KEY_COLUMNS,
    filter_accepted_batches,
    union_sides,
    select_latest_rows,
    select_valid_lines,
)

_LINES = union_sides(BANK_LINES, CLIENT_LINES)


def _match_by_rank(lines: str, join_keys: str) -> str:
    """Build SQL that adds ``partner``: the id of the other side's line with the same join keys and rank, or NULL."""
    join_condition = " AND ".join(
        f"own.{key} = other.{key}" for key in join_keys.split(", ")
    )
    return f"""(
        WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY side, {join_keys} ORDER BY id) AS k FROM {lines})
        SELECT own.* EXCLUDE (k), other.id AS partner
        FROM ranked own LEFT JOIN ranked other ON {join_condition} AND own.k = other.k AND own.side != other.side)"""


def _sum_cents_where(condition: str) -> str:
    return f"coalesce(sum(cents) FILTER ({condition}), 0)::BIGINT"


_LOADED_LINES = union_sides(
    select_valid_lines(f"({BANK_AFTER_SHEETS})"),
    select_valid_lines(f"({CLIENT_AFTER_SHEETS})"),
)

MONTHLY_RECONCILIATION = f"""
    SELECT date[:7] AS month, count(partner) // 2 AS pairs,
           count(*) FILTER (partner IS NULL AND side = 'bank') AS bank_open,
           count(*) FILTER (partner IS NULL AND side = 'client') AS client_open,
           {_sum_cents_where("partner IS NULL AND side = 'bank'")} AS bank_open_cents,
           {_sum_cents_where("partner IS NULL AND side = 'client'")} AS client_open_cents
    FROM {_match_by_rank(_LOADED_LINES, "date, cents")} GROUP BY month"""

EXACT_MATCHES = f"""
    SELECT b.id AS bank_id, c.id AS client_id,
           CASE WHEN c.id IS NULL THEN 'bank_only' WHEN b.id IS NULL THEN 'client_only' ELSE 'matched' END AS status,
           {KEY_COLUMNS}, counterpart_coding, talos_name
    FROM {select_latest_rows("bankraw")} b FULL JOIN {select_latest_rows("clientraw")} c USING ({KEY_COLUMNS})"""

MULTI_PASS_MATCHES = rf"""
    WITH open0 AS (SELECT *, nullif(regexp_extract(description, '\d{{7,}}'), '') AS ref FROM {_LINES}),
         pass1 AS {_match_by_rank("open0", "date, description, cents")},
         open1 AS (SELECT * EXCLUDE (partner) FROM pass1 WHERE partner IS NULL),
         pass2 AS {_match_by_rank("open1", "ref, cents")},
         open2 AS (SELECT * EXCLUDE (partner) FROM pass2 WHERE partner IS NULL),
         pass3 AS {_match_by_rank("open2", "date, cents")}
    SELECT id AS bank_id, partner AS client_id, match_pass, cents
    FROM (SELECT 1 AS match_pass, * FROM pass1 UNION ALL SELECT 2, * FROM pass2 UNION ALL SELECT 3, * FROM pass3)
    WHERE side = 'bank' AND partner IS NOT NULL
    UNION ALL
    SELECT if(side = 'bank', id, NULL), if(side = 'client', id, NULL), NULL, cents FROM pass3 WHERE partner IS NULL"""


def _match_in_passes(lines: str, extra_join_keys: str = "") -> str:
    """Build SQL that runs the three matching passes and adds ``ref`` and ``partner`` (NULL if unmatched)."""
    return rf"""(
        WITH open0 AS MATERIALIZED (SELECT *, nullif(regexp_extract(description, '\d{{7,}}'), '') AS ref FROM {lines}),
             pass1 AS MATERIALIZED {_match_by_rank("open0", f"date, description, cents{extra_join_keys}")},
             open1 AS (SELECT * EXCLUDE (partner) FROM pass1 WHERE partner IS NULL),
             pass2 AS MATERIALIZED {_match_by_rank("open1", f"ref, cents{extra_join_keys}")},
             open2 AS (SELECT * EXCLUDE (partner) FROM pass2 WHERE partner IS NULL)
        SELECT * FROM pass1 WHERE partner IS NOT NULL UNION ALL SELECT * FROM pass2 WHERE partner IS NOT NULL
        UNION ALL SELECT * FROM {_match_by_rank("open2", f"date, cents{extra_join_keys}")})"""


MONTH_END_STATEMENT = f"""
    WITH paired AS MATERIALIZED {_match_in_passes(_LINES)}, lines AS (
        SELECT own.side, own.cents, own.date[:7] AS own_month, other.date[:7] AS partner_month
        FROM paired own LEFT JOIN paired other ON own.partner = other.id AND own.side != other.side
    )
    SELECT month, {_sum_cents_where("side = 'bank'")} AS bank_balance, {_sum_cents_where("side = 'client'")} AS client_balance,
           {_sum_cents_where("side = 'bank' AND partner_month > month")} AS bank_transit,
           {_sum_cents_where("side = 'client' AND partner_month > month")} AS client_transit,
           {_sum_cents_where("side = 'bank' AND partner_month IS NULL")} AS bank_unmatched,
           {_sum_cents_where("side = 'client' AND partner_month IS NULL")} AS client_unmatched,
           count(*) FILTER (coalesce(partner_month > month, true)) AS open_lines,
           count(*) FILTER (coalesce(partner_month > month, true) AND own_month = month) AS raised,
           count(*) FILTER (partner_month = month AND own_month < month) AS cleared
    FROM (SELECT DISTINCT own_month AS month FROM lines) JOIN lines ON own_month <= month GROUP BY month"""


def _number_lines_by_arrival(side: str) -> str:
    """Build SQL that assigns a side's lines an ``id`` in arrival order and tags each with the run that added it."""
    batches = f"""(
        SELECT *, if(max(received_at) OVER (PARTITION BY batch_id) < '2024-11-15', 2, 3) AS added_run
        FROM {filter_accepted_batches(f"{side}_batches")})"""
    order_by = "ORDER BY added_run, stored_id, batch_id, row_pos"
    return f"""(
        SELECT row_number() OVER ({order_by}) AS id, date, description, cents, added_run
        FROM (SELECT * FROM (SELECT *, id AS stored_id, 1 AS added_run FROM {select_valid_lines(select_latest_rows(f"{side}raw"))}
                             UNION ALL BY NAME SELECT * FROM {select_valid_lines(batches)})
              QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} {order_by}) = 1))"""


def _build_matching_run(run_number: int) -> str:
    carried_forward = f"UNION ALL SELECT * EXCLUDE (ref, partner) FROM run{run_number - 1} WHERE partner IS NULL"
    return _match_in_passes(
        f"(SELECT * FROM arrivals WHERE added_run = {run_number} {carried_forward if run_number > 1 else ''})"
    )


LINES_AFTER_THREE_RUNS = f"""
    WITH arrivals AS MATERIALIZED {union_sides(_number_lines_by_arrival("bank"), _number_lines_by_arrival("client"))},
         run1 AS MATERIALIZED {_build_matching_run(1)}, run2 AS MATERIALIZED {_build_matching_run(2)}, run3 AS {_build_matching_run(3)}
    SELECT side, id AS line_no, date, description, cents, added_run,
           if(partner IS NULL, NULL, run) AS paired_run, partner AS partner_no
    FROM (SELECT 1 AS run, * FROM run1 UNION ALL SELECT 2, * FROM run2 UNION ALL SELECT 3, * FROM run3)
    WHERE partner IS NOT NULL OR run = 3"""


def _select_latest_account_lines(side: str) -> str:
    is_latest = f"id = max(id) OVER (PARTITION BY account_id, {KEY_COLUMNS})"
    return select_valid_lines(
        f"(SELECT * FROM account_{side}_lines QUALIFY {is_latest})"
    )


ACCOUNT_LINE_STATUSES = f"""
    WITH within_account AS MATERIALIZED
             {_match_in_passes(union_sides(_select_latest_account_lines("bank"), _select_latest_account_lines("client")), ", account_id")},
         unmatched AS (
             SELECT * EXCLUDE (partner), if(trim(ref, '0') != '', ref, NULL) AS invoice
             FROM within_account WHERE partner IS NULL
         ),
         across AS MATERIALIZED {_match_by_rank("unmatched", "invoice, cents")},
         bare AS (SELECT * FROM across WHERE side = 'bank' AND ref IS NULL AND cents != 0),
         candidates AS MATERIALIZED (
             SELECT a.id, if(count(*) = 1, min(b.id), NULL) AS sole
             FROM bare a JOIN bare b ON a.cents = -b.cents AND a.account_id != b.account_id AND abs(a.day - b.day) <= 3
             GROUP BY a.id
         )
    SELECT side, id, account_id, cents, 'matched' AS status, partner AS partner_id
    FROM within_account WHERE partner IS NOT NULL
    UNION ALL
    SELECT side, across.id, account_id, cents,
           CASE WHEN partner IS NOT NULL THEN 'wrong_account' WHEN other.id IS NOT NULL THEN 'transfer'
                WHEN own.id IS NOT NULL THEN 'possible_transfer' ELSE 'open' END,
           coalesce(partner, other.id)
    FROM across LEFT JOIN candidates own ON own.id = if(side = 'bank', across.id, NULL)
                LEFT JOIN candidates other ON other.id = own.sole AND other.sole = own.id"""

AMOUNT_BREAKS = f"""
    WITH remaining AS (
        SELECT * FROM {_LINES} WHERE description NOT IN ('', 'nan')
        QUALIFY count(DISTINCT side) OVER (PARTITION BY date, description, cents) = 1
    ), alone AS (SELECT * FROM remaining QUALIFY count(*) OVER (PARTITION BY side, date, description) = 1)
    SELECT b.id AS bank_id, c.id AS client_id, date, description, b.cents AS bank_cents, c.cents AS client_cents,
           c.cents - b.cents AS diff_cents, b.cents = -c.cents AS sign_flipped
    FROM alone b JOIN alone c USING (date, description) WHERE b.side = 'bank' AND c.side = 'client'"""

REVERSAL_PAIRS = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY description, cents ORDER BY day, id) AS k
        FROM {BANK_LINES} WHERE description NOT IN ('', 'nan')
    )
    SELECT p.id AS positive_id, n.id AS negative_id, p.cents, abs(p.day - n.day)::INT AS days_apart
    FROM ranked p JOIN ranked n ON p.description = n.description AND p.cents = -n.cents AND p.k = n.k
    WHERE p.cents > 0 AND days_apart <= 30"""

NEAREST_DATE_MATCHES = f"""
    SELECT b.id AS bank_id, c.id AS client_id, (c.day - b.day)::INT AS day_gap,
           count(c.id) OVER (PARTITION BY b.id) AS candidates
    FROM {BANK_LINES} b LEFT JOIN {CLIENT_LINES} c ON b.cents = c.cents AND c.day BETWEEN b.day - 5 AND b.day + 5
    QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY abs(c.day - b.day), c.day, c.id) = 1"""

GROUPED_PAYMENTS = f"""
    WITH sums AS (
        SELECT date, day, talos_name, count(*) AS line_count, sum(cents)::BIGINT AS total FROM {CLIENT_LINES}
        WHERE talos_name NOT IN ('', 'nan') GROUP BY date, day, talos_name HAVING line_count > 1 AND total != 0
    )
    SELECT s.date, talos_name, line_count, total AS cents,
           first(b.id ORDER BY abs(b.day - s.day), b.id) AS bank_id, count(*) AS candidates
    FROM sums s JOIN {BANK_LINES} b ON b.cents = total AND abs(b.day - s.day) <= 5
    GROUP BY s.date, talos_name, line_count, total"""

SIMILAR_TEXT_MATCHES = rf"""
    WITH worded AS (
        SELECT *, list_distinct(list_transform(regexp_extract_all(description, '[\pL\pN]+'), lambda w: lower(w)))
               AS words
        FROM {_LINES} WHERE description != 'nan'
    )
    SELECT b.id AS bank_id, c.id AS client_id,
           len(list_intersect(b.words, c.words)) / greatest(1, list_unique(b.words || c.words)) AS similarity
    FROM worded b JOIN worded c ON b.cents = c.cents AND abs(b.day - c.day) <= 5
    WHERE b.side = 'bank' AND c.side = 'client' AND similarity >= 0.25
    QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY similarity DESC, abs(b.day - c.day), c.id) = 1"""

DAILY_BALANCES = f"""
    SELECT *, bank_balance - client_balance AS gap_cents
    FROM (SELECT *, (sum(bank_cents) OVER (ORDER BY date))::BIGINT AS bank_balance,
                 (sum(client_cents) OVER (ORDER BY date))::BIGINT AS client_balance
          FROM (SELECT date, {_sum_cents_where("side = 'bank'")} AS bank_cents, {_sum_cents_where("side = 'client'")} AS client_cents
                FROM {_LINES} GROUP BY date))"""

OPEN_LINE_AGES = f"""
    SELECT side, CASE WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
                      WHEN age <= 90 THEN '61-90' ELSE 'over_90' END AS bucket,
           count(*) AS line_count, {_sum_cents_where("cents > 0")} AS in_cents, {_sum_cents_where("cents < 0")} AS out_cents,
           min(date) AS oldest_date
    FROM (SELECT *, DATE '2024-10-31' - day AS age FROM {_match_by_rank(_LINES, "date, cents")} WHERE partner IS NULL)
    GROUP BY side, bucket"""

INVOICE_GROUPS = rf"""
    WITH RECURSIVE cited AS (
        SELECT side, cents, regexp_extract_all(description, '\d{{7,}}') AS refs FROM {_LINES}
    ), stars AS (SELECT DISTINCT refs[1] AS ref, unnest(refs) AS other FROM cited),
    links AS (SELECT * FROM (SELECT ref, other FROM stars UNION SELECT other, ref FROM stars)),
    reach AS (
        SELECT ref, ref AS other FROM links
        UNION SELECT reach.ref, links.other FROM reach JOIN links ON reach.other = links.ref
    ), named AS (SELECT ref, min(other) AS group_ref, count(DISTINCT other) AS ref_count FROM reach GROUP BY ref)
    SELECT group_ref, ref_count, count(*) FILTER (side = 'bank') AS bank_lines,
           count(*) FILTER (side = 'client') AS client_lines,
           {_sum_cents_where("side = 'bank'")} AS bank_cents, {_sum_cents_where("side = 'client'")} AS client_cents,
           bank_lines > 0 AND client_lines > 0 AND bank_cents = client_cents AS balanced
    FROM cited JOIN named ON refs[1] = ref GROUP BY group_ref, ref_count"""

NAME_CLUSTERS = r"""
    WITH RECURSIVE names AS (
        SELECT talos_name, count(*) AS row_count, regexp_replace(lower(talos_name), '[^\pL\pN]', '', 'g') AS fold
        FROM clientraw WHERE talos_name != 'nan' AND fold != '' GROUP BY talos_name
    ), shortened AS (
        SELECT DISTINCT fold, place, fold[:place - 1] || fold[place + 1:] AS rest
        FROM (SELECT fold, unnest(range(1, length(fold) + 1)) AS place FROM names)
    ), links AS (
        SELECT * FROM (
            SELECT a.fold, b.fold AS other FROM shortened a JOIN shortened b USING (place, rest)
            UNION SELECT s.fold, rest FROM shortened s JOIN names ON names.fold = rest
            UNION SELECT rest, s.fold FROM shortened s JOIN names ON names.fold = rest)
    ), reach AS (
        SELECT fold, fold AS other FROM names
        UNION SELECT reach.fold, links.other FROM reach JOIN links ON reach.other = links.fold
    )
    SELECT talos_name, row_count,
           first_value(talos_name) OVER (PARTITION BY cluster ORDER BY row_count DESC, talos_name) AS canonical,
           count(*) OVER (PARTITION BY cluster) AS cluster_size
    FROM names JOIN (SELECT fold, min(other) AS cluster FROM reach GROUP BY fold) USING (fold)"""

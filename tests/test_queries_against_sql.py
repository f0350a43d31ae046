"""Test every query that can be expressed in plain SQL against its DuckDB reference result."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import difference, has_negative_zero, connect_duckdb, write_tables
from tieout.queries import (
    auditing,
    auditing_sql,
    cleaning,
    cleaning_sql,
    closing,
    closing_sql,
    loading,
    loading_sql,
    matching,
    matching_sql,
    merging,
    merging_sql,
    streaming,
    streaming_sql,
)

SQL_BY_QUERY = {
    loading.bank_load: loading_sql.BANK_AFTER_SHEETS,
    loading.client_load: loading_sql.CLIENT_AFTER_SHEETS,
    loading.bank_load_legacy: loading_sql.BANK_AFTER_LEGACY_SHEETS,
    loading.client_load_legacy: loading_sql.CLIENT_AFTER_LEGACY_SHEETS,
    loading.bank_load_day_first: loading_sql.BANK_AFTER_DAY_FIRST_SHEETS,
    loading.bank_load_named_columns: loading_sql.BANK_AFTER_HEADER_MAPPED_SHEETS,
    loading.quarantine_load: loading_sql.ROW_OUTCOMES,
    cleaning.bank_section_bounds: cleaning_sql.SECTION_BOUNDS,
    cleaning.normalize_headers: cleaning_sql.HEADER_NAMES,
    cleaning.normalize_dates: cleaning_sql.DATES,
    cleaning.parse_amounts: cleaning_sql.AMOUNTS,
    cleaning.parse_amounts_strict: cleaning_sql.PLAIN_AMOUNTS,
    cleaning.column_format_dates: cleaning_sql.LEGACY_DATES,
    cleaning.validate_bank_rows: cleaning_sql.CLEANED_BANK_ROWS,
    cleaning.validate_client_rows: cleaning_sql.CLEANED_CLIENT_ROWS,
    cleaning.sheet_load_report: cleaning_sql.SHEET_VALIDATION_RESULTS,
    cleaning.section_total_check: cleaning_sql.SECTION_TOTALS,
    cleaning.legacy_rules_diff: cleaning_sql.RULE_DIFFERENCES,
    cleaning.ambiguous_date_sheets: cleaning_sql.DATE_ORDER_EVIDENCE,
    cleaning.header_drift: cleaning_sql.HEADER_DRIFT,
    cleaning.resent_sheets: cleaning_sql.DUPLICATE_SHEETS,
    cleaning.similar_sheets: cleaning_sql.SIMILAR_SHEETS,
    cleaning.open_line_history: cleaning_sql.OPEN_LINE_HISTORY,
    merging.keep_latest_bank: merging_sql.LATEST_BANK_ROWS,
    merging.keep_latest_client: merging_sql.LATEST_CLIENT_ROWS,
    merging.keep_latest_nulls_equal: merging_sql.LATEST_BANK_ROWS_NULLS_EQUAL,
    merging.batch_constraint_check: merging_sql.BATCH_VALIDATION_RESULTS,
    merging.insert_if_absent: merging_sql.NEW_CLIENT_ROWS,
    merging.client_upsert_changes: merging_sql.CLIENT_CHANGES,
    merging.merge_touched_months: merging_sql.BANK_AFTER_MONTH_MERGE,
    merging.reload_twice: merging_sql.BANK_AFTER_TWO_LOADS,
    merging.concurrent_loads: merging_sql.KEY_COUNTS_AFTER_BOTH_LOADS,
    merging.resume_stopped_load: merging_sql.CLIENT_AFTER_BATCHES,
    merging.client_table_as_of: merging_sql.CLIENT_AS_OF_TIMESTAMP,
    merging.withdraw_batches: merging_sql.CLIENT_AFTER_WITHDRAWAL,
    merging.create_tables: merging_sql.TABLE_COLUMNS,
    merging.client_staging_copy: merging_sql.STAGING_AFTER_COPY,
    merging.compact_ids: merging_sql.RENUMBERED_BANK_ROWS,
    merging.build_client_processed: merging_sql.PROCESSED_CLIENT_ROWS,
    auditing.superseded_rows: auditing_sql.SUPERSEDED_ROWS,
    auditing.duplicate_keys: auditing_sql.DUPLICATE_KEYS,
    auditing.near_duplicate_lines: auditing_sql.NEAR_DUPLICATE_LINES,
    auditing.collapsed_lines: auditing_sql.INTRA_BATCH_DUPLICATES,
    auditing.coding_history: auditing_sql.CODING_VERSIONS,
    auditing.staging_diff: auditing_sql.STAGING_DIFFERENCES,
    auditing.load_history: auditing_sql.LOAD_HISTORY,
    auditing.coding_totals: auditing_sql.CODING_TOTALS,
    auditing.monthly_table_profile: auditing_sql.MONTHLY_PROFILE,
    auditing.unusual_amounts: auditing_sql.AMOUNT_OUTLIERS,
    matching.reconcile_sheets: matching_sql.MONTHLY_RECONCILIATION,
    matching.month_end_statement: matching_sql.MONTH_END_STATEMENT,
    matching.incremental_reconcile: matching_sql.LINES_AFTER_THREE_RUNS,
    matching.reconcile_accounts: matching_sql.ACCOUNT_LINE_STATUSES,
    matching.match_exact: matching_sql.EXACT_MATCHES,
    matching.match_in_passes: matching_sql.MULTI_PASS_MATCHES,
    matching.amount_breaks: matching_sql.AMOUNT_BREAKS,
    matching.reversal_pairs: matching_sql.REVERSAL_PAIRS,
    matching.match_nearest_date: matching_sql.NEAREST_DATE_MATCHES,
    matching.match_grouped_payments: matching_sql.GROUPED_PAYMENTS,
    matching.match_similar_text: matching_sql.SIMILAR_TEXT_MATCHES,
    matching.reference_groups: matching_sql.INVOICE_GROUPS,
    matching.name_clusters: matching_sql.NAME_CLUSTERS,
    matching.daily_balance_gap: matching_sql.DAILY_BALANCES,
    matching.unmatched_aging: matching_sql.OPEN_LINE_AGES,
    closing.duplicate_payments: closing_sql.DUPLICATE_PAYMENTS,
    closing.booking_lag: closing_sql.BOOKING_LAG,
    closing.restated_months: closing_sql.LATE_LINES_BY_MONTH,
    closing.overdue_accounts: closing_sql.OVERDUE_ACCOUNTS,
    closing.suspect_codings: closing_sql.CODING_OUTLIERS,
    streaming.stream_bank_merge: streaming_sql.MERGED_BANK_ROWS,
    streaming.stream_client_coding: streaming_sql.CURRENT_CODINGS,
    streaming.stream_new_keys: streaming_sql.NEW_BANK_KEYS,
    streaming.stream_arrival_counts: streaming_sql.DAILY_ARRIVALS,
    streaming.stream_match: streaming_sql.FEED_MATCHES,
}
# Queries that merge incoming data into a stored table.
LOAD_QUERIES = [
    *(query for query in SQL_BY_QUERY if query.__module__ == loading.__name__),
    merging.insert_if_absent,
    merging.client_upsert_changes,
    merging.merge_touched_months,
    merging.reload_twice,
    merging.concurrent_loads,
    merging.resume_stopped_load,
    merging.client_table_as_of,
    merging.withdraw_batches,
    matching.reconcile_sheets,
    matching.incremental_reconcile,
    streaming.stream_bank_merge,
]


def _submit_queries(session, data_dir: str, queries):
    """Yield a DuckDB connection to `data_dir` and a future per query. Small jobs mostly wait, so run them concurrently."""

    def run_query(query):
        return query(session, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    yield connect_duckdb(data_dir), {
        query: pool.submit(run_query, query) for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def runs_without_deliveries(spark, tmp_path_factory):
    stored_tables = {
        f"{side}raw": EdgeCaseTableGenerator(3).stored_rows(side, 200)
        for side in ("bank", "client")
    }
    yield from _submit_queries(
        spark,
        write_tables(tmp_path_factory.mktemp("undelivered"), **stored_tables),
        LOAD_QUERIES,
    )


@pytest.mark.parametrize("query", LOAD_QUERIES, ids=lambda query: query.__name__)
def test_empty_load_into_populated_tables_matches_reference_sql(
    runs_without_deliveries, query
):
    connection, futures = runs_without_deliveries
    assert (
        difference(
            futures[query].result(),
            connection.sql(SQL_BY_QUERY[query]).to_arrow_table(),
        )
        is None
    )


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, strained_spark, sample_dir, awkward_dir, tmp_path_factory):
    session, data_dir = {
        "sample": (spark, sample_dir),
        "awkward": (strained_spark, awkward_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }[request.param]
    yield from _submit_queries(session, data_dir, SQL_BY_QUERY)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(runs, query):
    connection, futures = runs
    expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert difference(futures[query].result(), expected) is None


@pytest.mark.parametrize(
    "query",
    [
        auditing.duplicate_keys,
        auditing.staging_diff,
        cleaning.open_line_history,
        merging.concurrent_loads,
        streaming.stream_client_coding,
        streaming.stream_new_keys,
        streaming.stream_match,
    ],
)
def test_negative_zero_is_normalized_in_keys(runs, query):
    _, futures = runs
    assert not has_negative_zero(futures[query].result())

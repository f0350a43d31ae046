"""Check the physical plans of the main jobs for operators that do not scale to large tables."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import write_files
from tieout.operators import intake
from tieout.operators.layouts import bank_layouts, client_layouts
from tieout.queries import auditing, cleaning, loading, matching, merging
from tieout.sources.csv_exports import read_exports
from tieout.sources.files import Inbox
from tieout.sources.tables import read_table
from tieout.sources.workbooks import read_workbooks

# A single-partition shuffle is allowed only when its input is a partial aggregate.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|Broadcast|BatchEvalPython|Exchange SinglePartition.*\n(?!.*partial_)"
)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        loading.bank_load,
        loading.client_load_legacy,
        cleaning.similar_sheets,
        auditing.coding_history,
        auditing.load_history,
        matching.match_nearest_date,
        matching.daily_balance_gap,
        matching.match_one_to_one,
        matching.match_similar_text,
        matching.match_payment_subsets,
        matching.month_end_statement,
        matching.reconcile_accounts,
    ],
)
def test_no_cross_join_unbounded_broadcast_or_single_partition(
    strained_spark, awkward_dir, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(explain_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    monkeypatch.setattr(intake, "BROADCAST_ROWS", 10)
    result_df = query(strained_spark, awkward_dir)
    assert (
        UNSCALABLE_PLAN_PATTERN.findall("".join([*plans, explain_plan(result_df)]))
        == []
    )


@pytest.mark.parametrize("read", [read_exports, read_workbooks])
def test_files_are_decoded_without_shuffle(strained_spark, tmp_path, read):
    df = read(strained_spark, Inbox(write_files(tmp_path / "inbox", {"1": b"a"})))
    assert re.findall(r"\w*Exchange", explain_plan(df)) == ["BroadcastExchange"]


@pytest.mark.parametrize(
    "layouts, table",
    [(bank_layouts, "bank_sheet_rows"), (client_layouts, "client_sheet_rows")],
)
def test_layout_detection_uses_one_scan_and_no_join(spark, sample_dir, layouts, table):
    plan = explain_plan(layouts(read_table(spark, sample_dir, table)))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_unscalable_plan_pattern_detects_unpartitioned_window(strained_spark):
    assert UNSCALABLE_PLAN_PATTERN.search(
        explain_plan(
            strained_spark.range(100).selectExpr("row_number() OVER (ORDER BY -id)")
        )
    )


@pytest.mark.parametrize(
    "query",
    [merging.keep_latest_bank, merging.keep_latest_client, matching.match_exact],
)
def test_duplicates_are_partially_aggregated_before_single_shuffle(
    spark, sample_dir, query
):
    _, map_side_plan = explain_plan(query(spark, sample_dir)).split("Exchange")
    assert "partial_" in map_side_plan


@pytest.mark.parametrize(
    "query",
    [cleaning.normalize_dates, cleaning.parse_amounts, cleaning.normalize_headers],
)
def test_cell_rules_push_down_filters_and_avoid_shuffles_and_python_udfs(
    spark, sample_dir, query
):
    plan = explain_plan(query(spark, sample_dir))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert re.search(r"PushedFilters: \[.*row_pos,0", plan)

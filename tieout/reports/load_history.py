"""Dry-run report of how each batch would change a table if the batches were loaded sequentially."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from tieout.functions.amounts import normalize_amount_key
from tieout.operators.batches import batch_intake
from tieout.operators.numbering import running_totals
from tieout.schemas import LINE_KEY
from tieout.storage.scratch import materialize


def _count_net_new_rows(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the net new rows per batch. Stored rows are counted under a null batch id.

    Each key is attributed to the first batch that contains it; a line with a null amount always adds a row.
    """
    rows = stored.unionByName(lines, allowMissingColumns=True).withColumn(
        "amount", normalize_amount_key("amount")
    )
    null_amount_key = expr("if(amount IS NULL, struct(id, batch_id, row_pos), NULL)")
    keys = rows.groupBy(*LINE_KEY, null_amount_key).agg(
        expr("if(count(id) > 0, NULL, min(batch_id)) AS batch_id")
    )
    return keys.groupBy("batch_id").agg(count("*").alias("brought"))


def build_load_history(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Report the rows inserted and removed by each accepted batch, and the resulting row count and id range."""
    intake = batch_intake(batches)
    intake = replace(intake, verdicts=materialize(intake.verdicts))
    net_new_counts = materialize(_count_net_new_rows(stored, intake.accepted_lines()))
    accepted = intake.verdicts.filter("accepted").select("batch_id", "inserted")
    loads = accepted.join(net_new_counts, "batch_id", "left").fillna(0, "brought")

    stored_count, last_stored_id = stored.selectExpr(
        "count(*)", "coalesce(max(id), 0)"
    ).collect()[0]
    distinct_stored_count = (
        net_new_counts.filter("batch_id IS NULL")
        .selectExpr("coalesce(sum(brought), 0)")
        .collect()[0][0]
    )
    with_growth = running_totals(loads, ["batch_id"], growth="brought")
    with_row_counts = with_growth.withColumn(
        "table_rows", col("growth") + distinct_stored_count
    )
    # Every load renumbers the whole table, so it consumes one id per table row.
    with_ids_used = running_totals(with_row_counts, ["batch_id"], ids_used="table_rows")

    is_first_load = col("ids_used") == col("table_rows")
    stored_duplicates = when(
        is_first_load, stored_count - distinct_stored_count
    ).otherwise(0)
    last_id = col("ids_used") + last_stored_id
    return with_ids_used.select(
        "batch_id",
        "inserted",
        (col("inserted") - col("brought") + stored_duplicates).alias("removed"),
        "table_rows",
        (last_id - col("table_rows") + 1).alias("first_id"),
        last_id.alias("last_id"),
    )

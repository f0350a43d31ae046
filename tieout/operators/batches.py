"""Validate cleaned batches against table constraints. A single invalid date rejects the whole batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, isnull

from tieout.functions.amounts import nan_to_null
from tieout.functions.dates import is_storable_date
from tieout.operators.intake import BAD_DATE, OK, Intake
from tieout.operators.skew import extent

BATCH_ORDER = ("batch_id", "row_pos")


def deduplicate_batch_rows(rows: DataFrame) -> DataFrame:
    """Convert NaN amounts to null and deduplicate batch rows. Redelivered rows are exact duplicates."""
    return rows.withColumn("amount", nan_to_null("amount")).distinct()


def validate_batches(batches: DataFrame) -> DataFrame:
    """Return one row per batch: row, invalid date and null amount counts, completion time and acceptance flag."""
    row_checks = batches.groupBy(*BATCH_ORDER).agg(
        bool_or(~is_storable_date("date")).alias("bad"),
        bool_or(isnull(nan_to_null("amount"))).alias("no_amount"),
        F.max("received_at").alias("received_at"),
    )
    return row_checks.groupBy("batch_id").agg(
        expr("count(*) AS row_count"),
        expr("count_if(bad) AS bad_dates"),
        expr("min(row_pos) FILTER (WHERE bad) AS first_bad_pos"),
        expr("count_if(no_amount) AS null_amounts"),
        expr("count_if(bad) = 0 AS accepted"),
        expr("max(received_at) AS batch_time"),
        *extent(),
    )


def batch_intake(batches: DataFrame, by_receipt: bool = False) -> Intake:
    """Prepare batches for loading in id order, or by their last row's arrival time if ``by_receipt`` is set."""
    validation_results = validate_batches(batches).selectExpr(
        "*",
        f"if(accepted, '{OK}', '{BAD_DATE}') AS status",
        "if(accepted, row_count, 0) AS inserted",
    )
    return Intake(
        "batch",
        "batch_id",
        batches.drop("received_at"),
        validation_results,
        ("batch_time",) if by_receipt else (),
    )

"""Daily balance gaps and aging of unmatched bank and client lines. Neither requires line-level matching."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    expr,
    lit,
    unix_date,
    when,
)

from tieout.operators.numbering import running_totals
from tieout.operators.sides import (
    SIDES,
    union_sides,
    sum_cents_where,
    current_lines,
    is_side,
)

# Maximum age in days (inclusive) for each bucket; anything older is 'over_90'.
AGE_BUCKETS = (("future", -1), ("0-30", 30), ("31-60", 60), ("61-90", 90))


def daily_balance_gap(bank: DataFrame, client: DataFrame) -> DataFrame:
    """Return each side's net movement and running balance, and the balance gap, for every day with activity."""
    lines = union_sides(current_lines(bank), current_lines(client))
    daily_totals = lines.groupBy("date").agg(
        *(sum_cents_where(is_side(side)).alias(f"{side}_cents") for side in SIDES)
    )
    balances = running_totals(
        daily_totals, ["date"], bank_balance="bank_cents", client_balance="client_cents"
    )
    return balances.withColumn("gap_cents", col("bank_balance") - col("client_balance"))


def unmatched_aging(
    bank: DataFrame, client: DataFrame, closing_date: date
) -> DataFrame:
    """Summarize lines left unmatched on date and amount, by side and age bucket as of the closing date."""
    lines = union_sides(current_lines(bank), current_lines(client))
    net_counts = lines.groupBy("day", "cents").agg(
        expr("sum(if(side = 'bank', 1, -1)) AS surplus")
    )
    age = unix_date(lit(closing_date.isoformat()).cast("date")) - col("day")
    bucket = coalesce(
        *(when(age <= max_age, name) for name, max_age in AGE_BUCKETS), lit("over_90")
    )
    return (
        net_counts.filter("surplus != 0")
        .withColumn("cents", expr("cents * abs(surplus)"))
        .groupBy(
            expr("if(surplus > 0, 'bank', 'client') AS side"), bucket.alias("bucket")
        )
        .agg(
            F.sum(F.abs("surplus")).alias("line_count"),
            sum_cents_where(col("cents") > 0).alias("in_cents"),
            sum_cents_where(col("cents") < 0).alias("out_cents"),
            date_from_unix_date(F.min("day")).cast("string").alias("oldest_date"),
        )
    )

"""Match rows from two sides one-to-one without a Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
)

from tieout.operators.sides import SIDES, is_side
from tieout.operators.skew import KeySkew
from tieout.operators.windows import apply_window_functions, running_sum
from tieout.session import get_task_count
from tieout.storage.scratch import materialize

# Approximate maximum lines per task for multi-pass matching. Sorting more would spill to disk on every pass.
TASK_LINES = 500_000


def pair_in_order(
    lines: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("id",),
    carry: Sequence[str] = (),
    sides: tuple[str, str] = SIDES,
) -> DataFrame:
    """Within each group, pair the k-th line of one ``side`` with the k-th of the other.

    Returns one row per pair or unpaired line: the keys, and for each side its ``id`` and the ``carry`` columns,
    prefixed with the side's name and null where it has no line. ``lines`` should be materialised.
    """
    running_counts = {
        f"_{side}_so_far": running_sum(is_side(side).cast("int")) for side in sides
    }
    ranked_df = apply_window_functions(
        lines, KeySkew.measure(lines, keys), order, **running_counts
    )
    rank = expr(
        f"if(side = '{sides[0]}', _{sides[0]}_so_far, _{sides[1]}_so_far) AS _rank"
    )
    agg_exprs = [
        expr(f"max(if(side = '{side}', {name}, NULL)) AS {side}_{name}")
        for side in sides
        for name in ("id", *carry)
    ]
    return ranked_df.groupBy(*keys, rank).agg(*agg_exprs).drop("_rank")


def is_pair() -> Column:
    return expr("bank_id IS NOT NULL AND client_id IS NOT NULL")


def get_unpaired_lines(
    pairs_df: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Return the bank and client lines that `pair_in_order` left unpaired, in its input format."""
    value_exprs = (
        f"coalesce(bank_{name}, client_{name}) AS {name}" for name in ("id", *carry)
    )
    return pairs_df.filter(~is_pair()).selectExpr(
        "if(bank_id IS NULL, 'client', 'bank') AS side", *value_exprs, *keys
    )


def _with_partners(
    pairs_df: DataFrame,
    keys: Sequence[str],
    output_cols: Sequence[str],
    of_partner: Sequence[str],
) -> DataFrame:
    """Explode each pair from `pair_in_order` into two lines, each with the other in its ``partner`` struct."""

    def build_line_struct(side: str, names: Sequence[str]) -> Column:
        return struct(
            *(
                col(name if name in keys else f"{side}_{name}").alias(name)
                for name in ("id", *names)
            )
        )

    side_structs = (
        struct(
            lit(side).alias("side"),
            build_line_struct(side, output_cols).alias("line"),
            build_line_struct(other_side, of_partner).alias("partner"),
        )
        for side, other_side in (SIDES, SIDES[::-1])
    )
    return (
        pairs_df.filter(is_pair())
        .select(inline(array(*side_structs)))
        .select("side", "line.*", "partner")
    )


def _all_not_null(keys: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def _pair_with_shuffle_per_pass(
    lines: DataFrame,
    passes: Sequence[Sequence[str]],
    output_cols: Sequence[str],
    of_partner: Sequence[str],
) -> DataFrame:
    """Pair lines, reshuffling the unpaired ones on each pass so that groups of any size are split across tasks."""
    paired_dfs = []
    for pass_number, keys in enumerate(passes, start=1):
        carry = sorted(set(output_cols).union(*passes[pass_number:]).difference(keys))
        pairs_df = materialize(
            pair_in_order(lines.filter(_all_not_null(keys)), keys, carry=carry)
        )
        paired_dfs.append(
            _with_partners(pairs_df, keys, output_cols, of_partner).withColumn(
                "match_pass", lit(pass_number)
            )
        )
        unpaired_df = get_unpaired_lines(pairs_df, keys, carry)
        lines = unpaired_df.unionByName(
            lines.filter(~_all_not_null(keys)).select(*unpaired_df.columns)
        )
    remaining_df = lines.select("side", "id", *output_cols)
    return reduce(DataFrame.unionByName, paired_dfs).unionByName(
        remaining_df, allowMissingColumns=True
    )


def _shared_keys(passes: Sequence[Sequence[str]]) -> list[str]:
    return [key for key in passes[0] if all(key in keys for keys in passes)]


def _pair_within_partitions(
    lines: DataFrame,
    passes: Sequence[Sequence[str]],
    output_cols: Sequence[str],
    of_partner: Sequence[str],
) -> DataFrame:
    """Run all passes on lines already partitioned by the shared keys, so the windows need no further shuffle."""
    shared_keys = _shared_keys(passes)
    line_struct = struct("id", *of_partner)
    lines = lines.withColumns({"partner": lit(None), "match_pass": lit(None)})
    for pass_number, keys in enumerate(passes, start=1):
        partition_cols = [*dict.fromkeys([*shared_keys, *keys]), "_is_free"]
        rank = row_number().over(
            Window.partitionBy(*partition_cols, "side").orderBy("id")
        )
        pair_window = Window.partitionBy(*partition_cols, "_rank").orderBy("side")
        lines = (
            lines.withColumn("_is_free", isnull("partner") & _all_not_null(keys))
            .withColumn("_rank", rank)
            .withColumn("_line", line_struct)
            .withColumn(
                "_other",
                coalesce(
                    lead("_line").over(pair_window), lag("_line").over(pair_window)
                ),
            )
            .withColumn("partner", expr("if(_is_free, _other, partner)"))
            .withColumn(
                "match_pass",
                expr(f"if(_is_free AND _other IS NOT NULL, {pass_number}, match_pass)"),
            )
        )
    return lines.select("side", "id", *output_cols, "partner", "match_pass")


def pair_in_passes(
    lines: DataFrame,
    passes: Sequence[Sequence[str]],
    output_cols: Sequence[str],
    of_partner: Sequence[str] | None = None,
) -> DataFrame:
    """Pair lines like `pair_in_order`, one pass per key list. Each pass considers unpaired lines with non-null keys.

    Returns every line once, with ``side``, ``id`` and ``output_cols``. For paired lines, ``partner`` holds the other
    line's ``id`` and ``of_partner`` columns (default: ``output_cols``), and ``match_pass`` is the 1-based pass
    number. ``lines`` should be materialised, as should the result if it is read more than once.

    If all passes share a key, such as the amount, they run in a single shuffle. Only lines with hot keys too large
    for one task are reshuffled on each pass.
    """
    shared_keys = _shared_keys(passes)
    column_lists = (output_cols, output_cols if of_partner is None else of_partner)
    if not shared_keys:
        return _pair_with_shuffle_per_pass(lines, passes, *column_lists)
    keyed_df = lines.filter(_all_not_null(shared_keys))
    skew = KeySkew.measure(keyed_df, shared_keys)
    unskewed_df = keyed_df.filter(~skew.is_heavy) if skew.heavy else keyed_df
    num_partitions = skew.total_rows // TASK_LINES + 1
    partitioned_df = (
        unskewed_df.repartition(num_partitions, *shared_keys)
        if num_partitions > get_task_count(lines.sparkSession)
        else unskewed_df.repartition(*shared_keys)
    )
    result_df = _pair_within_partitions(partitioned_df, passes, *column_lists)
    if skew.heavy:
        result_df = result_df.unionByName(
            _pair_with_shuffle_per_pass(
                materialize(keyed_df.filter(skew.is_heavy)), passes, *column_lists
            )
        )
    return result_df.unionByName(
        lines.filter(~_all_not_null(shared_keys)).select("side", "id", *output_cols),
        allowMissingColumns=True,
    )


def day_bucket(day: str, tolerance: int) -> Column:
    """Return the bucket for a day number. Each bucket spans ``2 * tolerance + 1`` days."""
    return expr(f"floor(({day}) / {2 * tolerance + 1})")


def explode_nearby_day_buckets(day: str, tolerance: int) -> Column:
    """Explode a day into the one or two buckets within the tolerance, turning a range join into an equi-join."""
    first_bucket, last_bucket = (
        day_bucket(f"{day} {sign} {tolerance}", tolerance) for sign in "-+"
    )
    return explode(sequence(first_bucket, last_bucket))

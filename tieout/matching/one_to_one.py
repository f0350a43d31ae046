"""Greedy one-to-one matching of equal amounts: closest dates first, then by bank id, then by client id.

Same-day lines are paired by rank, which matches most lines and leaves each amount and day with one side only.
The remainder is order-dependent, because a bank line can match an earlier or a later day. An amount with few
unmatched lines is processed in one task. A skewed amount is processed one date gap at a time: its days form chains,
and short chains are again paired by rank. In a long chain each match depends on all previous ones, so it is
processed sequentially in bounded batches.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, pmod, when

from tieout.matching.lines import TOLERANCE_DAYS, prepare_match_lines
from tieout.operators.pairing import is_pair, pair_in_order, get_unpaired_lines
from tieout.operators.sides import is_side
from tieout.operators.skew import KeySkew, salted_join
from tieout.operators.tasks import map_groups, ship_with_tasks
from tieout.operators.windows import apply_window_functions, group_row_number
from tieout.storage.scratch import materialize

ship_with_tasks(__name__)

# Maximum number of lines per side that a task holds in memory at once.
TASK_LINES = 500_000

_PAIR_COLUMNS = ["bank_id", "client_id", "cents", "days_apart"]
_GREEDY_PAIRS_SCHEMA = (
    "bank_id bigint, client_id bigint, cents bigint, days_apart int, client_day int"
)


def _pair_greedily(lines: list[tuple], gaps: Sequence[int]) -> Iterator[tuple]:
    """Greedily pair lines of a single amount. The input must be sorted by id."""
    unmatched, client_queues = [], defaultdict(deque)
    for line in lines:
        (unmatched if line.side == "bank" else client_queues[line.day]).append(line)
    for gap in gaps if client_queues else ():
        bank_lines, unmatched = unmatched, []
        for bank in bank_lines:
            queues = [
                client_queues[day]
                for day in (bank.day - gap, bank.day + gap)
                if client_queues.get(day)
            ]
            client = (
                min(queues, key=lambda queue: queue[0].id).popleft() if queues else None
            )
            if client is None:
                unmatched.append(bank)
            else:
                yield bank.id, client.id, bank.cents, gap, client.day


def _pair_by_turns(
    lines: DataFrame, keys: Sequence[str], gaps: Sequence[int]
) -> DataFrame:
    """Run greedy pairing per group. Only groups with lines from both sides are sent to Python workers."""
    group_window = Window.partitionBy(*keys)
    has_both_sides = F.min("side").over(group_window) != F.max("side").over(
        group_window
    )
    pair_group = partial(_pair_greedily, gaps=gaps)
    return map_groups(
        lines.select("side", "id", "day", *keys),
        keys,
        ["id"],
        pair_group,
        _GREEDY_PAIRS_SCHEMA,
        where=has_both_sides,
    )


def _select_pairs(ranked: DataFrame, gap: int) -> DataFrame:
    return (
        ranked.filter(is_pair())
        .withColumn("days_apart", lit(gap))
        .select(_PAIR_COLUMNS)
    )


def _find_day_chains(days: DataFrame, gap: int) -> DataFrame:
    """Return the days that can pair at this gap, with the first day and ``length`` of their chain of alternating sides.

    Window partitions hold one row per day, so their size is bounded by the date range.
    """
    stride_window = Window.partitionBy("cents", pmod("day", lit(gap))).orderBy("day")
    continues_chain = (lag("day").over(stride_window) == col("day") - gap) & (
        lag("side").over(stride_window) != col("side")
    )
    with_start = days.withColumn(
        "start", when(continues_chain, None).otherwise(col("day"))
    )
    with_chain = with_start.withColumn(
        "chain", F.max("start").over(stride_window)
    ).drop("start")
    with_length = with_chain.withColumn(
        "length", count("*").over(Window.partitionBy("cents", "chain"))
    )
    return materialize(with_length.filter("length > 1").drop("side"))


def _rank_side_lines(
    lines: DataFrame, side: str, keys: list[str]
) -> tuple[DataFrame, KeySkew]:
    side_lines = lines.filter(is_side(side))
    skew = KeySkew.measure(side_lines, keys)
    return (
        materialize(
            apply_window_functions(side_lines, skew, ["id"], rank=group_row_number())
        ),
        skew,
    )


def _pair_long_chains(
    lines: DataFrame, gap: int, task_lines: int
) -> Iterator[DataFrame]:
    """Pair each chain's bank lines in batches, in id order across all days of the chain.

    Each day's client lines are consumed in id order, so a per-day offset, ``taken``, tracks which are still unmatched.
    A batch receives as many of those as its bank lines could need, so it is always processed in full.
    """
    bank_lines, _ = _rank_side_lines(lines, "bank", ["cents", "chain"])
    client_lines, day_skew = _rank_side_lines(lines, "client", ["cents", "day"])
    batch_size = max(1, task_lines // 2)
    offsets = client_lines.selectExpr("cents", "day", "0L AS taken").limit(0)
    for batch_start in range(
        0, bank_lines.agg(F.max("rank")).first()[0] or 0, batch_size
    ):
        bank_batch = bank_lines.filter(
            col("rank").between(batch_start + 1, batch_start + batch_size)
        )
        rank_bounds = Observation()
        candidate_days = bank_batch.selectExpr(
            "cents",
            f"explode(array(day - {gap}, day + {gap})) AS day",
            "0L AS taken",
            "id",
        )
        days = candidate_days.unionByName(offsets, allowMissingColumns=True).groupBy(
            "cents", "day"
        )
        rank_ranges = days.agg(
            expr("sum(taken) AS taken"), expr("sum(taken) + count(id) AS last")
        )
        lower_bound, upper_bound = (
            when(expr("last > taken"), col(bound)) for bound in ("taken", "last")
        )
        rank_ranges = materialize(
            rank_ranges.observe(
                rank_bounds,
                F.min(lower_bound).alias("lowest"),
                F.max(upper_bound).alias("highest"),
            )
        )
        candidates = client_lines.filter(
            col("rank").between(rank_bounds.get["lowest"], rank_bounds.get["highest"])
        )
        client_batch = (
            day_skew.join(candidates, rank_ranges)
            .filter("rank > taken AND rank <= last")
            .select(*bank_batch.columns)
        )
        pairs = materialize(
            _pair_by_turns(bank_batch.union(client_batch), ["cents", "chain"], [gap])
        )
        yield pairs.select(_PAIR_COLUMNS)
        offsets = rank_ranges.drop("last").union(
            pairs.selectExpr("cents", "client_day", "1L")
        )


def _pairs_at_gap(lines: DataFrame, gap: int, task_lines: int) -> Iterator[DataFrame]:
    chains = _find_day_chains(lines.select("cents", "day", "side").distinct(), gap)
    if chains.isEmpty():
        return
    chain_lines = materialize(salted_join(lines, chains, ["cents", "day"]))
    # In a chain of two or three days, any bank line can match any client line.
    yield _select_pairs(
        pair_in_order(chain_lines.filter("length <= 3"), ["cents", "chain"]), gap
    )
    if not chains.filter("length > 3").isEmpty():
        yield from _pair_long_chains(chain_lines.filter("length > 3"), gap, task_lines)


def _pair_skewed_amounts(
    lines: DataFrame, gaps: Sequence[int], task_lines: int
) -> Iterator[DataFrame]:
    for gap in gaps:
        if pair_dfs := list(_pairs_at_gap(lines, gap, task_lines)):
            pairs = materialize(reduce(DataFrame.unionByName, pair_dfs))
            yield pairs
            matched_ids = pairs.selectExpr(
                "stack(2, 'bank', bank_id, 'client', client_id) AS (side, id)"
            )
            lines = materialize(lines.join(matched_ids, ["side", "id"], "left_anti"))


def match_one_to_one(
    bank: DataFrame,
    client: DataFrame,
    tolerance: int = TOLERANCE_DAYS,
    task_lines: int = TASK_LINES,
) -> DataFrame:
    """Pair lines until no unmatched bank line has an unmatched client line of equal amount within the tolerance.

    ``task_lines`` does not affect the result.
    """
    same_day = materialize(
        pair_in_order(prepare_match_lines(bank, client), ["cents", "day"])
    )
    pair_dfs = [_select_pairs(same_day, 0)]
    unmatched = get_unpaired_lines(same_day, ["cents", "day"])
    gaps = range(1, tolerance + 1)

    skewed_amounts = (
        unmatched.groupBy("cents").count().filter(col("count") > task_lines)
    )
    if not skewed_amounts.isEmpty():
        with_counts = materialize(
            salted_join(unmatched, skewed_amounts, ["cents"], "left")
        )
        pair_dfs.extend(
            _pair_skewed_amounts(
                with_counts.filter("count IS NOT NULL").drop("count"), gaps, task_lines
            )
        )
        unmatched = with_counts.filter("count IS NULL")
    pair_dfs.append(_pair_by_turns(unmatched, ["cents"], gaps).select(_PAIR_COLUMNS))
    return reduce(DataFrame.unionByName, pair_dfs)

"""Similarity join for dense-slot signatures with too many common words to enumerate every subset.

Two signatures only need to join on their rarest shared token. Tokens are sorted by descending frequency, so such a
pair shares at most the words up to that token. A signature therefore emits only the tokens at which it could still
reach its ``to_beat`` similarity threshold (positional filter), and is compared only with signatures of a compatible
length (length filter).

Each token's signatures are then split into tiles on both sides. A task counts a tile's shared words with one matrix
multiplication and returns the best match per bank signature, so individual pairs are never materialised as rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode, expr, posexplode

from tieout.operators.sides import SIDES
from tieout.operators.skew import salted_join
from tieout.operators.tasks import map_groups, ship_with_tasks
from tieout.storage.scratch import materialize

ship_with_tasks(__name__)

# Approximate maximum number of signatures per side in a tile.
TILE_KINDS = 1024


def _explode_join_tokens(kinds: DataFrame, prefix_length: int) -> DataFrame:
    """Explode each signature into its join tokens.

    The subset join already covers pairs with the token in both prefixes. ``bank_leads`` excludes them: a client
    signature with the token in its prefix joins only to bank signatures with the token in their suffix.
    """
    tokens = kinds.select(
        "*", posexplode(array_distinct("common")).alias("place", "token")
    )
    max_overlap = expr("size(common) + 1 - array_position(reverse(common), token)")
    prefix_flags_sql = f"""CASE WHEN side = 'bank' THEN array(place < {prefix_length})
                      WHEN place < {prefix_length} THEN array(false) ELSE array(false, true) END"""
    candidate_tokens = tokens.withColumn("reach", max_overlap).filter(
        "reach / size >= to_beat"
    )
    return candidate_tokens.withColumn(
        "bank_leads", explode(expr(prefix_flags_sql))
    ).drop("place")


def _tiled(tokens: DataFrame, group_keys: list[str]) -> DataFrame:
    """Assign each signature to a tile and replicate it across the other side's tiles in its group."""
    group_stats = tokens.groupBy(*group_keys).agg(
        *(
            expr(f"int(ceil(count_if(side = '{side}') / {TILE_KINDS})) AS {side}_tiles")
            for side in SIDES
        ),
        expr("min(size) FILTER (WHERE side = 'client') AS shortest"),
    )
    candidates = salted_join(
        tokens, group_stats.filter("bank_tiles > 0 AND client_tiles > 0"), group_keys
    ).filter(
        "side = 'client' OR reach / (size + greatest(shortest - reach, 0)) >= to_beat"
    )
    for side in SIDES:
        tile_ids_sql = f"if(side = '{side}', array(pmod(hash(common, size), {side}_tiles)), sequence(0, {side}_tiles - 1))"
        candidates = candidates.withColumn(f"{side}_tile", explode(expr(tile_ids_sql)))
    return candidates.select(
        *group_keys, "bank_tile", "client_tile", "side", "id", "size", "common"
    )


def _best_in_tile(kinds: list[tuple], slot: Sequence[str]) -> Iterator[tuple]:
    """Yield the best client match per bank signature. The input is sorted by id, so ties go to the lowest id."""
    bank_rows, client_rows = (
        [row for row in kinds if row.side == side] for side in SIDES
    )
    if not (bank_rows and client_rows):
        return
    tokens = np.unique(np.concatenate([row.common for row in kinds]))

    def build_count_matrix(rows: list[tuple]) -> np.ndarray:
        counts = np.zeros((len(rows), len(tokens)), np.float32)
        row_indices = np.repeat(np.arange(len(rows)), [len(row.common) for row in rows])
        np.add.at(
            counts,
            (
                row_indices,
                np.searchsorted(tokens, np.concatenate([row.common for row in rows])),
            ),
            1,
        )
        return counts

    shared_counts = (
        build_count_matrix(bank_rows) @ np.sign(build_count_matrix(client_rows)).T
    ).astype(int)
    union_sizes = (
        np.add.outer([row.size for row in bank_rows], [row.size for row in client_rows])
        - shared_counts
    )
    for bank, counts, best_index in zip(
        bank_rows, shared_counts, (shared_counts / union_sizes).argmax(axis=1)
    ):
        client = client_rows[best_index]
        yield *(
            getattr(bank, name) for name in slot
        ), bank.common, bank.size, client.id, client.size, int(counts[best_index])


def join_by_suffix_token(
    kinds: DataFrame, slot: Sequence[str], prefix_length: int
) -> DataFrame:
    """Return candidate pairs with ``shared`` word counts, including each bank signature's best suffix-token match."""
    group_keys = [*slot, "token", "bank_leads"]
    tiled = _tiled(materialize(_explode_join_tokens(kinds, prefix_length)), group_keys)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in kinds.select(*slot).dtypes)
    schema += ", bank_common array<bigint>, bank_size int, client_id bigint, client_size int, shared int"
    return map_groups(
        tiled,
        [*group_keys, "bank_tile", "client_tile"],
        ["id"],
        partial(_best_in_tile, slot=slot),
        schema,
    )

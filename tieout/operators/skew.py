"""Skew detection and salted joins for data where a few hot keys hold most of the rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tieout.session import get_task_count

# Maximum number of narrow rows (a few numeric columns) to broadcast. Rows are always counted first.
BROADCAST_ROWS = 1_000_000
# Maximum number of splits per input, regardless of cluster size.
MAX_SPLITS = 2**14
# Sampled rows per split. Enough to distinguish a hot key from sampling noise.
SAMPLES_PER_SPLIT = 100
# Up to this many rows per key, a single task finishes faster than Spark can start the stages to split the key.
LIGHT_ROWS_SETTING = "spark.tieout.lightKeyRows"
LIGHT_ROWS = 50_000
# Skip sampling for inputs no larger than this multiple of the per-key row threshold.
UNSAMPLED_KEYS = 4
# Salts hash to arbitrary tasks, so each split needs several to balance the load.
SALTS_PER_SPLIT = 4
# Number of consecutive rows of one sheet or batch that may go to the same task.
BLOCK_ROWS = 4096


def get_split_count(spark: SparkSession) -> int:
    """Return the number of equal-sized logical splits per input, enough to give nearly every task some work."""
    return min(2 * get_task_count(spark), MAX_SPLITS)


def repartition_across_tasks(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all tasks. Use for compute-heavy steps whose small partitions Spark would coalesce."""
    return df.repartition(get_task_count(df.sparkSession), *keys)


@dataclass(frozen=True)
class KeySkew:
    """The hot keys of an input: key values with more rows than fit in one split.

    ``heavy`` maps each hot key's hash to the number of splits it fills. Its size is roughly bounded by the split
    count, so it does not grow with the data. It is estimated from a sample and affects only partitioning: results
    are the same regardless of which keys it contains.
    """

    keys: tuple[str, ...]
    heavy: Mapping[int, float]
    sample_fraction: float = 1.0
    total_rows: int = 0

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> KeySkew:
        """Detect hot keys. ``df`` is both counted and sampled, so it should be stored or materialised."""
        num_splits = get_split_count(df.sparkSession)
        total_rows = df.count()
        row_threshold = int(
            df.sparkSession.conf.get(LIGHT_ROWS_SETTING, str(LIGHT_ROWS))
        )
        if total_rows <= UNSAMPLED_KEYS * row_threshold:
            return cls(tuple(keys), {}, total_rows=total_rows)
        fraction = min(1.0, num_splits * SAMPLES_PER_SPLIT / total_rows)
        rows_per_split = total_rows / num_splits
        key_counts_df = (
            df.select(*keys).sample(fraction, seed=0).groupBy(xxhash64(*keys)).count()
        )
        hot_keys = key_counts_df.filter(
            col("count") / fraction > max(rows_per_split, row_threshold)
        ).collect()
        return cls(
            tuple(keys),
            {
                key_hash: count / fraction / rows_per_split
                for key_hash, count in sorted(hot_keys)
            },
            fraction,
            total_rows,
        )

    def _is_among(self, hashes: Iterable[int]) -> Column:
        return expr(
            f"xxhash64({', '.join(self.keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"
        )

    @property
    def is_heavy(self) -> Column:
        return self._is_among(self.heavy)

    def _salt_count(self) -> Column:
        """Return a power-of-two salt count proportional to key size, so the total scales with the split count."""
        hashes_by_salt_count = defaultdict(list)
        for key_hash, num_splits in self.heavy.items():
            hashes_by_salt_count[
                2 ** math.ceil(math.log2(SALTS_PER_SPLIT * num_splits))
            ].append(key_hash)
        hot_key_salt_count = coalesce(
            *(
                when(self._is_among(hashes), salt_count)
                for salt_count, hashes in hashes_by_salt_count.items()
            )
        )
        return when(self.is_heavy, hot_key_salt_count).otherwise(1)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df``, which has few rows per key. Supports inner and all left join types.

        Rows with a hot key are salted by a hash of ``spread_by`` (default: all columns). Only the lookup rows for
        those keys are replicated for each salt.
        """
        if not self.heavy:
            return df.join(lookup_df, list(self.keys), how)
        salt_count = self._salt_count()
        salted_df = df.withColumn(
            "_salt", pmod(F.hash(*(spread_by or df.columns)), salt_count)
        )
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Measure the key skew of ``df`` and join it to ``lookup_df``; see `KeySkew`."""
    return KeySkew.measure(df, keys).join(df, lookup_df, how, spread_by)


def extent() -> list[Column]:
    """Return the first and last row position aggregates that `join_by_source` requires for each sheet or batch."""
    return [F.min("row_pos").alias("first_pos"), F.max("row_pos").alias("last_pos")]


def join_by_source(
    df: DataFrame, metadata_df: DataFrame, source_col: str, spread_out: bool = False
) -> DataFrame:
    """Join sheet or batch rows to ``metadata_df``, which has one row per source and includes its `extent`.

    Rows are salted by row position block. This distributes large sources across many tasks without replicating the
    metadata of small ones or measuring skew first. With ``spread_out``, the join's shuffle also serves as a
    `repartition_across_tasks`.
    """
    num_splits = get_split_count(df.sparkSession)
    join_keys = [source_col, "_salt"]
    first_block = f"first_pos div {BLOCK_ROWS}"
    last_block = f"last_pos div {BLOCK_ROWS}"
    blocks_df = metadata_df.withColumn(
        "_salt",
        expr(
            f"explode(sequence({first_block}, least({last_block}, {first_block} + {num_splits - 1})))"
        ),
    )
    replicated_df = blocks_df.withColumn("_salt", pmod("_salt", lit(num_splits)))
    salted_df = df.withColumn(
        "_salt", expr(f"pmod(row_pos div {BLOCK_ROWS}, {num_splits})")
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication and could wrongly trigger a broadcast.
    return (
        (repartition_across_tasks(salted_df, *join_keys) if spread_out else salted_df)
        .join(replicated_df.hint("merge"), join_keys)
        .drop("_salt")
    )

"""Run Python functions on executors for the few steps that DataFrame operators cannot express."""

from __future__ import annotations

import sys
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.operators.skew import repartition_across_tasks

_ROWS_PER_BATCH = 10_000


def ship_with_tasks(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as named tuples. Data is transferred in Arrow batches."""
    input_cols = df.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_type = namedtuple("Row", input_cols)
        input_rows = (
            row
            for batch in batches
            for row in map(row_type, *(column.to_pylist() for column in batch.columns))
        )
        output_rows = iter(func(input_rows))
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
    where: Column | None = None,
) -> DataFrame:
    """Apply ``func`` to each group's sorted rows. Each group is held in memory, so the caller must keep groups small.

    Unlike ``applyInPandas``, this does not build a DataFrame per group, which matters when most groups have few rows.
    The ``where`` filter is applied after the shuffle, so it can use a window over the groups without another shuffle.
    """

    def process_groups(input_rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(input_rows, attrgetter(*keys)):
            yield from func(list(group))

    partitioned_df = repartition_across_tasks(df, *keys)
    if where is not None:
        partitioned_df = (
            partitioned_df.withColumn("_wanted", where).where("_wanted").drop("_wanted")
        )
    return map_rows(
        partitioned_df.sortWithinPartitions(*keys, *order), process_groups, schema
    )

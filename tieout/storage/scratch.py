"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tieout.session import is_local_mode
from tieout.storage.folders import Folder, TemporaryFolder

# Makes Spark delete a query's shuffle files as soon as it finishes, instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def get_scratch_folder(spark: SparkSession) -> Folder:
    """This application's own folder inside ``spark.checkpoint.dir``. It lasts until Spark exits."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(
            Folder(spark, checkpoint_dir), "tieout"
        )
    return _application_folders[key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized inside the block on exit.

    Intended for jobs that publish their results. DataFrames backed by this data must not be used after the block.
    """
    folder = TemporaryFolder(get_scratch_folder(spark), "job")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet once and read it back, using its own session unless ``spark`` is given.

    Like ``checkpoint()``, this truncates the lineage. It also enables column pruning downstream and gives the
    optimizer accurate size statistics for choosing broadcast joins.
    """
    spark = spark or df.sparkSession
    path = (_scope.get() or get_scratch_folder(spark)).unused_path("step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup inside the block, unless the session already configures it."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def materialize_step(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete its intermediate scratch tables and shuffle files.

    This limits a multi-step job's peak disk usage to that of its largest step, rather than the sum of all steps.
    """
    path = (_scope.get() or get_scratch_folder(spark)).unused_path("step")
    with scratch_scope(spark), _eager_shuffle_cleanup(spark):
        df = build_fn()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

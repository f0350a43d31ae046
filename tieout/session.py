"""SparkSession setup with defaults tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression takes longer than a small load itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "tieout", local_cores: int | None = None, **settings: str
) -> SparkSession:
    """Get or create a SparkSession. If ``local_cores`` is set, run in local mode tuned for that many cores."""
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(map=settings).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a shuffle stage: the configured partition count, but at least one per core.

    Spark's default of 200 is meant for clusters, so local mode only uses an explicitly configured value.
    """
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    partitions = aqe_partitions or spark.conf.get(
        "spark.sql.shuffle.partitions", "1" if is_local_mode(spark) else "200"
    )
    return max(int(partitions), spark.sparkContext.defaultParallelism)

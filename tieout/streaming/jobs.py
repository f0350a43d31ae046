"""Apply streaming micro-batches to the store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tieout.session import get_task_count
from tieout.storage.scratch import materialize, scratch_scope
from tieout.storage.store import Snapshot, Store, Transaction

# State never expires, so keep it on disk and checkpoint changelogs to avoid a full upload on every micro-batch.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies the configuration when it starts."""
    defaults = _STATE_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(get_task_count(spark))
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the ``apply`` function that writes each micro-batch to the store.

    The micro-batch id is committed together with its changes, making writes idempotent. If the job stops after the
    commit but before Spark checkpoints it, the replayed micro-batch is recognised by its id and skipped.
    """

    store: Store
    name: str
    stream: DataFrame
    apply: Callable[[Transaction, DataFrame], None]

    @property
    def checkpoint(self) -> str:
        """The Spark checkpoint location. It is kept inside the store because neither is usable without the other."""
        return f"{self.store.folder.uri}/_streams/{self.name}"

    def _publish(self, rows: DataFrame, micro_batch_id: int) -> None:
        with scratch_scope(self.store.spark):
            # Compute the micro-batch even if it is already committed, so that Spark advances its state store.
            micro_batch = materialize(rows, self.store.spark)

            def apply_once(transaction: Transaction) -> None:
                if micro_batch_id > transaction.base.progress.get(self.name, -1):
                    self.apply(transaction, micro_batch)
                    transaction.record_progress(self.name, micro_batch_id)

            self.store.transact(apply_once)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval``, such as ``'15 minutes'``, or ``availableNow`` if omitted."""
        writer = self.stream.writeStream.foreachBatch(self._publish).option(
            "checkpointLocation", self.checkpoint
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _apply_state_defaults(self.stream.sparkSession):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> Snapshot:
        """Process all data that has arrived since the last run, and return the latest snapshot."""
        self.start().awaitTermination()
        return self.store.snapshot()

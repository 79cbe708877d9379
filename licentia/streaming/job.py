"""Base class for streaming jobs with checkpointing and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from licentia.session import SHUFFLE_PARTITIONS, derive_session
from licentia.sources.filesystem import join_path
from licentia.sources.scratch import short_lived_scratch

# Keys are never evicted from state, so the jobs need a disk-backed state store.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Writes the micro-batches of the streaming DataFrame ``rows`` under the folder ``root``.

    The first run permanently fixes the state partition count to ``state_partitions``, or else the session's
    shuffle partition count. Every batch commits every state partition, so small streams should use few.
    """

    output_mode = "append"

    def __init__(self, rows: DataFrame, root: str):
        self.spark = rows.sparkSession
        self._rows = rows
        self._root = root

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent: a restart may replay the same batch with the same ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, every: str = "1 minute", state_partitions: int | None = None
    ) -> StreamingQuery:
        """Process new input at the trigger interval ``every`` until the returned query is stopped."""
        return self._start(state_partitions, processingTime=every)

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self._start(state_partitions, availableNow=True).awaitTermination()

    def path(self, name: str) -> str:
        """Return the path of one of the job's outputs."""
        return join_path(self._root, name)

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.spark):
            self.store(batch_df, batch_id)

    def _start(
        self, state_partitions: int | None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query in an isolated session so its settings don't affect other queries."""
        session = derive_session(self.spark, _STATE_SETTINGS)
        view = f"stream_{uuid4().hex}"
        if state_partitions:
            session.conf.set(SHUFFLE_PARTITIONS, state_partitions)
        self._rows.createGlobalTempView(view)
        rows = session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
        session.catalog.dropGlobalTempView(view)
        writer = (
            rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_and_tidy)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.path("checkpoint"))


def commit_batch(
    write: Callable[[int, DataFrame], bool], batch_id: int, batch_df: DataFrame
) -> None:
    """Write a micro-batch to a table. An already committed batch is still evaluated to advance streaming state."""
    if not write(batch_id, batch_df):
        batch_df.write.format("noop").mode("overwrite").save()

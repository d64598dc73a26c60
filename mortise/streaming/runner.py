"""Run checkpointed streaming queries, so that a stopped job resumes where it left off."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mortise.functions.columns import columns
from mortise.session import scoped_settings
from mortise.sinks.folders import Folder
from mortise.sinks.updates import MergedTable

# Keep state on local disk, with one join state store per partition instead of four.
# Changelog checkpointing uploads only the changes from each micro-batch.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# A query captures the session config at startup, so jobs must start one at a time.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """Named streams, each appended exactly once to the Parquet table of that name in ``folder``.

    ``state_partitions`` overrides the session's shuffle partitions. State is kept in RocksDB, or
    with ``state_on_heap`` in Spark's default store, which is faster but cannot spill to disk.
    Neither setting can be changed after a stateful query first runs.
    """

    folder: Folder
    outputs: Mapping[str, DataFrame]
    partition_by: Sequence[str] = ()
    state_partitions: int | None = None
    state_on_heap: bool = False

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Process new input in the background until the returned queries are stopped."""
        return self._start({"processingTime": interval}, release=True)

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        await_all(self._start({"availableNow": True}, release=True))

    @contextmanager
    def running(self) -> Iterator[Callable[[], None]]:
        """Run the queries within a context, yielding a function that blocks until they are idle.

        No-data micro-batches are disabled, so rows finalised by one batch are emitted by the next.
        """
        queries = self._start({"processingTime": "100 milliseconds"}, release=False)

        def wait_until_idle() -> None:
            # Wait twice: a poll that began before the latest files arrived can end the first wait.
            for query in queries * 2:
                query.processAllAvailable()

        try:
            yield wait_until_idle
        finally:
            for query in queries:
                query.stop()

    def read(self, name: str) -> DataFrame:
        """Return the rows committed to the named output so far."""
        stream_df = self.outputs[name]
        output_df = self.folder.spark.read.schema(stream_df.schema).parquet(
            (self.folder / name).path
        )
        return output_df.select(*columns(stream_df.columns))

    def _start(
        self, trigger: dict[str, str | bool], release: bool
    ) -> list[StreamingQuery]:
        settings = {
            "spark.sql.streaming.multipleWatermarkPolicy": "min",
            "spark.sql.streaming.noDataMicroBatches.enabled": release,
            **({} if self.state_on_heap else _ROCKSDB_STATE_SETTINGS),
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = self.state_partitions
        queries = []
        with _QUERY_START_LOCK, scoped_settings(
            self.folder.spark, settings
        ), ExitStack() as on_failure:
            for name in self.outputs:
                queries.append(self._writer(name).trigger(**trigger).start())
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries

    def _writer(self, name: str) -> DataStreamWriter:
        return (
            self.outputs[name]
            .writeStream.format("parquet")
            .partitionBy(*self.partition_by)
            .option("path", (self.folder / name).path)
            .option("checkpointLocation", (self.folder / "checkpoints" / name).path)
        )


def merge_stream(
    changes_df: DataFrame,
    table: MergedTable,
    checkpoint: Folder,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of changes into the table.

    Trigger every ``interval`` if given; otherwise process all available input and stop. Replaying
    a batch after a restart is idempotent, because its versions are no newer than the stored ones.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        changes_df.writeStream.foreachBatch(
            lambda batch_df, _batch_id: table.merge(batch_df)
        )
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for the queries to finish. If one fails or the wait is interrupted, stop them all."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()

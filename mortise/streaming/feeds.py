"""Streaming sources backed by Parquet files."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mortise.functions.columns import column
from mortise.functions.time import to_micros, micros_between
from mortise.plans.sizing import shuffle_partitions
from mortise.sinks.folders import Folder

# Target input size per task in each micro-batch.
BATCH_BYTES_PER_TASK = 64 * 1024 * 1024

# The watermark column: the event time, clamped to a fixed range. Spark would drop events from
# before 1970, and the end-of-stream heartbeat must be later than every event.
CLOCK = "__clock"
_MIN_CLOCK_TIME = datetime(1970, 1, 2, tzinfo=timezone.utc)
_MAX_CLOCK_TIME = datetime(9000, 1, 1, tzinfo=timezone.utc)
_MAX_TIMESTAMP = datetime(9999, 12, 31, tzinfo=timezone.utc)
# Spark tracks watermarks in milliseconds and drops rows that fall exactly on the watermark.
_WATERMARK_SLACK = timedelta(seconds=1)


def read_stream(source: Folder, schema: str) -> DataFrame:
    """Read a Parquet file or directory as an unordered stream with bounded micro-batch size."""
    spark, path = source.spark, source.path
    if source.is_file():
        # The file source requires a directory or a glob, so express the file path as a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    batch_bytes = _default_batch_bytes(spark)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


@dataclass(frozen=True)
class EventFeed:
    """An event source delivered in arrival order, with one subdirectory of ``folder`` per delivery.

    An event is valid if it arrives within ``max_delay`` after its event time. Validity depends only
    on the row itself, so results are independent of micro-batch boundaries. It also guarantees that
    no valid event falls behind the watermark, where Spark would silently drop it.

    Each micro-batch reads all pending deliveries, because splitting a delivery could process its
    events out of arrival order. If each delivery's arrival times lie within ``delivery_span``, the
    watermark is delayed by that much instead, and a backlog is processed oldest first in batches
    of ``batch_bytes`` (by default 64 MiB per shuffle partition).
    """

    folder: Folder
    schema: str
    event_time: str
    arrival_time: str
    max_delay: timedelta
    delivery_span: timedelta | None = None
    batch_bytes: int | None = None

    def counted(self) -> DataFrame:
        """Return the stream of valid events."""
        return self._delivered().filter(self._fault().isNull()).drop("__heartbeat")

    def set_aside(self) -> DataFrame:
        """Return the stream of rejected events, each with its ``reason``."""
        events = (
            self._delivered().filter(F.col("__heartbeat").isNull()).drop("__heartbeat")
        )
        return events.withColumn("reason", self._fault()).filter(
            F.col("reason").isNotNull()
        )

    def watermarked(self) -> DataFrame:
        """Return valid events with a ``CLOCK`` watermark that both events and heartbeats advance."""
        delay_micros = to_micros(
            self.max_delay + (self.delivery_span or timedelta(0)) + _WATERMARK_SLACK
        )
        is_event = F.col("__heartbeat").isNull()
        clamped_time = F.least(
            F.greatest(column(self.event_time), F.lit(_MIN_CLOCK_TIME)),
            F.lit(_MAX_CLOCK_TIME),
        )
        # A filter pushed below the watermark would remove the heartbeats. The partition ID check
        # is always true, but it is nondeterministic, which blocks predicate pushdown.
        return (
            self._delivered()
            .filter(~is_event | self._fault().isNull())
            .withColumn(CLOCK, F.coalesce("__heartbeat", clamped_time))
            .withWatermark(CLOCK, f"{delay_micros} microseconds")
            .filter(F.when(F.spark_partition_id() >= 0, is_event))
            .drop("__heartbeat")
        )

    def heartbeat(self, timestamp: datetime) -> None:
        """Advance the watermark by signaling that all arrivals up to ``timestamp`` are delivered."""
        heartbeat_df = self.folder.spark.range(1, numPartitions=1).select(
            F.lit(timestamp).alias("__heartbeat")
        )
        heartbeat_df.write.parquet((self.folder / f"heartbeat-{uuid.uuid4().hex}").path)

    def close(self) -> None:
        """Signal end of stream, which flushes all rows still buffered in state."""
        self.heartbeat(_MAX_TIMESTAMP)

    def _delivered(self) -> DataFrame:
        reader = self.folder.spark.readStream.schema(
            f"{self.schema}, __heartbeat TIMESTAMP"
        )
        if self.delivery_span is not None:
            max_bytes = self.batch_bytes or _default_batch_bytes(self.folder.spark)
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return reader.option("recursiveFileLookup", True).parquet(
            self.folder.create().path
        )

    def _fault(self) -> Column:
        """Return a column with the event's rejection reason, or null if it is valid."""
        delay_micros = micros_between(
            column(self.event_time), column(self.arrival_time)
        )
        return (
            F.when(delay_micros.isNull(), "no_time")
            .when(delay_micros < 0, "early")
            .when(delay_micros > to_micros(self.max_delay), "late")
        )


def _default_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_TASK * shuffle_partitions(spark)

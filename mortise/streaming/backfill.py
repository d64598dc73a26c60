"""Replay historical data through a streaming job in its original arrival order."""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import column
from mortise.plans.sizing import input_bytes, shuffle_partitions
from mortise.session import run_concurrently
from mortise.sinks.folders import Folder, write_parquet
from mortise.streaming.feeds import BATCH_BYTES_PER_TASK, EventFeed
from mortise.streaming.runner import StreamJob

_MIN_DELIVERIES = 2
# Above this many deliveries, a shuffle is cheaper than one small file per task and delivery.
_SMALL_DELIVERY_COUNT = 4
# Minimum input per state partition, since each one writes several files per micro-batch.
_STATE_PARTITION_BYTES = 1024 * 1024


class _StagedDeliveries(NamedTuple):
    """A feed's staging directory, partitioned by pending delivery, and whether this run wrote it."""

    feed: EventFeed
    folder: Folder
    is_new: bool


def backfill(
    job: StreamJob,
    history: Mapping[EventFeed, DataFrame],
    num_deliveries: int | None = None,
) -> None:
    """Replay each DataFrame into its feed, one delivery at a time, then close the feeds.

    The job catches up after each delivery. By default a delivery is the target size of one
    micro-batch, so the job's state holds one delivery rather than the full history. The queries
    are started once and run to completion, after which the data staged by this call is deleted.
    An interrupted backfill resumes from its next delivery.
    """
    if any(feed.delivery_span is not None for feed in history):
        raise ValueError(
            "a backfill sizes its own batches, so its feeds take no delivery_span"
        )
    spark = job.folder.spark
    total_bytes = sum(map(input_bytes, history.values()))
    job = _size_state_partitions(job, total_bytes)
    batch_bytes = BATCH_BYTES_PER_TASK * job.state_partitions
    num_deliveries = num_deliveries or max(
        _MIN_DELIVERIES, math.ceil(total_bytes / batch_bytes)
    )
    staged_feeds = _stage_deliveries(job.folder / "staging", history, num_deliveries)

    pending = sorted(
        {
            name
            for staged in staged_feeds
            for name in staged.folder.names()
            if "=" in name
        }
    )
    cleanup_folders = []

    def deliver(name: str) -> None:
        for feed, folder, is_new in staged_feeds:
            if (folder / name).exists():
                (folder / name).move_to(feed.folder.create() / name)
                cleanup_folders.extend([feed.folder / name] * is_new)

    def close_feeds(delivery: str | None = None) -> None:
        feeds = [
            replace(s.feed, folder=s.folder / delivery) if delivery else s.feed
            for s in staged_feeds
        ]
        run_concurrently(spark, EventFeed.close, feeds)

    # Signal end of stream with the last delivery, then again to trigger a batch that flushes state.
    close_feeds(delivery=pending[-1] if pending else None)
    if pending:
        deliver(pending[0])
    with job.running() as wait_until_idle:
        wait_until_idle()
        for name in pending[1:]:
            deliver(name)
            wait_until_idle()
        close_feeds()
        wait_until_idle()
    for cleanup_folder in cleanup_folders:
        cleanup_folder.remove()


def _size_state_partitions(job: StreamJob, total_bytes: int) -> StreamJob:
    """Return a copy of the job with ``state_partitions`` sized for the input, unless already set."""
    spark = job.folder.spark
    partitions_for_cores = min(
        spark.sparkContext.defaultParallelism, total_bytes // _STATE_PARTITION_BYTES
    )
    partitions_for_volume = min(
        shuffle_partitions(spark), total_bytes // BATCH_BYTES_PER_TASK
    )
    num_partitions = job.state_partitions or max(
        2, partitions_for_cores, partitions_for_volume
    )
    return replace(job, state_partitions=num_partitions)


def _stage_deliveries(
    staging_folder: Folder, history: Mapping[EventFeed, DataFrame], num_deliveries: int
) -> list[_StagedDeliveries]:
    """Stage each feed's history as deliveries, using the same arrival-time boundaries for all."""
    history_dfs = [
        df.withColumn("__arrival", column(feed.arrival_time).cast("double"))
        for feed, df in history.items()
    ]
    bucketizer = _build_delivery_bucketizer(
        [df.select("__arrival") for df in history_dfs], num_deliveries
    )
    delivery_id = F.lpad(F.col("__number").cast("int").cast("string"), 6, "0")

    def stage_feed(index: int) -> _StagedDeliveries:
        feed = list(history)[index]
        attempts_folder = staging_folder / f"feed-{index}"
        for name in attempts_folder.names():
            if (attempts_folder / name).is_complete():
                return _StagedDeliveries(feed, attempts_folder / name, is_new=False)
        folder = attempts_folder / uuid.uuid4().hex
        bucketed_df = bucketizer.transform(history_dfs[index].fillna(0, "__arrival"))
        staged_df = bucketed_df.withColumn("__delivery", delivery_id).drop(
            "__arrival", "__number"
        )
        if num_deliveries > _SMALL_DELIVERY_COUNT:
            staged_df = staged_df.hint("rebalance", "__delivery")
        write_parquet(staged_df, folder, partition_by=["__delivery"])
        return _StagedDeliveries(feed, folder, is_new=True)

    return run_concurrently(staging_folder.spark, stage_feed, range(len(history_dfs)))


def _build_delivery_bucketizer(
    arrival_dfs: Sequence[DataFrame], num_deliveries: int
) -> Bucketizer:
    """Build a Bucketizer that splits rows by arrival time into deliveries of roughly equal size."""
    probabilities = [i / num_deliveries for i in range(num_deliveries)]
    quantiles = reduce(DataFrame.union, arrival_dfs).approxQuantile(
        "__arrival", probabilities, 0.1 / num_deliveries
    )
    splits = [-math.inf, *sorted({0.0, *quantiles[1:]}), math.inf]
    return Bucketizer(splits=splits, inputCol="__arrival", outputCol="__number")

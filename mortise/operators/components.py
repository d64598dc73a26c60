"""Connected components of keys linked by shared values, directly or transitively.

This is the transitive closure of a many-to-many self-join, computed without generating its pairs.
Each key gets an edge only to the minimum key of each of its values. The graph is then contracted
iteratively: every task merges the nodes connected by its local edges, and the edges remaining
between merged nodes feed the next iteration. Labels are chosen by a new pseudo-random order in each
iteration, which eliminates a constant fraction of the nodes on average, even for one long chain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mortise.functions.columns import explode_records, column
from mortise.operators.lookups import lookup
from mortise.sinks.scratch import materialize, materialize_if_large, release

Batches = Iterator[pa.RecordBatch]
RootFinder = Callable[[int, np.ndarray, np.ndarray], np.ndarray]

# Approximate limit on the edges a task holds in memory, regardless of partition size.
_EDGE_BATCH_SIZE = 500_000


def find_connected_groups(table: DataFrame, key: str, through: str) -> DataFrame:
    """Return each distinct integer ``key`` with its ``group`` and ``group_size``.

    Keys are connected when they share a non-null value of ``through``. Each group is identified by
    its minimum key.
    """
    df = table.select(
        column(key).cast("long").alias("node"), column(through).alias("value")
    )
    df = df.filter(F.col("node").isNotNull())
    non_null_df = df.filter(F.col("value").isNotNull())
    shared_values = (
        non_null_df.groupBy("value")
        .agg(F.min("node").alias("other"), F.max("node").alias("greatest"))
        .filter(F.col("other") < F.col("greatest"))
        .drop("greatest")
    )
    edges = lookup(non_null_df, shared_values, "value", "inner").select("node", "other")

    nodes = (
        df.select("node")
        .distinct()
        .join(label_connected_components(edges), "node", "left")
    )
    nodes = materialize_if_large(nodes.withColumn("label", F.coalesce("label", "node")))
    groups = nodes.groupBy("label").agg(
        F.min("node").alias("group"), F.count("*").alias("group_size")
    )
    return lookup(nodes, groups, "label").select(
        F.col("node").alias(key), "group", "group_size"
    )


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``node`` connected by the (node, other) edges."""
    iterations = []
    for seed in count():
        edges = edges.filter(F.col("node") != F.col("other"))
        iterations.append(materialize(_merge_within_partitions(edges, seed)))
        edges = iterations[-1].filter(F.col("label") != F.col("chosen"))
        edges = edges.select(
            F.col("label").alias("node"), F.col("chosen").alias("other")
        )
        if edges.isEmpty():
            break

    def get_chosen_labels(local_labels: DataFrame) -> DataFrame:
        return local_labels.filter("is_chosen").select("node", "label")

    materialized = iterations.pop()
    labels = get_chosen_labels(materialized)
    for previous in reversed(iterations):
        relabelled = lookup(
            get_chosen_labels(previous), labels.toDF("label", "final"), "label"
        )
        labels = materialize(
            relabelled.select("node", F.coalesce("final", "label").alias("label"))
        )
        release(previous, materialized)
        materialized = labels
    return labels


def make_root_finder() -> RootFinder:
    """Return a union-find function that maps each node to the minimum node in its component.

    The closure is serialized to tasks by value, so executors do not need mortise installed.
    """

    def find_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        parent = np.arange(n_nodes)
        while len(src):
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            unmerged = parent[src] != parent[dst]
            src = parent[src[unmerged]]
            dst = parent[dst[unmerged]]
        return parent

    return find_roots


def _merge_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's local ``label`` from every task that saw it, plus the ``chosen`` label.

    Edges are partitioned by node, and the label from the node's own (home) partition is preferred.
    Spark splits the edges of a high-degree node across several home partitions. Each node's window
    contains at most one row per merged batch of edges.
    """
    directed_edges = [
        {"node": F.col(src), "other": F.col(dst)}
        for src, dst in permutations(("node", "other"))
    ]
    partitioned_edges = (
        edges.select(explode_records(directed_edges))
        .distinct()
        .hint("rebalance", "node")
        .sortWithinPartitions("node", "other")
        .select(
            "node",
            "other",
            *[F.xxhash64(F.lit(seed), endpoint) for endpoint in ("node", "other")],
        )
        .toDF("node", "other", "node_order", "other_order")
    )
    local_labels = partitioned_edges.mapInArrow(
        _make_partition_labeler(), "node long, label long, is_home boolean"
    )
    priority_window = Window.partitionBy("node").orderBy(F.desc("is_home"), "label")
    return local_labels.select(
        "node",
        "label",
        F.first("label").over(priority_window).alias("chosen"),
        (F.row_number().over(priority_window) == 1).alias("is_chosen"),
    )


def _make_partition_labeler() -> Callable[[Batches], Batches]:
    """Return the ``mapInArrow`` function, a closure for the reason in :func:`make_root_finder`."""
    find_roots = make_root_finder()

    def label_nodes(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        node, other, *sort_keys = (
            col.to_numpy() for col in pa.Table.from_batches(buffer).columns
        )
        ids, first_seen, endpoints = np.unique(
            np.concatenate([node, other]), return_index=True, return_inverse=True
        )
        # Index nodes in this iteration's order, so each component is labelled by its first node.
        sort_order = np.argsort(np.concatenate(sort_keys)[first_seen], kind="stable")
        ids = ids[sort_order]
        src, dst = np.split(np.argsort(sort_order)[endpoints], 2)
        is_home = np.bincount(src, minlength=len(ids)) > 0
        labels = ids[find_roots(len(ids), src, dst)]
        return pa.record_batch([ids, labels, is_home], ["node", "label", "is_home"])

    def label_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
                yield label_nodes(buffer)
                buffer = []
        if buffer:
            yield label_nodes(buffer)

    return label_partition

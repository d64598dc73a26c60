"""Recursive self-joins over a parent-child table (adjacency list).

Traversal uses pointer doubling: each iteration extends a node's path with the path of the node it
points to, so depth d takes about log2(d) iterations. Completed paths are not written again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import column
from mortise.operators.lookups import flag_matches, lookup
from mortise.plans.sizing import fits_broadcast
from mortise.sinks.scratch import materialize

_UNDER_WAY = "under_way"
_ROOT = "root"
_BROKEN = "broken"
_MARKED = "marked"
# A broadcast join costs far less than a full iteration, so run several per iteration when possible.
_STEPS_WITHOUT_SHUFFLE = 3


def find_roots(table: DataFrame, key: str, parent: str) -> DataFrame:
    """Return each row's ``chain_end``, topmost ancestor (``top``) and distance to it (``hops``).

    ``key`` must be unique. ``chain_end`` is root (null parent), broken (parent not in the table)
    or cycle. ``top`` and ``hops`` are null for rows that are in a cycle or lead into one.
    """
    edges = table.select(column(key).alias("node"), column(parent).alias("parent"))
    paths = _traverse_ancestors(edges.withColumn("is_marked", F.lit(False)))
    is_complete = F.col("state") != _UNDER_WAY
    return paths.select(
        F.col("node").alias(key),
        F.when(is_complete, F.col("state")).otherwise("cycle").alias("chain_end"),
        F.when(is_complete, F.col("reached")).alias("top"),
        F.when(is_complete, F.col("hops").cast("int")).alias("hops"),
    )


def find_nearest_marked_ancestor(
    table: DataFrame, key: str, parent: str, marked: DataFrame
) -> DataFrame:
    """Return ``marked`` nodes and their descendants, with the ``nearest`` marked node and ``hops``."""
    edges = table.select(column(key).alias("node"), column(parent).alias("parent"))
    paths = _traverse_ancestors(flag_matches(edges, marked, {"node": key}, "is_marked"))
    return paths.filter(F.col("state") == _MARKED).select(
        F.col("node").alias(key),
        F.col("reached").alias("nearest"),
        F.col("hops").cast("int"),
    )


def _traverse_ancestors(edges: DataFrame) -> DataFrame:
    """Follow parent edges from each ``node`` until a marked node or the end of the chain.

    ``reached`` is a path's last node after ``hops`` edges. ``next`` is that node's parent, or null
    once the path is complete. If any path can still complete, the one closest to its end does so in
    the next iteration. So if an iteration completes none, all remaining paths lead into cycles.
    """
    state = (
        F.when(F.col("is_marked"), _MARKED)
        .when(F.col("parent").isNull(), _ROOT)
        .otherwise(_UNDER_WAY)
    )
    current_paths = materialize(
        edges.select(
            "node",
            state.alias("state"),
            F.col("node").alias("reached"),
            F.lit(0).cast("long").alias("hops"),
            F.when(~F.col("is_marked"), F.col("parent")).alias("next"),
        )
    )
    is_active = F.col("state") == _UNDER_WAY
    completed_paths: list[DataFrame] = []
    while True:
        all_paths = reduce(DataFrame.union, completed_paths, current_paths)
        completed_paths.append(current_paths.filter(~is_active))
        active_paths = current_paths.filter(is_active)
        for _ in range(_STEPS_WITHOUT_SHUFFLE if fits_broadcast(all_paths) else 1):
            active_paths = _extend_paths(active_paths, all_paths)
        current_paths = materialize(active_paths)
        any_active, any_completed = current_paths.agg(
            F.bool_or(is_active), F.bool_or(~is_active)
        ).first()
        if not (any_active and any_completed):
            return reduce(DataFrame.union, completed_paths, current_paths)


def _extend_paths(paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each path by the edge to its ``next`` node, followed by that node's own path."""
    next_paths = all_paths.toDF(
        "next", *[f"{name}_ahead" for name in all_paths.columns[1:]]
    )
    return lookup(paths, next_paths, "next").selectExpr(
        "node",
        f"if(next IS NULL, state, coalesce(state_ahead, '{_BROKEN}')) AS state",
        "coalesce(reached_ahead, reached) AS reached",
        "hops + coalesce(hops_ahead + 1, 0) AS hops",
        "next_ahead AS next",
    )

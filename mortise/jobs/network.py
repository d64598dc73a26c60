"""Hierarchy and graph queries on the depot network that require recursive self-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortise.jobs.tables import load_table, load_tables
from mortise.operators.components import find_connected_groups
from mortise.operators.hierarchy import find_roots, find_nearest_marked_ancestor
from mortise.sinks.updates import DELETE


def depot_root_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root ancestor of each depot, flagging dangling parent references and cycles.

    ``chain_end`` is root, broken (a parent is missing from ``depots``) or cycle. ``top_depot`` and
    ``hops`` are null for depots in a cycle and their descendants.
    """
    roots = find_roots(load_table(spark, data_dir, "depots"), "depot", "parent_depot")
    return roots.withColumnRenamed("top", "top_depot")


DEPOT_ROOTS_SQL = """
WITH RECURSIVE below(depot, chain_end, top_depot, hops) AS (
  SELECT depot, if(parent_depot IS NULL, 'root', 'broken'), depot, 0 FROM depots
  WHERE parent_depot IS NULL OR parent_depot NOT IN (SELECT depot FROM depots)
  UNION ALL
  SELECT d.depot, chain_end, top_depot, hops + 1
  FROM below b JOIN depots d ON d.parent_depot = b.depot
)
SELECT depot, coalesce(chain_end, 'cycle') AS chain_end, top_depot, hops
FROM depots LEFT JOIN below USING (depot)
"""


def cascade_delete_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depots that would be removed if the pending deletes cascaded.

    This is a dry run. ``deleted_depot`` is the nearest ancestor with a delete event, which may be
    the depot itself.
    """
    depots, changes = load_tables(spark, data_dir, "depots", "depot_changes")
    affected = find_nearest_marked_ancestor(
        depots, "depot", "parent_depot", changes.filter(F.col("op") == DELETE)
    )
    return affected.withColumnRenamed("nearest", "deleted_depot")


DELETE_REACH_SQL = """
WITH RECURSIVE marked AS (SELECT depot FROM depot_changes WHERE op = 'delete'),
below(depot, deleted_depot, hops) AS (
  SELECT depot, depot, 0 FROM depots WHERE depot IN (SELECT depot FROM marked)
  UNION ALL
  SELECT d.depot, deleted_depot, hops + 1 FROM below b JOIN depots d ON d.parent_depot = b.depot
  WHERE d.depot NOT IN (SELECT depot FROM marked)
)
SELECT * FROM below
"""


def shared_van_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of depots that share vans and so must be planned together.

    Each component is labeled with its minimum depot ID. Null or empty vans create no edges.
    """
    vans = load_table(spark, data_dir, "vans").withColumn(
        "van", F.nullif("van", F.lit(""))
    )
    return find_connected_groups(vans, "depot", through="van").withColumnRenamed(
        "group", "group_depot"
    )


DEPOT_GROUPS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT a.depot AS source, b.depot AS target
  FROM vans a JOIN vans b ON a.van = b.van AND a.van <> ''
), reached(depot, origin) AS (
  SELECT depot, depot FROM vans
  UNION
  SELECT target, origin FROM reached JOIN links ON source = depot WHERE origin < target
)
SELECT depot, min(origin) AS group_depot, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY depot
"""

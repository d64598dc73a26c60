"""Jobs that persist join results and incrementally update stored tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortise.jobs.tables import load_tables
from mortise.operators.history import build_version_history
from mortise.operators.joins import full_join_with_presence, join
from mortise.operators.lookups import checked_join, flag_matches
from mortise.sinks import updates
from mortise.sinks.scratch import get_output_folder
from mortise.sinks.stored import overwrite_table, create_table_if_absent

_log = logging.getLogger(__name__)

DEPOT_CHANGES = updates.ChangeLayout(
    "depot", operation="op", version=("changed_at", "change_id")
)


def split_by_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write parcels partitioned by ``has_van``, overwriting both partitions together."""
    folder = get_output_folder(spark, output_dir, "split_by_match")
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    flagged = flag_matches(parcels, vans, "depot", "has_van")
    return overwrite_table(flagged, folder / "parcels", partition_by=["has_van"]).read()


PARCELS_WITH_FLAG_SQL = """
SELECT *, EXISTS (SELECT 1 FROM vans v WHERE v.depot = p.depot) AS has_van FROM parcels p
"""


def full_join_to_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full outer join with a coalesced depot key, partitioned by ``presence``."""
    folder = get_output_folder(spark, output_dir, "full_join_to_folders")
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    joined = full_join_with_presence(parcels, vans, "depot")
    return overwrite_table(
        joined, folder / "parcels_and_vans", partition_by=["presence"]
    ).read()


PRESENCE_SQL = """
SELECT coalesce(p.depot, v.depot) AS depot, item, size_class, van, shift,
       CASE WHEN v.depot IS NULL THEN 'left_only' WHEN p.depot IS NULL THEN 'right_only'
            ELSE 'both' END AS presence
FROM parcels p FULL JOIN vans v ON p.depot = v.depot
"""


def join_checked_many_to_one(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Left join parcels with vans, enforcing many-to-one cardinality.

    Depots with multiple distinct van rows are reported in ``ambiguous_depots``. Their parcels go to
    the ``quarantined=true`` partition in the same write and are excluded from the result.
    """
    folder = get_output_folder(spark, output_dir, "join_checked_many_to_one")
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    join_result = checked_join(parcels, vans, "depot")
    overwrite_table(join_result.ambiguous_keys, folder / "ambiguous_depots")
    flagged = join_result.rows.withColumnRenamed("is_ambiguous", "quarantined")
    table = overwrite_table(flagged, folder / "parcels", partition_by=["quarantined"])
    return table.read().filter(~F.col("quarantined")).drop("quarantined")


SINGLE_VAN_SQL = """
WITH different AS (SELECT DISTINCT * FROM vans)
SELECT p.depot AS left_depot, item, size_class, v.depot AS right_depot, van, shift
FROM parcels p LEFT JOIN different v ON p.depot = v.depot
WHERE p.depot NOT IN (SELECT depot FROM different GROUP BY depot HAVING count(*) > 1)
"""


def append_new_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the rows of ``vans_next`` that are not yet in the stored roster.

    New rows are deduplicated and flagged ``is_new``. The append is idempotent.
    """
    folder = get_output_folder(spark, output_dir, "append_new_rows")
    vans, vans_next = load_tables(spark, data_dir, "vans", "vans_next")
    roster = create_table_if_absent(
        vans.withColumn("is_new", F.lit(False)), folder / "roster"
    )
    updates.append_missing(roster, vans_next, is_new=F.lit(True))
    return roster.read()


EXTENDED_ROSTER_SQL = """
SELECT *, false AS is_new FROM vans
UNION ALL
SELECT *, true FROM (SELECT * FROM vans_next EXCEPT SELECT * FROM vans)
"""


def merge_depot_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge CDC upserts and deletes into the stored depots table, keeping the latest per depot.

    Changes are ordered by ``changed_at`` and then ``change_id``. An upsert replaces the whole row,
    including nulls. Changes with any other ``op`` are quarantined in ``set_aside``.
    """
    folder = get_output_folder(spark, output_dir, "merge_depot_changes")
    depots, changes = load_tables(spark, data_dir, "depots", "depot_changes")
    target_table = updates.MergedTable(folder, depots, changes, DEPOT_CHANGES)
    target_table.merge(changes)
    return target_table.read()


MERGED_DEPOTS_SQL = """
WITH latest AS (
  SELECT * FROM depot_changes WHERE op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY depot ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM depots WHERE depot NOT IN (SELECT depot FROM latest)
UNION ALL
SELECT depot, depot_name, area, parent_depot FROM latest WHERE op = 'upsert'
"""


def depot_history_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of depots: one row per version, with its validity interval.

    ``valid_to`` is exclusive, so a point-in-time join matches at most one version. Changes with an
    unknown ``op`` are quarantined in ``set_aside``.
    """
    folder = get_output_folder(spark, output_dir, "depot_history_to_table")
    depots, changes = load_tables(spark, data_dir, "depots", "depot_changes")
    overwrite_table(changes.filter(~DEPOT_CHANGES.is_usable()), folder / "set_aside")
    return overwrite_table(
        build_version_history(depots, changes, DEPOT_CHANGES), folder / "history"
    ).read()


DEPOT_VERSIONS_SQL = """
WITH events AS (
  SELECT *, 'upsert' AS op FROM depots
  UNION ALL BY NAME
  (SELECT * FROM depot_changes WHERE op IN ('upsert', 'delete')
   QUALIFY row_number() OVER (PARTITION BY depot, changed_at ORDER BY change_id DESC) = 1)
)
SELECT depot, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY depot ORDER BY changed_at NULLS FIRST) AS valid_to,
       change_id, depot_name, area, parent_depot
FROM events QUALIFY op = 'upsert'
"""


def purge_deleted_depots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Purge stored parcels whose depot has a delete event anywhere in the change log.

    Only files containing those parcels are rewritten. Obsolete files written by this run are then
    vacuumed, and those from earlier runs are logged for a retention job.
    """
    folder = get_output_folder(spark, output_dir, "purge_deleted_depots")
    parcels, changes = load_tables(spark, data_dir, "parcels", "depot_changes")
    table = create_table_if_absent(parcels, folder / "parcels")
    deleted_depots = changes.filter(F.col("op") == updates.DELETE).select("depot")
    table.delete(deleted_depots, "depot")
    for path in table.vacuum():
        _log.warning(
            "%s is from an earlier run and may still hold purged parcels", path
        )
    return table.read()


REMAINING_PARCELS_SQL = """
SELECT * FROM parcels WHERE depot NOT IN (SELECT depot FROM depot_changes WHERE op = 'delete')
"""


def join_refresh_changed_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored left join against ``vans_next``, recomputing only the changed depots.

    The table is initialized from the join with ``vans``. Recomputed rows are flagged
    ``refreshed``.
    """
    folder = get_output_folder(spark, output_dir, "join_refresh_changed_keys")
    parcels, vans, vans_next = load_tables(
        spark, data_dir, "parcels", "vans", "vans_next"
    )
    joined = join(parcels, vans, "depot", "left").withColumn("refreshed", F.lit(False))
    table = create_table_if_absent(joined, folder / "parcels_with_vans")
    updates.refresh_left_join(
        table, parcels, vans, vans_next, "depot", refreshed=F.lit(True)
    )
    return table.read()


REFRESHED_JOIN_SQL = """
WITH changed AS (
  (SELECT * FROM vans EXCEPT ALL SELECT * FROM vans_next)
  UNION ALL
  (SELECT * FROM vans_next EXCEPT ALL SELECT * FROM vans)
)
SELECT p.depot AS left_depot, item, size_class, v.depot AS right_depot, van, shift,
       p.depot IN (SELECT depot FROM changed) AS refreshed
FROM parcels p LEFT JOIN vans_next v ON p.depot = v.depot
"""

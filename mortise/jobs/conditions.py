"""Joins beyond a single equality key: composite keys, nulls, fuzzy text and temporal conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortise.jobs.tables import load_table, load_tables
from mortise.operators.as_of import as_of_join
from mortise.operators.edit_distance import edit_distance_join
from mortise.operators.interval import interval_join
from mortise.operators.joins import join, join_where, text_join
from mortise.sinks.updates import DELETE, UPSERT


def join_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join scans and stops on the composite key of depot and van.

    A null depot or van never matches, not even another null.
    """
    scans = load_table(spark, data_dir, "scans").select("scan_id", "depot", "van")
    stops = load_table(spark, data_dir, "van_stops").select("stop_id", "depot", "van")
    return join(scans, stops, ["depot", "van"], "full", prefixes=("scan_", "stop_"))


SCANS_AND_STOPS_SQL = """
SELECT scan_id, s.depot AS scan_depot, s.van AS scan_van,
       stop_id, t.depot AS stop_depot, t.van AS stop_van
FROM scans s FULL JOIN van_stops t ON s.depot = t.depot AND s.van = t.van
"""


def anti_join_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops at depots with no scans. ``NOT IN`` would return nothing given a null depot."""
    stops = load_table(spark, data_dir, "van_stops").select("stop_id", "depot", "van")
    return join(stops, load_table(spark, data_dir, "scans"), "depot", "anti")


UNSCANNED_DEPOT_STOPS_SQL = """
SELECT stop_id, depot, van FROM van_stops t
WHERE NOT EXISTS (SELECT 1 FROM scans s WHERE s.depot = t.depot)
"""


def join_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the current and next rosters on depot and van, using null-safe equality."""
    current_vans, next_vans = load_tables(spark, data_dir, "vans", "vans_next")
    return join(current_vans, next_vans, ["depot", "van"], "full", null_safe=True)


ROSTERS_LINED_UP_SQL = """
SELECT a.depot AS left_depot, a.van AS left_van, a.shift AS left_shift,
       b.depot AS right_depot, b.van AS right_van, b.shift AS right_shift
FROM vans a FULL JOIN vans_next b ON a.depot = b.depot AND a.van IS NOT DISTINCT FROM b.van
"""


def outer_join_extra_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bulky parcels to their depot's night vans, keeping all other rows null-padded."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    is_bulky = F.col("size_class") == "bulky"
    is_night_shift = F.col("shift") == "night"
    return join_where(
        parcels, vans, "depot", "full", left_test=is_bulky, right_test=is_night_shift
    )


BULKY_AT_NIGHT_SQL = """
SELECT p.depot AS left_depot, item, size_class, v.depot AS right_depot, van, shift
FROM parcels p FULL JOIN vans v ON p.depot = v.depot AND size_class = 'bulky' AND shift = 'night'
"""


def join_two_sided_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scan to the other vans at its depot, keeping unmatched scans and vans.

    A null depot or van never matches. A row whose candidate matches all have the same van as the
    row itself is returned once, null-padded.
    """
    scans, vans = load_tables(spark, data_dir, "scans", "vans")
    scans = scans.select("scan_id", "depot", "van")
    is_other_van = (scans.depot == vans.depot) & (scans.van != vans.van)
    return join(scans, vans, is_other_van, "full", prefixes=("scan_", "roster_"))


OTHER_VANS_SQL = """
SELECT scan_id, s.depot AS scan_depot, s.van AS scan_van,
       v.depot AS roster_depot, v.van AS roster_van, shift
FROM scans s FULL JOIN vans v ON s.depot = v.depot AND s.van <> v.van
"""


def join_text_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join site listings to depots by name, normalizing case and spacing.

    Unmatched sites are kept. For names with typos, see ``learned_site_match``.
    """
    sites = load_table(spark, data_dir, "site_listings").select("site_id", "site_name")
    depots = load_table(spark, data_dir, "depots").select("depot", "depot_name")
    return text_join(sites, depots, {"site_name": "depot_name"}, "left")


SITES_BY_NAME_SQL = """
SELECT site_id, site_name, depot, depot_name
FROM site_listings LEFT JOIN depots
  ON translate(regexp_replace(nullif(trim(site_name, ' '), ''), ' +', ' ', 'g'),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   = translate(regexp_replace(trim(depot_name, ' '), ' +', ' ', 'g'),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""


def join_edit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all site and depot pairs whose names are within an edit distance of two.

    Case and spacing are normalized as in ``join_text_key``, and blank names never match.
    """
    sites = load_table(spark, data_dir, "site_listings").select("site_id", "site_name")
    depots = load_table(spark, data_dir, "depots").select("depot", "depot_name")
    pairs = edit_distance_join(sites, depots, "site_name", "depot_name", max_edits=2)
    return pairs.select("site_id", "depot", "distance")


# DuckDB's levenshtein counts bytes, so each pair's characters are first mapped to ASCII.
NEAR_NAMES_SQL = """
WITH names AS (
  SELECT side, id, translate(regexp_replace(nullif(trim(name, ' '), ''), ' +', ' ', 'g'),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
  FROM (SELECT 1, site_id, site_name FROM site_listings
        UNION ALL SELECT 2, depot, depot_name FROM depots) t(side, id, name)
), near AS (
  SELECT s.id AS site_id, d.id AS depot, s.name AS a, d.name AS b,
         array_to_string(list_distinct(regexp_extract_all(a || b, '(?s).')), '') AS alphabet,
         array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS ascii
  FROM names s, names d
  WHERE s.side = 1 AND d.side = 2 AND abs(length(s.name) - length(d.name)) <= 2
    AND levenshtein(s.name, d.name) <= 8
)
SELECT site_id, depot,
       levenshtein(translate(a, alphabet, ascii), translate(b, alphabet, ascii))::INT AS distance
FROM near WHERE distance <= 2
"""


def join_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scan to the stops with the same depot and van whose interval contains the scan.

    A stop covers the half-open interval ``[arrived_at, left_at)`` and is open-ended if ``left_at``
    is null. Scans outside all stops are kept with a null ``stop_id``.
    """
    scans = load_table(spark, data_dir, "scans").select(
        "scan_id", "depot", "van", "scanned_at"
    )
    stops = load_table(spark, data_dir, "van_stops").drop("received_at")
    joined = interval_join(
        scans, stops, ["depot", "van"], "scanned_at", "arrived_at", "left_at"
    )
    return joined.select("scan_id", "depot", "van", "stop_id")


SCANS_DURING_STOPS_SQL = """
SELECT scan_id, s.depot, s.van, stop_id
FROM scans s LEFT JOIN van_stops t
  ON s.depot = t.depot AND s.van = t.van
 AND scanned_at >= arrived_at AND scanned_at < coalesce(left_at, 'infinity')
"""


def join_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each scan to the latest van arrival at its depot.

    The arrival must be at or before the scan time, with no lookback limit. Ties are broken by the
    highest ``stop_id``, and scans before the first arrival get nulls.
    """
    scans = load_table(spark, data_dir, "scans").select(
        "scan_id", "depot", "scanned_at"
    )
    stops = load_table(spark, data_dir, "van_stops").select(
        "stop_id", "depot", "van", "arrived_at"
    )
    joined = as_of_join(
        scans, stops, "depot", "scanned_at", "arrived_at", tie_break=["stop_id"]
    )
    return joined.select("scan_id", "depot", "stop_id", F.col("van").alias("stop_van"))


LAST_ARRIVAL_SQL = """
WITH arrivals AS (
  SELECT * FROM van_stops WHERE depot IS NOT NULL AND arrived_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY depot, arrived_at ORDER BY stop_id DESC) = 1
)
SELECT scan_id, s.depot, stop_id, a.van AS stop_van
FROM scans s ASOF LEFT JOIN arrivals a ON s.depot = a.depot AND scanned_at >= arrived_at
"""


def join_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each scan with its depot's name and area as of the scan time.

    The ``depots`` snapshot is effective from the minimum timestamp, and each change from its
    ``changed_at``. Joining to the current state instead would attribute old scans to areas assigned
    later. For scans with a null timestamp, all added columns are null, including ``was_listed``.
    """
    scans, depots, changes = load_tables(
        spark, data_dir, "scans", "depots", "depot_changes"
    )
    min_timestamp = F.lit("0001-01-01").cast("timestamp")
    versions = (
        depots.withColumns({"op": F.lit(UPSERT), "changed_at": min_timestamp})
        .unionByName(changes, allowMissingColumns=True)
        .filter(F.col("op").isin(UPSERT, DELETE))
        .drop("parent_depot")
    )
    scans = scans.select("scan_id", "depot", "scanned_at")
    joined = as_of_join(
        scans, versions, "depot", "scanned_at", "changed_at", ["change_id"]
    )
    was_listed = F.when(F.col("scanned_at").isNotNull(), F.col("op").eqNullSafe(UPSERT))
    depot_cols = [
        F.when(was_listed, F.col(name)).alias(name) for name in ("depot_name", "area")
    ]
    return joined.select(
        "scan_id", "depot", *depot_cols, was_listed.alias("was_listed")
    )


DEPOT_AT_SCAN_TIME_SQL = """
WITH changes AS (
  SELECT * FROM depot_changes WHERE op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY depot, changed_at ORDER BY change_id DESC) = 1
)
SELECT scan_id, s.depot,
       if(op IS NULL, d.depot_name, if(op = 'upsert', c.depot_name, NULL)) AS depot_name,
       if(op IS NULL, d.area, if(op = 'upsert', c.area, NULL)) AS area,
       if(scanned_at IS NULL, NULL, coalesce(op = 'upsert', d.depot IS NOT NULL)) AS was_listed
FROM scans s
ASOF LEFT JOIN changes c ON s.depot = c.depot AND scanned_at >= changed_at
LEFT JOIN depots d ON s.depot = d.depot AND scanned_at IS NOT NULL
"""

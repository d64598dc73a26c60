"""Pre- and post-join audits: output size, unmatched rows and changes between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortise.functions.text import text_key
from mortise.jobs import joins
from mortise.jobs.tables import load_table, load_tables
from mortise.operators import profile
from mortise.operators.compare import find_changed_keys, left_join_diff
from mortise.operators.counting import count_by, count_rows_by_join_key
from mortise.operators.lookups import flag_matches
from mortise.sinks.scratch import materialize_if_large

# Foreign key columns that reference a depot, by table.
DEPOT_COLUMNS = {
    "parcels": "depot",
    "vans": "depot",
    "scans": "depot",
    "van_stops": "depot",
    "depots": "parent_depot",
}


def join_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact row count of each parcels-vans join type without running the join."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    return profile.compute_join_sizes(count_rows_by_join_key(parcels, vans, "depot"))


JOIN_SIZES_SQL = f"""
SELECT join_type, n::DECIMAL(38, 0) AS n_rows FROM (
  SELECT 'inner' AS join_type, count(*) AS n FROM ({joins.INNER_JOIN_SQL})
  UNION ALL SELECT 'left', count(*) FROM ({joins.LEFT_JOIN_SQL})
  UNION ALL SELECT 'right', count(*) FROM ({joins.RIGHT_JOIN_SQL})
  UNION ALL SELECT 'full', count(*) FROM ({joins.FULL_JOIN_SQL})
  UNION ALL SELECT 'anti', count(*) FROM ({joins.ANTI_JOIN_SQL})
  UNION ALL SELECT 'semi', count(*) FROM ({joins.SEMI_JOIN_SQL})
  UNION ALL SELECT 'cross', (SELECT count(*) FROM parcels)::HUGEINT * (SELECT count(*) FROM vans)
)
"""


def key_match_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group depots by parcels-vans join cardinality: one-to-one, many-to-many, left-only, etc."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    return profile.profile_matches(count_rows_by_join_key(parcels, vans, "depot"))


ROWS_PER_DEPOT_SQL = """
SELECT depot, coalesce(m, 0) AS m, coalesce(n, 0) AS n
FROM (SELECT depot, count(*) AS m FROM parcels GROUP BY depot)
FULL JOIN (SELECT depot, count(*) AS n FROM vans GROUP BY depot) USING (depot)
"""

MATCH_KINDS_SQL = f"""
SELECT match_kind, count(depot) AS n_keys, coalesce(sum(m), 0)::BIGINT AS n_left,
       coalesce(sum(n), 0)::BIGINT AS n_right, coalesce(sum(m * n), 0)::BIGINT AS n_pairs
FROM (VALUES ('left_only'), ('right_only'), ('one_to_one'), ('one_to_many'), ('many_to_one'),
             ('many_to_many')) kinds(match_kind)
LEFT JOIN ({ROWS_PER_DEPOT_SQL})
  ON match_kind = CASE WHEN n = 0 THEN 'left_only' WHEN m = 0 THEN 'right_only'
                       ELSE if(m = 1, 'one', 'many') || '_to_' || if(n = 1, 'one', 'many') END
GROUP BY match_kind
"""


def join_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 depots that contribute the most rows to the parcels-vans join."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    return profile.find_top_join_keys(parcels, vans, "depot", top=20)


HEAVIEST_DEPOTS_SQL = f"""
SELECT depot, (row_number() OVER (ORDER BY m * n DESC, depot))::INTEGER AS place,
       m AS n_left, n AS n_right, m * n AS n_pairs, m * n / sum(m * n) OVER () AS pair_share
FROM ({ROWS_PER_DEPOT_SQL}) WHERE m * n > 0 QUALIFY place <= 20
"""


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate depot keys in parcels and vans, classifying exact and partial duplicates."""
    parcel_duplicates, van_duplicates = (
        profile.find_duplicate_keys(load_table(spark, data_dir, name), "depot").select(
            F.lit(name).alias("source_table"), "*"
        )
        for name in ("parcels", "vans")
    )
    return parcel_duplicates.union(van_duplicates)


REPEATED_DEPOTS_SQL = """
SELECT source_table, depot, count(*) AS n_rows, count(DISTINCT [a, b]) AS n_distinct,
       CASE n_distinct WHEN 1 THEN 'full' WHEN n_rows THEN 'partial' ELSE 'mixed' END AS repeat_kind
FROM (SELECT 'parcels', * FROM parcels UNION ALL SELECT 'vans', * FROM vans)
     t(source_table, depot, a, b)
GROUP BY source_table, depot HAVING n_rows > 1
"""


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and keys in each table that reference a depot missing from ``depots``."""
    foreign_keys = {
        f"{table}.{name}": load_table(spark, data_dir, table).select(name)
        for table, name in DEPOT_COLUMNS.items()
    }
    return profile.count_orphan_keys(
        load_table(spark, data_dir, "depots").select("depot"), foreign_keys
    )


ORPHANS_SQL = """
WITH named(source_column, key) AS (
  SELECT 'parcels.depot', depot FROM parcels
  UNION ALL SELECT 'vans.depot', depot FROM vans
  UNION ALL SELECT 'scans.depot', depot FROM scans
  UNION ALL SELECT 'van_stops.depot', depot FROM van_stops
  UNION ALL SELECT 'depots.parent_depot', parent_depot FROM depots
)
SELECT c.source_column, count(n.source_column) AS n_rows,
       count(n.source_column) - count(key) AS n_null,
       count(key) FILTER (d.depot IS NULL) AS n_orphan_rows,
       count(DISTINCT key) FILTER (d.depot IS NULL) AS n_orphan_keys
FROM (VALUES ('parcels.depot'), ('vans.depot'), ('scans.depot'), ('van_stops.depot'),
             ('depots.parent_depot')) c(source_column)
LEFT JOIN named n ON n.source_column = c.source_column
LEFT JOIN depots d ON d.depot = key
GROUP BY c.source_column
"""


def match_rate_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the parcel-to-van match rate by area, showing where an inner join would drop rows."""
    parcels, vans, depots = load_tables(spark, data_dir, "parcels", "vans", "depots")
    rates = profile.match_rate(parcels, vans, "depot", attributes=depots, by="area")
    return rates.withColumnRenamed("n_rows", "n_parcels")


MATCH_RATES_SQL = """
SELECT area, count(*) AS n_parcels, count(v.depot) AS n_matched, n_matched / n_parcels AS match_rate
FROM parcels p
LEFT JOIN depots d ON d.depot = p.depot
LEFT JOIN (SELECT DISTINCT depot FROM vans) v ON v.depot = p.depot
GROUP BY area
"""


def join_miss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scans with no roster match on depot and van by reason, to help prioritize fixes.

    Reasons are checked in order: null_key, spelling (the van matches after normalizing case and
    spacing), other_depot (the van is on another depot's roster) and unknown_van.
    """
    scans, vans = load_tables(spark, data_dir, "scans", "vans")
    counts = count_rows_by_join_key(scans, vans, ["depot", "van"]).filter(
        F.col("n_right") == 0
    )
    unmatched = materialize_if_large(counts.withColumn("code", text_key(F.col("van"))))
    roster = vans.withColumn("code", text_key(F.col("van")))
    flagged = flag_matches(unmatched, roster, ["depot", "code"], "is_misspelt")
    flagged = flag_matches(
        flagged, roster, "code", "is_elsewhere", skewed_like=unmatched
    )
    reason = (
        F.when(F.col("depot").isNull() | F.col("van").isNull(), "null_key")
        .when(F.col("is_misspelt"), "spelling")
        .when(F.col("is_elsewhere"), "other_depot")
        .otherwise("unknown_van")
    )
    return flagged.groupBy(reason.alias("reason")).agg(
        F.count("*").alias("n_keys"), F.sum("n_left").alias("n_scans")
    )


MISS_REASONS_SQL = """
WITH coded AS (
  SELECT *, translate(regexp_replace(nullif(trim(van, ' '), ''), ' +', ' ', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS code
  FROM (SELECT depot, van, true AS is_scan FROM scans UNION ALL SELECT depot, van, false FROM vans)
), roster AS (SELECT * FROM coded WHERE NOT is_scan)
SELECT reason, count(DISTINCT (depot, van)) AS n_keys, count(*) AS n_scans FROM (
  SELECT *, CASE
    WHEN depot IS NULL OR van IS NULL THEN 'null_key'
    WHEN EXISTS (FROM roster r WHERE r.depot = s.depot AND r.code = s.code) THEN 'spelling'
    WHEN EXISTS (FROM roster r WHERE r.code = s.code) THEN 'other_depot'
    ELSE 'unknown_van' END AS reason
  FROM coded s
  WHERE is_scan AND NOT EXISTS (FROM roster r WHERE r.depot = s.depot AND r.van = s.van)
) GROUP BY reason
"""


def reconcile_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcels, vans and scans per depot, including depots missing from some of the tables."""
    tables = {
        f"n_{name}": load_table(spark, data_dir, name)
        for name in ("parcels", "vans", "scans")
    }
    return count_by(tables, "depot").filter(F.col("depot").isNotNull())


DEPOT_TOTALS_SQL = f"""
SELECT depot, coalesce(m, 0) AS n_parcels, coalesce(n, 0) AS n_vans, coalesce(s, 0) AS n_scans
FROM ({ROWS_PER_DEPOT_SQL})
FULL JOIN (SELECT depot, count(*) AS s FROM scans WHERE depot IS NOT NULL GROUP BY depot)
USING (depot)
"""


def join_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count joined pairs, parcels and vans per size class and shift, without double counting."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    counts = profile.count_join_pairs(parcels, vans, "depot", "size_class", "shift")
    return counts.withColumnsRenamed({"n_left": "n_parcels", "n_right": "n_vans"})


SIZE_BY_SHIFT_SQL = """
SELECT size_class, shift, count(*) AS n_pairs,
       count(DISTINCT p.row_no) AS n_parcels, count(DISTINCT v.row_no) AS n_vans
FROM (SELECT *, row_number() OVER () AS row_no FROM parcels) p
JOIN (SELECT *, row_number() OVER () AS row_no FROM vans) v ON p.depot = v.depot
GROUP BY size_class, shift
"""


def result_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the parcels-vans left join between the current and next rosters.

    This shows the impact of a new roster before it is used. ``delta`` is the change in a row's
    number of occurrences: positive if added, negative if removed.
    """
    parcels, current_vans, next_vans = load_tables(
        spark, data_dir, "parcels", "vans", "vans_next"
    )
    return left_join_diff(parcels, current_vans, next_vans, "depot")


JOIN_DIFFERENCE_SQL = """
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS delta FROM (
  SELECT p.depot AS left_depot, item, size_class, v.depot AS right_depot, van, shift, 1 AS sign
  FROM parcels p LEFT JOIN vans_next v ON p.depot = v.depot
  UNION ALL
  SELECT *, -1 FROM parcels p LEFT JOIN vans v ON p.depot = v.depot
) GROUP BY ALL HAVING delta <> 0
"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each depot's vans that are added, removed or assigned new shifts in the next roster."""
    current_vans, next_vans = load_tables(spark, data_dir, "vans", "vans_next")
    return find_changed_keys(current_vans, next_vans, ["depot", "van"])


ROSTER_CHANGES_SQL = """
WITH a AS (SELECT depot, van, list(shift ORDER BY shift) AS shifts FROM vans GROUP BY ALL),
     b AS (SELECT depot, van, list(shift ORDER BY shift) AS shifts FROM vans_next GROUP BY ALL)
SELECT coalesce(a.depot, b.depot) AS depot, coalesce(a.van, b.van) AS van,
       CASE WHEN a.depot IS NULL THEN 'added' WHEN b.depot IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       coalesce(len(a.shifts), 0) AS n_before, coalesce(len(b.shifts), 0) AS n_after
FROM a FULL JOIN b ON a.depot = b.depot AND a.van IS NOT DISTINCT FROM b.van
WHERE a.shifts IS DISTINCT FROM b.shifts
"""

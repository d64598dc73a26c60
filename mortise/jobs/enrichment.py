"""Enrichment jobs: lookups, chained joins and coverage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortise.jobs.tables import load_tables
from mortise.operators.coverage import coverage, relational_divide
from mortise.operators.joins import aliased_join, join
from mortise.operators.lookups import lookup, lookup_min_match, nest_matches
from mortise.plans.hot_keys import NO_SKEW
from mortise.plans.sizing import fits_broadcast
from mortise.sinks.scratch import materialize_if_large


def enrich_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich parcels at known depots with the depot's attributes, parent name and vans.

    If ``depots`` and ``vans`` can both be broadcast, the parcels are joined without a shuffle.
    Otherwise, the depots are enriched first, so the parcels are shuffled only once.
    """
    parcels, depots, vans = load_tables(spark, data_dir, "parcels", "depots", "vans")
    parents = depots.select("depot", F.col("depot_name").alias("parent_name"))

    def add_parent_name(df: DataFrame) -> DataFrame:
        return lookup(df, parents, {"parent_depot": "depot"}).drop("parent_depot")

    def join_vans(df: DataFrame) -> DataFrame:
        return aliased_join({"r": df, "v": vans}, "depot", "left").select(
            "r.*", "van", "shift"
        )

    if fits_broadcast(depots) and fits_broadcast(vans):
        return join_vans(add_parent_name(lookup(parcels, depots, "depot", "inner")))
    enriched_depots = materialize_if_large(
        join_vans(materialize_if_large(add_parent_name(depots)))
    )
    enriched = aliased_join({"p": parcels, "d": enriched_depots}, "depot")
    return enriched.select("p.*", "depot_name", "area", "parent_name", "van", "shift")


ENRICHED_PARCELS_SQL = """
SELECT p.*, d.depot_name, d.area, parent.depot_name AS parent_name, van, shift
FROM parcels p
JOIN depots d ON d.depot = p.depot
LEFT JOIN depots parent ON parent.depot = d.parent_depot
LEFT JOIN vans v ON v.depot = p.depot
"""


def semi_anti_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depots that have parcels but no vans, using an anti join and a semi join."""
    depots, parcels, vans = load_tables(spark, data_dir, "depots", "parcels", "vans")
    # The join key is unique in the depots table, so skip sampling for hot keys.
    depots_without_vans = join(
        depots.drop("parent_depot"), vans, "depot", "anti", skew=NO_SKEW
    )
    return join(depots_without_vans, parcels, "depot", "semi", skew=NO_SKEW)


STRANDED_DEPOTS_SQL = """
SELECT depot, depot_name, area FROM depots d
WHERE EXISTS (SELECT 1 FROM parcels p WHERE p.depot = d.depot)
  AND NOT EXISTS (SELECT 1 FROM vans v WHERE v.depot = d.depot)
"""


def join_lookup_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per parcel with its depot's first van in sort order and the match count."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    return lookup_min_match(parcels, vans, "depot", order_by=["van", "shift"])


FIRST_VAN_SQL = """
WITH first_vans AS (
  SELECT *, count(*) OVER (PARTITION BY depot) AS n FROM vans
  QUALIFY row_number() OVER (PARTITION BY depot ORDER BY van NULLS LAST, shift NULLS LAST) = 1
)
SELECT p.*, van, shift, coalesce(n, 0) AS n_matches
FROM parcels p LEFT JOIN first_vans v ON p.depot = v.depot
"""


def join_nested_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per parcel with a sorted array of its depot's vans and shifts."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    return nest_matches(parcels, vans, "depot", into="van_list")


VAN_LISTS_SQL = """
WITH lists AS (
  SELECT depot, list({'van': van, 'shift': shift} ORDER BY van NULLS LAST, shift NULLS LAST) AS l
  FROM vans GROUP BY depot
)
SELECT p.*, coalesce(l, []) AS van_list FROM parcels p LEFT JOIN lists v ON p.depot = v.depot
"""


def coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vans for every combination of known depot and shift, including zero counts."""
    depots, vans, shifts = load_tables(spark, data_dir, "depots", "vans", "shifts")
    return coverage(depots, vans, shifts, "depot", "shift").withColumnRenamed(
        "n_rows", "n_vans"
    )


VANS_PER_SHIFT_SQL = """
SELECT d.depot, s.shift, count(v.depot) AS n_vans
FROM depots d
CROSS JOIN (SELECT DISTINCT shift FROM shifts WHERE shift IS NOT NULL) s
LEFT JOIN vans v ON v.depot = d.depot AND v.shift = s.shift
GROUP BY ALL
"""


def match_all_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depots that have a van on every shift (relational division)."""
    depots, vans, shifts = load_tables(spark, data_dir, "depots", "vans", "shifts")
    return relational_divide(
        depots.select("depot", "depot_name"), vans, shifts, "depot", "shift"
    )


FULLY_STAFFED_SQL = f"""
SELECT depot, depot_name FROM depots
WHERE depot NOT IN (SELECT depot FROM ({VANS_PER_SHIFT_SQL}) WHERE n_vans = 0)
"""

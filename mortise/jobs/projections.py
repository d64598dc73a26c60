"""Projections, comparisons and filters on the columns of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortise.jobs.joins import LEFT_JOIN_SQL
from mortise.jobs.tables import load_table, load_tables
from mortise.operators.joins import aliased_join, join
from mortise.session import scoped_settings
from mortise.sinks.scratch import materialize_if_large


def project_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join today's and tomorrow's rosters on depot, selecting all columns from both."""
    vans, vans_next = load_tables(spark, data_dir, "vans", "vans_next")
    return join(vans, vans_next, "depot")


ROSTERS_BY_DEPOT_SQL = """
SELECT a.depot AS left_depot, a.van AS left_van, a.shift AS left_shift,
       b.depot AS right_depot, b.van AS right_van, b.shift AS right_shift
FROM vans a JOIN vans_next b ON a.depot = b.depot
"""


def project_qualified_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel once per matching van. Unlike a semi join, this keeps the join fan-out."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    return aliased_join({"p": parcels, "v": vans.select("depot")}, "depot").select(
        "p.*"
    )


PARCELS_PER_VAN_SQL = "SELECT p.* FROM parcels p JOIN vans v ON p.depot = v.depot"


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join each depot to its parent, using case-insensitive table aliases."""
    depots = load_table(spark, data_dir, "depots")
    with scoped_settings(spark, {"spark.sql.caseSensitive": "false"}):
        joined = aliased_join(
            {"child": depots, "Parent": depots}, {"parent_depot": "depot"}
        )
        return joined.select(
            "CHILD.depot",
            "CHILD.depot_name",
            "CHILD.parent_depot",
            F.col("parent.depot_name").alias("parent_name"),
        )


DEPOTS_WITH_PARENTS_SQL = """
SELECT c.depot, c.depot_name, c.parent_depot, p.depot_name AS parent_name
FROM depots c JOIN depots p ON c.parent_depot = p.depot
"""


def predicate_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each van has the same shift tomorrow: true, false, or null if unknown."""
    vans, vans_next = load_tables(spark, data_dir, "vans", "vans_next")
    same_shift = F.col("today.shift") == F.col("tomorrow.shift")
    joined = aliased_join(
        {"today": vans, "tomorrow": vans_next}, ["depot", "van"], "left"
    )
    return joined.select("today.depot", "today.van", same_shift.alias("same_shift"))


SAME_SHIFT_SQL = """
SELECT a.depot, a.van, a.shift = b.shift AS same_shift
FROM vans a LEFT JOIN vans_next b ON a.depot = b.depot AND a.van = b.van
"""


def filter_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return left join rows where ``van`` is null: unmatched parcels and matches to a null van."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    van_is_null = F.col("van").isNull()
    # Non-null vans only prevent their depot's parcels from being null-padded. One row per depot is
    # enough for that, and avoids a join fan-out whose rows would all be filtered out.
    depots_with_vans = (
        vans.filter(~van_is_null)
        .select("depot")
        .distinct()
        .withColumn("van", F.lit("any"))
    )
    reduced_vans = vans.filter(van_is_null).unionByName(
        depots_with_vans, allowMissingColumns=True
    )
    return join(parcels, materialize_if_large(reduced_vans), "depot", "left").filter(
        van_is_null
    )


NO_VAN_NAMED_SQL = f"{LEFT_JOIN_SQL} WHERE van IS NULL"

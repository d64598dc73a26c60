"""The seven join types applied to parcels, using both the DataFrame API and SQL.

Parcels are joined with ``vans`` on ``depot``, and cross joined with ``shifts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mortise.jobs.tables import load_tables, register_tables
from mortise.operators.joins import join, unmatched
from mortise.operators.sql_joins import sql_join, standard_join


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join parcels with vans on depot."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    return join(parcels, vans, "depot", "inner")


def sql_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join parcels with vans on depot, using SQL."""
    register_tables(spark, data_dir, "parcels", "vans")
    return sql_join(spark, "parcels", "INNER JOIN", "vans", on="depot")


INNER_JOIN_SQL = """
SELECT p.depot AS left_depot, item, size_class, v.depot AS right_depot, van, shift
FROM parcels p JOIN vans v ON p.depot = v.depot
"""


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join parcels with vans on depot, keeping unmatched parcels."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    return join(parcels, vans, "depot", "left")


def sql_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join parcels with vans on depot, keeping unmatched parcels, using SQL."""
    register_tables(spark, data_dir, "parcels", "vans")
    return sql_join(spark, "parcels", "LEFT JOIN", "vans", on="depot")


LEFT_JOIN_SQL = """
SELECT p.depot AS left_depot, item, size_class, v.depot AS right_depot, van, shift
FROM parcels p LEFT JOIN vans v ON p.depot = v.depot
"""


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join parcels with vans on depot, keeping unmatched vans."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    return join(parcels, vans, "depot", "right")


def sql_join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join parcels with vans on depot, keeping unmatched vans, using SQL."""
    register_tables(spark, data_dir, "parcels", "vans")
    return sql_join(spark, "parcels", "RIGHT JOIN", "vans", on="depot")


RIGHT_JOIN_SQL = """
SELECT p.depot AS left_depot, item, size_class, v.depot AS right_depot, van, shift
FROM parcels p RIGHT JOIN vans v ON p.depot = v.depot
"""


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join parcels with vans on depot, keeping all unmatched rows."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    return join(parcels, vans, "depot", "full")


def sql_join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join parcels with vans on depot, keeping all unmatched rows, using SQL."""
    register_tables(spark, data_dir, "parcels", "vans")
    return sql_join(spark, "parcels", "FULL JOIN", "vans", on="depot")


FULL_JOIN_SQL = """
SELECT p.depot AS left_depot, item, size_class, v.depot AS right_depot, van, shift
FROM parcels p FULL JOIN vans v ON p.depot = v.depot
"""


def unmatched_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched parcels and vans, i.e. the rows an inner join would drop."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    return unmatched(parcels, vans, "depot")


UNMATCHED_SQL = f"{FULL_JOIN_SQL} WHERE p.depot IS NULL OR v.depot IS NULL"


def join_left_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels whose depot has no van."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    return join(parcels, vans, "depot", "leftanti")


def sql_join_left_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels whose depot has no van, using Spark SQL."""
    register_tables(spark, data_dir, "parcels", "vans")
    return sql_join(spark, "parcels", "LEFT ANTI JOIN", "vans", on="depot")


def std_anti_via_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels whose depot has no van, using a standard SQL LEFT JOIN with IS NULL."""
    register_tables(spark, data_dir, "parcels", "vans")
    return standard_join(spark, "parcels", "anti", "vans", on="depot")


ANTI_JOIN_SQL = """
SELECT * FROM parcels p WHERE NOT EXISTS (SELECT 1 FROM vans v WHERE v.depot = p.depot)
"""


def join_left_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels whose depot has a van, once each regardless of how many vans match."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    return join(parcels, vans, "depot", "leftsemi")


def sql_join_left_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels whose depot has a van, using Spark SQL."""
    register_tables(spark, data_dir, "parcels", "vans")
    return sql_join(spark, "parcels", "LEFT SEMI JOIN", "vans", on="depot")


def std_semi_via_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels whose depot has a van, using a standard SQL correlated EXISTS subquery."""
    register_tables(spark, data_dir, "parcels", "vans")
    return standard_join(spark, "parcels", "semi", "vans", on="depot")


SEMI_JOIN_SQL = """
SELECT * FROM parcels p WHERE EXISTS (SELECT 1 FROM vans v WHERE v.depot = p.depot)
"""


def join_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join parcels with shifts."""
    parcels, shifts = load_tables(spark, data_dir, "parcels", "shifts")
    return join(parcels, shifts, how="cross")


def sql_join_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join parcels with shifts, using SQL."""
    register_tables(spark, data_dir, "parcels", "shifts")
    return sql_join(spark, "parcels", "CROSS JOIN", "shifts")


CROSS_JOIN_SQL = "SELECT * FROM parcels CROSS JOIN shifts"


def std_cross_via_full_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join parcels with shifts via a full join on a constant, null-padding an empty side."""
    register_tables(spark, data_dir, "parcels", "shifts")
    return standard_join(spark, "parcels", "cross", "shifts")


PADDED_CROSS_JOIN_SQL = "SELECT * FROM parcels FULL JOIN shifts ON TRUE"

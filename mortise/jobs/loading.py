"""Ingestion and output jobs: the raw parcel feed, temp views, SQL scripts and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortise.jobs.tables import SCHEMAS, load_table, load_validated_tables
from mortise.operators.joins import join
from mortise.operators.nulls import build_null_report
from mortise.sinks.preview import preview
from mortise.sinks.scratch import get_output_folder
from mortise.sinks.stored import overwrite_table
from mortise.sources.delimited import ParsedLines, parse_lines
from mortise.sources.scripts import run_sql, store_sql
from mortise.sources.views import publish

FEED_SCHEMA = "depot INT NOT NULL, item STRING, size_class STRING"


def _parse_feed(spark: SparkSession, data_dir: str) -> ParsedLines:
    return parse_lines(
        load_table(spark, data_dir, "parcel_feed"), "raw_line", FEED_SCHEMA
    )


CHECKED_FEED_SQL = """
SELECT line_id, raw_line, TRY_CAST(f[1] AS INTEGER) AS depot,
       nullif(f[2], '') AS item, nullif(f[3], '') AS size_class,
       CASE WHEN raw_line IS NULL OR len(f) <> 3 THEN 'field_count'
            WHEN f[1] = '' THEN 'null_key'
            WHEN NOT regexp_full_match(f[1], '-?[0-9]+') THEN 'not_integer'
            WHEN TRY_CAST(f[1] AS INTEGER) IS NULL THEN 'out_of_range' END AS reason
FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM parcel_feed)
"""


def source_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid feed lines into typed parcel rows.

    A valid line has three tab-separated fields, the first of which is a 32-bit integer. Empty
    strings become null, and all other strings are preserved exactly.
    """
    return _parse_feed(spark, data_dir).valid.drop("line_id")


TYPED_FEED_SQL = (
    f"SELECT depot, item, size_class FROM ({CHECKED_FEED_SQL}) WHERE reason IS NULL"
)


def source_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed lines that fail schema validation, with the reason, for reporting upstream."""
    return _parse_feed(spark, data_dir).rejected


REJECTED_FEED_SQL = f"""
SELECT line_id, raw_line, reason FROM ({CHECKED_FEED_SQL}) WHERE reason IS NOT NULL
"""


def feed_join_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid feed lines to ``quarantine`` and valid ones, joined with vans, to ``parcels``.

    An invalid line must not fail the load or be silently dropped: every ``line_id`` is written to
    exactly one of the two tables. The result is read back from ``parcels``.
    """
    folder = get_output_folder(spark, output_dir, "feed_join_to_table")
    feed = _parse_feed(spark, data_dir)
    overwrite_table(feed.rejected, folder / "quarantine")
    parcels = feed.valid.withColumn("depot", F.col("depot").cast("long"))
    joined = join(parcels, load_table(spark, data_dir, "vans"), "depot", "left")
    return overwrite_table(joined, folder / "parcels").read()


FEED_WITH_VANS_SQL = f"""
SELECT line_id, f.depot::BIGINT AS left_depot, item, size_class, v.depot AS right_depot, van, shift
FROM ({CHECKED_FEED_SQL}) f LEFT JOIN vans v ON f.depot = v.depot
WHERE reason IS NULL
"""


def source_temp_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``vans`` as the temp view ``roster``, replace it with ``vans_next`` and query it."""
    publish(roster=load_table(spark, data_dir, "vans"))
    publish(roster=load_table(spark, data_dir, "vans_next"))
    return spark.sql("SELECT * FROM roster")


NEXT_ROSTER_SQL = "SELECT * FROM vans_next"


def source_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers with their urgent orders, using a SQL query that contains comments."""
    tables = {
        name: load_table(spark, data_dir, name) for name in ("customer", "orders")
    }
    return run_sql(spark, CUSTOMERS_WITH_URGENT_ORDERS_SQL, tables)


CUSTOMERS_WITH_URGENT_ORDERS_SQL = """
SELECT c_custkey, c_name,
       o_custkey AS hi_cust,
       o_orderstatus AS hi_status,
       CAST(year(o_orderdate) AS STRING) AS hi_year  -- null for an order without a date
FROM customer
LEFT JOIN  -- so that customers who have no urgent order stay
     orders
  ON c_custkey = o_custkey
 -- In a WHERE clause, this test would drop them again.
 AND o_orderpriority = '1-URGENT'
"""


def sql_script_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a SQL script and write its result: parcels with no van tomorrow, with their depot name.

    The ``mortise sql`` command does the same for any script and tables.
    """
    folder = get_output_folder(spark, output_dir, "sql_script_to_table")
    tables = {
        name: load_table(spark, data_dir, name)
        for name in ("parcels", "vans_next", "depots")
    }
    return store_sql(folder / "stranded", STRANDED_PARCELS_SCRIPT, tables)


STRANDED_PARCELS_SCRIPT = """
-- Parcels whose depot isn't on tomorrow's roster; repeats stay.
CREATE OR REPLACE TEMPORARY VIEW stranded AS
SELECT p.*
FROM parcels AS p
LEFT ANTI JOIN vans_next AS v ON p.depot = v.depot;

SELECT s.*, IF(d.depot IS NULL, '-- unlisted; ask', d.depot_name) AS depot_name
FROM stranded AS s
LEFT JOIN  -- the register lacks some depots
     depots AS d ON s.depot = d.depot;
"""

STRANDED_PARCELS_SQL = """
SELECT p.*, if(d.depot IS NULL, '-- unlisted; ask', depot_name) AS depot_name
FROM parcels p LEFT JOIN depots d ON p.depot = d.depot
WHERE NOT EXISTS (SELECT 1 FROM vans_next v WHERE v.depot = p.depot)
"""


def join_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column nullability and null counts for three tables and their seven joins.

    The report shows which columns can be declared NOT NULL when a join result is persisted. Inputs
    with a null key or a type mismatch are rejected.
    """
    return build_null_report(
        load_validated_tables(spark, data_dir, "parcels", "vans", "shifts"), on="depot"
    )


def _null_counts_sql(
    subject: str, from_clause: str, tables: str, null_padded_tables: str = ""
) -> str:
    fields = [
        (t, column_ddl.split()[0])
        for t in tables.split()
        for column_ddl in SCHEMAS[t].split(", ")
    ]
    return " UNION ALL ".join(
        f"SELECT '{subject}' AS subject, {position} AS column_no, '{table}.{name}' AS source_column, "
        f"{name not in ('depot', 'slot') or table in null_padded_tables} AS is_nullable, "
        f"count(*) - count({table}.{name}) AS n_null FROM {from_clause}"
        for position, (table, name) in enumerate(fields, 1)
    )


_DEPOT_JOIN_CLAUSE = "JOIN vans ON parcels.depot = vans.depot"
NULL_COUNTS_SQL = "\nUNION ALL ".join(
    [
        *(_null_counts_sql(name, name, name) for name in ("parcels", "vans", "shifts")),
        _null_counts_sql("inner", f"parcels {_DEPOT_JOIN_CLAUSE}", "parcels vans"),
        _null_counts_sql(
            "left", f"parcels LEFT {_DEPOT_JOIN_CLAUSE}", "parcels vans", "vans"
        ),
        _null_counts_sql(
            "right", f"parcels RIGHT {_DEPOT_JOIN_CLAUSE}", "parcels vans", "parcels"
        ),
        _null_counts_sql(
            "full", f"parcels FULL {_DEPOT_JOIN_CLAUSE}", "parcels vans", "parcels vans"
        ),
        _null_counts_sql("anti", f"parcels ANTI {_DEPOT_JOIN_CLAUSE}", "parcels"),
        _null_counts_sql("semi", f"parcels SEMI {_DEPOT_JOIN_CLAUSE}", "parcels"),
        _null_counts_sql("cross", "parcels, shifts", "parcels shifts"),
    ]
)


def sink_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first 20 parcels, ordered by all columns."""
    return preview(load_table(spark, data_dir, "parcels"))


FIRST_PARCELS_SQL = """
SELECT * FROM parcels ORDER BY depot, item NULLS LAST, size_class NULLS LAST LIMIT 20
"""

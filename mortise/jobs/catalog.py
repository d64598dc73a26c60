"""Jobs over the full join catalog: previews, summaries and equivalence checks."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortise.functions.columns import total
from mortise.jobs import joins
from mortise.jobs.audits import JOIN_SIZES_SQL
from mortise.jobs.tables import load_tables, register_validated_tables, register_tables
from mortise.operators.catalog import JoinCatalog
from mortise.operators.counting import joined_row_count, count_rows_per_key
from mortise.operators.identities import check_identities
from mortise.operators.joins import join
from mortise.operators.sql_joins import sql_join
from mortise.plans.hot_keys import NO_SKEW
from mortise.plans.kinds import (
    API_JOIN_ALIASES,
    SQL_JOIN_ALIASES,
    JoinKind,
    get_alternate_aliases,
)
from mortise.sinks.scratch import materialize_all_if_large
from mortise.sources.views import publish


def join_catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and register parcels and vans, then preview both tables and all 17 join forms.

    This gives a quick look at each join's output. Input with a null depot or a wrong column type
    is rejected.
    """
    register_validated_tables(spark, data_dir, "parcels", "vans")
    return JoinCatalog(spark, "parcels", "vans", on="depot").previews()


def open_catalog(spark: SparkSession, data_dir: str) -> JoinCatalog:
    """Validate and register the tables, and return a catalog of each join form's full result."""
    register_validated_tables(spark, data_dir, "parcels", "vans", "shifts")
    return JoinCatalog(spark, "parcels", "vans", on="depot", cross_with="shifts")


def join_catalog_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, distinct and null-padded rows for each of the 17 join forms.

    The full results remain available in the session as views such as ``parcels_left_api``.
    """
    catalog = open_catalog(spark, data_dir)
    publish(
        **{
            f"parcels_{kind}_{form}": df
            for (kind, form), df in catalog.results().items()
        }
    )
    return catalog.summary()


FORM_SUMMARY_SQL = f"""
WITH results(join_type, forms, content, is_padded) AS (
  SELECT 'inner', ['api', 'sql'], to_json(r), false FROM ({joins.INNER_JOIN_SQL}) r
  UNION ALL
  SELECT 'left', ['api', 'sql'], to_json(r), right_depot IS NULL FROM ({joins.LEFT_JOIN_SQL}) r
  UNION ALL
  SELECT 'right', ['api', 'sql'], to_json(r), left_depot IS NULL FROM ({joins.RIGHT_JOIN_SQL}) r
  UNION ALL
  SELECT 'full', ['api', 'sql'], to_json(r), left_depot IS NULL OR right_depot IS NULL
  FROM ({joins.FULL_JOIN_SQL}) r
  UNION ALL
  SELECT 'anti', ['api', 'sql', 'standard_sql'], to_json(r), false FROM ({joins.ANTI_JOIN_SQL}) r
  UNION ALL
  SELECT 'semi', ['api', 'sql', 'standard_sql'], to_json(r), false FROM ({joins.SEMI_JOIN_SQL}) r
  UNION ALL
  SELECT 'cross', ['api', 'sql'], to_json(r), false FROM ({joins.CROSS_JOIN_SQL}) r
  UNION ALL
  SELECT 'cross', ['standard_sql'], to_json(r), depot IS NULL OR slot IS NULL
  FROM ({joins.PADDED_CROSS_JOIN_SQL}) r
), all_forms AS (
  SELECT * FROM unnest(['inner', 'left', 'right', 'full', 'anti', 'semi', 'cross']) t(join_type),
                unnest(['api', 'sql', 'standard_sql']) f(form)
  WHERE form <> 'standard_sql' OR join_type IN ('anti', 'semi', 'cross')
), counted AS (
  SELECT join_type, unnest(forms) AS form, count(*) AS n, count(DISTINCT content) AS different,
         count(*) FILTER (is_padded) AS padded
  FROM results GROUP BY join_type, forms
)
SELECT join_type, form, coalesce(n, 0) AS n_rows, coalesce(different, 0) AS n_distinct,
       coalesce(padded, 0) AS n_padded
FROM all_forms LEFT JOIN counted USING (join_type, form)
"""


def join_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each of the ten SQL forms returns the same rows as the DataFrame API.

    ``n_diff`` is the number of rows that differ, so 0 means the rewrite is safe.
    """
    register_tables(spark, data_dir, "parcels", "vans", "shifts")
    return JoinCatalog(
        spark, "parcels", "vans", on="depot", cross_with="shifts"
    ).equivalence()


FORM_EQUIVALENCE_SQL = f"""
SELECT join_type, form, n_rows, if(join_type = 'cross', n_padded, 0) AS n_diff
FROM ({FORM_SUMMARY_SQL}) WHERE form <> 'api'
"""


def join_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which union rewrites of outer joins hold on this data or drop or duplicate rows."""
    parcels, vans = load_tables(spark, data_dir, "parcels", "vans")
    return check_identities(parcels, vans, "depot")


UNION_REWRITES_SQL = f"""
WITH pieces(piece, content) AS (
  SELECT 'inner', to_json(r) FROM ({joins.INNER_JOIN_SQL}) r
  UNION ALL SELECT 'left', to_json(r) FROM ({joins.LEFT_JOIN_SQL}) r
  UNION ALL SELECT 'right', to_json(r) FROM ({joins.RIGHT_JOIN_SQL}) r
  UNION ALL SELECT 'full', to_json(r) FROM ({joins.FULL_JOIN_SQL}) r
  UNION ALL SELECT if(right_depot IS NULL, 'left_only', 'right_only'), to_json(r)
            FROM ({joins.UNMATCHED_SQL}) r
  UNION ALL SELECT 'semi', to_json(r) FROM ({joins.SEMI_JOIN_SQL}) r
  UNION ALL SELECT 'anti', to_json(r) FROM ({joins.ANTI_JOIN_SQL}) r
  UNION ALL SELECT 'parcels', to_json(r) FROM parcels r
), claims(claim, expected, parts, keeps_repeats) AS (
  VALUES ('left_union_all', 'left', ['inner', 'left_only'], true),
         ('right_union_all', 'right', ['inner', 'right_only'], true),
         ('full_union_all', 'full', ['left', 'right'], true),
         ('left_union', 'left', ['inner', 'left_only'], false),
         ('right_union', 'right', ['inner', 'right_only'], false),
         ('full_union', 'full', ['left', 'right'], false),
         ('semi_plus_anti', 'parcels', ['semi', 'anti'], true)
), copies AS (
  SELECT claim, count(*) FILTER (piece = expected) AS e,
         count(*) FILTER (list_contains(parts, piece)) AS in_parts,
         if(keeps_repeats, in_parts, least(in_parts, 1)) AS r
  FROM claims LEFT JOIN pieces ON piece = expected OR list_contains(parts, piece)
  GROUP BY claim, keeps_repeats, content
)
SELECT claim, sum(e)::BIGINT AS n_expected, sum(r)::BIGINT AS n_rewritten,
       sum(abs(e - r))::BIGINT AS n_diff
FROM copies GROUP BY claim
"""


def join_type_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the join's rows for each of the 11 join type aliases in the DataFrame API."""
    parcel_counts, van_counts = _count_by_depot(spark, data_dir)
    return _count_rows_by_alias(
        get_alternate_aliases(API_JOIN_ALIASES),
        lambda how: join(parcel_counts, van_counts, "depot", how, skew=NO_SKEW),
    )


API_SYNONYM_SIZES_SQL = f"""
SELECT unnest(spellings) AS spelling, join_type, n_rows::BIGINT AS n_rows
FROM (VALUES ('left', ['leftouter', 'left_outer']), ('right', ['rightouter', 'right_outer']),
             ('full', ['outer', 'fullouter', 'full_outer']), ('anti', ['anti', 'left_anti']),
             ('semi', ['semi', 'left_semi'])) s(join_type, spellings)
JOIN ({JOIN_SIZES_SQL}) USING (join_type)
"""


def sql_join_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the join's rows for each of the five join type aliases in SQL."""
    parcel_counts, van_counts = _count_by_depot(spark, data_dir)
    publish(parcel_tally=parcel_counts, van_tally=van_counts)
    return _count_rows_by_alias(
        get_alternate_aliases(SQL_JOIN_ALIASES),
        lambda how: sql_join(
            spark, "parcel_tally", how, "van_tally", "depot", skew=NO_SKEW
        ),
    )


SQL_SYNONYM_SIZES_SQL = f"""
SELECT spelling, join_type, n_rows::BIGINT AS n_rows
FROM (VALUES ('LEFT OUTER JOIN', 'left'), ('RIGHT OUTER JOIN', 'right'),
             ('FULL OUTER JOIN', 'full'), ('ANTI JOIN', 'anti'),
             ('SEMI JOIN', 'semi')) s(spelling, join_type)
JOIN ({JOIN_SIZES_SQL}) USING (join_type)
"""


def _count_by_depot(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Count parcels and vans per depot. Joining the counts gives exact sizes without fan-out."""
    register_tables(spark, data_dir, "parcels", "vans")
    counts = [
        count_rows_per_key(spark.table(name), "depot") for name in ("parcels", "vans")
    ]
    return materialize_all_if_large(*counts)


def _count_rows_by_alias(
    aliases: dict[str, JoinKind], run_join: Callable[[str], DataFrame]
) -> DataFrame:
    def count_rows(alias: str, kind: JoinKind) -> DataFrame:
        joined = run_join(alias)
        return joined.select(
            F.lit(alias).alias("spelling"),
            F.lit(kind.value).alias("join_type"),
            total(joined_row_count(joined, "n_rows")).alias("n_rows"),
        )

    return reduce(DataFrame.union, [count_rows(*entry) for entry in aliases.items()])

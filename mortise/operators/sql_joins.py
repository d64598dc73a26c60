"""SQL implementations of the seven join types over named tables.

Every join has a Spark SQL form. Anti, semi and cross joins also have a standard SQL form, for
engines that lack those keywords. Results match those of :func:`mortise.operators.joins.join`,
and hot keys are salted in the same way.
"""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from mortise.functions.columns import quoted
from mortise.operators.joins import get_result_columns
from mortise.plans.hot_keys import SkewProfile, prepare_join_inputs
from mortise.plans.keys import JoinKeys, On
from mortise.plans.kinds import JoinKind
from mortise.plans.sizing import estimated_bytes, fits_broadcast
from mortise.sources.views import temporary_view

_KEYED_JOIN = """
SELECT *
FROM {left} AS l
{keywords} {right} AS r ON {condition}
"""

_CROSS_JOIN = "SELECT * FROM {left} AS l CROSS JOIN {right} AS r"

# Test a join key for null, since only keys are guaranteed non-null on the right side of a match.
# DISTINCT avoids join fan-out on rows that the filter would discard anyway.
_ANTI_VIA_IS_NULL = """
SELECT l.*
FROM {left} AS l
LEFT JOIN (SELECT DISTINCT {right_keys} FROM {right}) AS r ON {condition}
WHERE r.{first_right_key} IS NULL
"""

_SEMI_VIA_EXISTS = """
SELECT l.*
FROM {left} AS l
WHERE EXISTS (SELECT 1 FROM {right} AS r WHERE {condition})
"""

_CROSS_VIA_FULL_JOIN = "SELECT * FROM {left} AS l FULL JOIN {right} AS r ON TRUE"

# For FULL JOIN ... ON TRUE, Spark broadcasts the smaller side regardless of its size or the
# session's broadcast threshold.
_FULL_JOIN_BROADCAST_BYTES = 32 * 1024 * 1024

_CROSS_WITH_PADDING = """
SELECT * FROM {left} AS l, {right} AS r
UNION ALL
SELECT * FROM {left} AS l LEFT JOIN (SELECT * FROM {right} WHERE FALSE) AS r ON TRUE
WHERE NOT EXISTS (SELECT 1 FROM {right})
UNION ALL
SELECT * FROM (SELECT * FROM {left} WHERE FALSE) AS l RIGHT JOIN {right} AS r ON TRUE
WHERE NOT EXISTS (SELECT 1 FROM {left})
"""

STANDARD_KINDS = (JoinKind.ANTI, JoinKind.SEMI, JoinKind.CROSS)


def sql_join(
    spark: SparkSession,
    left: str,
    keywords: str,
    right: str,
    on: On | None = None,
    *,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Run ``SELECT * FROM left <keywords> right ON <keys>`` with any Spark SQL join keywords."""
    kind = JoinKind.from_sql(keywords)
    if kind is JoinKind.CROSS:
        return _run_unkeyed(spark, _CROSS_JOIN, left, right, on)
    statement = _KEYED_JOIN.replace("{keywords}", keywords)
    return _run_keyed(spark, statement, left, right, on, kind, skew)


def standard_join(
    spark: SparkSession,
    left: str,
    how: str,
    right: str,
    on: On | None = None,
    *,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Run an anti, semi or cross join in standard SQL.

    The standard cross join is a full join on a constant. It differs from a true cross join in one
    case: when exactly one table is empty, it returns the other one padded with nulls. It raises
    unless one table is small enough to broadcast; :func:`padded_cross_join` has no such limit.
    """
    kind = JoinKind.from_api(how)
    if kind not in STANDARD_KINDS:
        raise ValueError(f"{kind.keywords} is standard SQL already; use sql_join()")
    if kind is JoinKind.CROSS:
        smaller_df = min(map(spark.table, (left, right)), key=estimated_bytes)
        if estimated_bytes(
            smaller_df
        ) > _FULL_JOIN_BROADCAST_BYTES and not fits_broadcast(smaller_df):
            raise ValueError(
                f"FULL JOIN ... ON TRUE would broadcast {left} or {right}, and both are too large; "
                "padded_cross_join() gives the same rows without a broadcast"
            )
        return _run_unkeyed(spark, _CROSS_VIA_FULL_JOIN, left, right, on)
    statement = _ANTI_VIA_IS_NULL if kind is JoinKind.ANTI else _SEMI_VIA_EXISTS
    return _run_keyed(spark, statement, left, right, on, kind, skew)


def padded_cross_join(spark: SparkSession, left: str, right: str) -> DataFrame:
    """Emulate ``FULL JOIN ... ON TRUE`` with a standard SQL union, for two large tables."""
    return _run_unkeyed(spark, _CROSS_WITH_PADDING, left, right, None)


def _run_unkeyed(
    spark: SparkSession, statement: str, left: str, right: str, on: On | None
) -> DataFrame:
    if on is not None:
        raise ValueError("a cross join takes no key")
    result_columns = get_result_columns(
        spark.table(left), spark.table(right), JoinKind.CROSS
    )
    return spark.sql(statement.format(left=left, right=right)).toDF(*result_columns)


def _run_keyed(
    spark: SparkSession,
    statement: str,
    left: str,
    right: str,
    on: On | None,
    kind: JoinKind,
    skew: SkewProfile | None,
) -> DataFrame:
    left_df = spark.table(left)
    right_df = spark.table(right)
    inputs = prepare_join_inputs(left_df, right_df, JoinKeys.of(on), kind, skew)

    def as_view(
        prepared_df: DataFrame, source_df: DataFrame, name: str
    ) -> AbstractContextManager[str]:
        return (
            nullcontext(name)
            if prepared_df is source_df
            else temporary_view(prepared_df)
        )

    with as_view(inputs.left, left_df, left) as left_view, as_view(
        inputs.right, right_df, right
    ) as right_view:
        query = statement.format(
            left=left_view,
            right=right_view,
            condition=inputs.keys.sql("l", "r"),
            right_keys=", ".join(map(quoted, dict.fromkeys(inputs.keys.right))),
            first_right_key=quoted(inputs.keys.right[0]),
        )
        return inputs.finish(spark.sql(query)).toDF(
            *get_result_columns(left_df, right_df, kind)
        )

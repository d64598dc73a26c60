"""Lookup joins that return one row per left row, even if the right side has duplicate keys.

The right side is reduced to one row per key before the join to avoid fan-out. Results contain the
left columns followed by the lookup columns, excluding the right join key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import (
    all_not_null,
    column,
    columns,
    get_joined_column_names,
    nulls_last_struct,
    columns_except,
)
from mortise.operators.joins import join
from mortise.plans.hot_keys import SkewProfile, hot_keys, salt_join_inputs
from mortise.plans.keys import JoinKeys, On
from mortise.plans.sizing import fits_broadcast, estimate_num_partitions
from mortise.sinks.scratch import materialize_if_large


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: On,
    how: str = "left",
    *,
    null_safe: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add the non-key columns of ``right``, which must have at most one row per key.

    ``how`` is ``"left"`` or ``"inner"``. ``skewed_like`` is sampled for hot keys instead of
    ``left``; use it when ``left`` is a stream or is expensive to recompute.

    The partition count of a shuffled lookup scales with input size. This bounds how much each task
    sorts, both for the join and for a downstream partitioned write.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is a left or an inner join, not {how!r}")
    keys = JoinKeys.of(on, null_safe)
    skew_source = left if skewed_like is None else skewed_like
    left_hot_keys = num_partitions = None
    if not fits_broadcast(right):
        num_partitions = estimate_num_partitions(left, right)
        left_hot_keys = hot_keys(skew_source, keys.left, num_partitions)
    inputs = salt_join_inputs(
        left, right, keys, SkewProfile(left=left_hot_keys)
    ).in_partitions(num_partitions)
    value_cols = columns_except(right, keys.right)
    return (
        inputs.left.alias("l")
        .join(inputs.right.alias("r"), inputs.keys.condition("l", "r"), how)
        .select(*columns(left.columns, "l"), *columns(value_cols, "r"))
        .toDF(*get_joined_column_names(left.columns, value_cols))
    )


def flag_matches(
    left: DataFrame,
    right: DataFrame,
    on: On,
    flag: str,
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag`` for whether each row has a match: a semi and anti join in one pass."""
    right_keys = right.select(*columns(JoinKeys.of(on).right)).distinct()
    if left.isStreaming:
        right_keys = materialize_if_large(right_keys)
    flagged = lookup(
        left, right_keys.withColumn(flag, F.lit(True)), on, skewed_like=skewed_like
    )
    return flagged.withColumn(flag, column(flag).isNotNull())


def lookup_min_match(
    left: DataFrame, right: DataFrame, on: On, order_by: Sequence[str]
) -> DataFrame:
    """Add the ``order_by`` columns of the first match (ascending, nulls last) and ``n_matches``."""
    keys = columns(JoinKeys.of(on).right)
    min_per_key = (
        right.groupBy(*keys)
        .agg(
            F.min(nulls_last_struct(order_by)).alias("__least"),
            F.count("*").alias("n_matches"),
        )
        .select(*keys, *columns(order_by, "__least"), "n_matches")
    )
    return lookup(left, min_per_key, on).withColumn(
        "n_matches", F.coalesce("n_matches", F.lit(0))
    )


def nest_matches(left: DataFrame, right: DataFrame, on: On, into: str) -> DataFrame:
    """Add an array of all matching rows, sorted with nulls last, or empty if there is no match.

    Each array is built once per key rather than once per left row. It must fit in a single output
    row, so use a regular join if a key can have millions of matches.
    """
    keys = JoinKeys.of(on).right
    if hot_keys(right, keys) is not None:
        # Avoid collecting a huge array for a key that is absent from the left side.
        right = join(right, left, JoinKeys.of(on).flipped(), "semi")
    value_cols = columns_except(right, keys)
    sorted_rows = F.sort_array(F.collect_list(nulls_last_struct(value_cols)))
    matches = F.transform(
        sorted_rows,
        lambda row: F.struct(*[row[name].alias(name) for name in value_cols]),
    )
    matches_per_key = (
        right.filter(all_not_null(keys))
        .groupBy(*columns(keys))
        .agg(matches.alias(into))
    )
    empty_array = F.array().cast(matches_per_key.schema[into].dataType)
    return lookup(left, matches_per_key, on).withColumn(
        into, F.coalesce(column(into), empty_array)
    )


@dataclass(frozen=True)
class CheckedJoin:
    """The result of :func:`checked_join`.

    ``rows`` has one row per left row. Rows flagged ``is_ambiguous`` have null right columns.
    ``ambiguous_keys`` lists the right keys that have conflicting rows, with their ``n_rows``.
    """

    rows: DataFrame
    ambiguous_keys: DataFrame


def checked_join(left: DataFrame, right: DataFrame, on: On) -> CheckedJoin:
    """Run a many-to-one left join, flagging keys with conflicting right rows as ambiguous.

    Exact duplicates count as one row: a key is unambiguous when its min and max rows are equal.
    """
    keys = JoinKeys.of(on).right
    row_struct = F.struct(*columns(right.columns))
    per_key = materialize_if_large(
        right.filter(all_not_null(keys))
        .groupBy(*columns(keys))
        .agg(
            F.when(F.min(row_struct) == F.max(row_struct), F.min(row_struct)).alias(
                "__only"
            ),
            F.count("*").alias("__rows"),
        )
    )
    is_ambiguous = F.col("__rows").isNotNull() & F.col("__only").isNull()
    joined = lookup(left, per_key, on).select(
        *columns(left.columns), "__only.*", is_ambiguous
    )
    return CheckedJoin(
        joined.toDF(
            *get_joined_column_names(left.columns, right.columns), "is_ambiguous"
        ),
        per_key.filter(is_ambiguous).select(
            *columns(keys), F.col("__rows").alias("n_rows")
        ),
    )

"""Per-key row counts, used to compute statistics for large joins without running them.

Counts are partially aggregated before the shuffle, so a hot key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import (
    SIDE_PREFIXES,
    all_not_null,
    as_column_list,
    columns,
)
from mortise.plans.keys import JoinKeys, On


def count_by(tables: Mapping[str, DataFrame], by: str | Sequence[str]) -> DataFrame:
    """Return one row per value of ``by`` in any table, with a count column named after each table.

    This is equivalent to a full outer join of the per-table counts, but needs only one shuffle.
    Null is grouped like any other value.
    """
    key_cols = as_column_list(by)
    tagged = [
        table.select(*columns(key_cols), F.lit(position).alias("__table"))
        for position, table in enumerate(tables.values())
    ]
    counts = [
        F.count_if(F.col("__table") == position).alias(name)
        for position, name in enumerate(tables)
    ]
    return reduce(DataFrame.union, tagged).groupBy(*columns(key_cols)).agg(*counts)


def count_rows_by_join_key(left: DataFrame, right: DataFrame, on: On) -> DataFrame:
    """Return ``n_left`` and ``n_right`` per join key, counting each side's null keys separately."""
    keys = JoinKeys.of(on)

    def select_keys(
        table: DataFrame, key_cols: tuple[str, ...], side_id: int
    ) -> DataFrame:
        null_key_tag = F.when(all_not_null(key_cols), 0).otherwise(side_id)
        return table.select(*columns(key_cols), null_key_tag).toDF(
            *keys.left, "__apart"
        )

    sides = {
        "n_left": select_keys(left, keys.left, 1),
        "n_right": select_keys(right, keys.right, 2),
    }
    return count_by(sides, [*keys.left, "__apart"]).drop("__apart")


def count_rows_per_key(
    table: DataFrame, by: str | Sequence[str], *, distinct: bool = False
) -> DataFrame:
    """Return ``n_rows`` per key, plus the ``n_distinct`` row count if ``distinct`` is true."""
    key_cols = columns(as_column_list(by))
    if not distinct:
        return table.groupBy(*key_cols).agg(F.count("*").alias("n_rows"))
    row_counts = table.groupBy(*columns(table.columns)).agg(
        F.count("*").alias("__copies")
    )
    return row_counts.groupBy(*key_cols).agg(
        F.sum("__copies").alias("n_rows"), F.count("*").alias("n_distinct")
    )


def blocks(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return :func:`count_rows_per_key` with ``n_distinct``, grouping all-null rows separately.

    All-null rows from either table become identical once null-padded by an outer join.
    ``is_filled`` is null for these rows and true for all others, so two rows of joined counts can
    represent identical result rows only if both their keys and flags match.
    """
    any_not_null = reduce(or_, [col.isNotNull() for col in columns(table.columns)])
    flagged = table.withColumn("is_filled", F.when(any_not_null, True))
    return count_rows_per_key(flagged, [*keys, "is_filled"], distinct=True)


def joined_row_count(joined_counts: DataFrame, count_col: str) -> Column:
    """Return the number of actual join rows represented by each row of joined per-key counts.

    ``count_col`` is ``n_rows`` or ``n_distinct``. For a match, the two sides' counts are
    multiplied. A null-padded or absent side counts as one.
    """
    if count_col in joined_counts.columns:
        return F.col(count_col)
    left_count, right_count = (
        F.coalesce(prefix + count_col, F.lit(1)) for prefix in SIDE_PREFIXES
    )
    return left_count * right_count

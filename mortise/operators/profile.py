"""Exact join profiling without running the join: sizes, hot keys, duplicates and orphan keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mortise.functions.columns import (
    explode_records,
    column,
    columns,
    get_joined_column_names,
    total,
)
from mortise.operators.counting import (
    count_by,
    count_rows_by_join_key,
    count_rows_per_key,
)
from mortise.operators.joins import aliased_join
from mortise.plans.keys import JoinKeys, On
from mortise.plans.kinds import JoinKind
from mortise.sinks.scratch import materialize_if_large


def join_rows_per_key(m: Column, n: Column) -> dict[JoinKind, Column]:
    """Return each equi-join's output row count for a key with ``m`` left and ``n`` right rows."""
    pairs = m * n
    left_only = F.when(n == 0, m).otherwise(0)
    right_only = F.when(m == 0, n).otherwise(0)
    return {
        JoinKind.INNER: pairs,
        JoinKind.LEFT: pairs + left_only,
        JoinKind.RIGHT: pairs + right_only,
        JoinKind.FULL: pairs + left_only + right_only,
        JoinKind.ANTI: left_only,
        JoinKind.SEMI: m - left_only,
    }


def compute_join_sizes(counts: DataFrame) -> DataFrame:
    """Compute ``n_rows`` for all seven join types from :func:`count_rows_by_join_key` output.

    Decimal arithmetic keeps the counts exact beyond 64 bits.
    """
    m, n = (F.col(name).cast("decimal(19,0)") for name in ("n_left", "n_right"))
    sizes = {
        kind: total(row_count) for kind, row_count in join_rows_per_key(m, n).items()
    }
    sizes[JoinKind.CROSS] = total(m) * total(n)
    return counts.select(
        explode_records(
            {"join_type": F.lit(kind.value), "n_rows": size.cast("decimal(38,0)")}
            for kind, size in sizes.items()
        )
    )


def profile_matches(counts: DataFrame) -> DataFrame:
    """Count keys, rows and pairs by join cardinality from :func:`count_rows_by_join_key` output."""
    m, n = F.col("n_left"), F.col("n_right")
    match_conditions = {
        "left_only": n == 0,
        "right_only": m == 0,
        "one_to_one": (m == 1) & (n == 1),
        "one_to_many": (m == 1) & (n > 1),
        "many_to_one": (m > 1) & (n == 1),
        "many_to_many": (m > 1) & (n > 1),
    }
    metrics = {"n_keys": F.lit(1), "n_left": m, "n_right": n, "n_pairs": m * n}
    return counts.select(
        explode_records(
            {"match_kind": F.lit(kind)}
            | {name: total(F.when(condition, value)) for name, value in metrics.items()}
            for kind, condition in match_conditions.items()
        )
    )


def find_top_join_keys(
    left: DataFrame, right: DataFrame, on: On, top: int
) -> DataFrame:
    """Return the ``top`` keys by pair count, with their rank (``place``) and share of all pairs."""
    keys = columns(JoinKeys.of(on).left)
    matched_df = (
        count_rows_by_join_key(left, right, on)
        .withColumn("n_pairs", F.col("n_left") * F.col("n_right"))
        .filter(F.col("n_pairs") > 0)
    )
    total_pairs = matched_df.agg(
        F.sum(F.col("n_pairs").cast("decimal(28,0)")).cast("double")
    ).scalar()
    sort_order = [F.desc("n_pairs"), *keys]
    return (
        matched_df.orderBy(*sort_order)
        .limit(top)
        .select(
            *keys,
            F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
            "n_left",
            "n_right",
            "n_pairs",
            (F.col("n_pairs") / total_pairs).alias("pair_share"),
        )
    )


def find_duplicate_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row.

    ``repeat_kind`` is ``full`` if a key's rows are all identical, ``partial`` if they are all
    distinct, and ``mixed`` otherwise.
    """
    duplicate_kind = (
        F.when(F.col("n_distinct") == 1, "full")
        .when(F.col("n_distinct") == F.col("n_rows"), "partial")
        .otherwise("mixed")
    )
    duplicates_df = count_rows_per_key(df, key, distinct=True).filter(
        F.col("n_rows") > 1
    )
    return duplicates_df.withColumn("repeat_kind", duplicate_kind)


def count_orphan_keys(
    reference_df: DataFrame, foreign_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """For each labelled single-column DataFrame, count the values missing from ``reference_df``.

    All foreign keys are checked in one shuffle. Nulls are counted separately, not as orphans.
    """
    count_columns = {label: f"n_{index}" for index, label in enumerate(foreign_keys)}
    dfs = {count_columns[label]: df for label, df in foreign_keys.items()}
    dfs["n_listed"] = reference_df
    counts = count_by({name: df.toDF("key") for name, df in dfs.items()}, "key")
    is_orphan = F.col("key").isNotNull() & (F.col("n_listed") == 0)
    return counts.select(
        explode_records(
            {
                "source_column": F.lit(label),
                "n_rows": total(F.col(count_column)),
                "n_null": total(F.when(F.col("key").isNull(), F.col(count_column))),
                "n_orphan_rows": total(F.when(is_orphan, F.col(count_column))),
                "n_orphan_keys": F.count_if(is_orphan & (F.col(count_column) > 0)),
            }
            for label, count_column in count_columns.items()
        )
    )


def match_rate(
    left: DataFrame, right: DataFrame, on: On, attributes: DataFrame, by: str
) -> DataFrame:
    """Compute ``n_rows``, ``n_matched`` and ``match_rate`` of the left rows, grouped by ``by``.

    ``by`` is looked up in ``attributes``, which must have one row per key and use the left key
    names. Keys missing from it are grouped under null.
    """
    keys = list(JoinKeys.of(on).left)
    matched_count = F.when(F.col("n_right") > 0, F.col("n_left"))
    return (
        count_rows_by_join_key(left, right, on)
        .filter(F.col("n_left") > 0)
        .join(attributes.select(*columns([*keys, by])), keys, "left")
        .groupBy(column(by))
        .agg(F.sum("n_left").alias("n_rows"), total(matched_count).alias("n_matched"))
        .withColumn("match_rate", F.col("n_matched") / F.col("n_rows"))
    )


def count_join_pairs(
    left: DataFrame, right: DataFrame, on: On, left_by: str, right_by: str
) -> DataFrame:
    """Aggregate the inner join by one column from each side, without materializing its rows.

    ``n_pairs`` counts matching pairs. ``n_left`` and ``n_right`` count the input rows in those
    pairs, each row once regardless of how many matches it has.
    """
    keys = JoinKeys.of(on)
    counts_by_alias = {
        "l": materialize_if_large(count_rows_per_key(left, [*keys.left, left_by])),
        "r": materialize_if_large(count_rows_per_key(right, [*keys.right, right_by])),
    }
    m, n = F.col("l.n_rows"), F.col("r.n_rows")
    return (
        aliased_join(counts_by_alias, on)
        .groupBy(column(left_by, "l"), column(right_by, "r"))
        .agg(F.sum(m * n), F.sum(m), F.sum(n))
        .toDF(
            *get_joined_column_names([left_by], [right_by]),
            "n_pairs",
            "n_left",
            "n_right",
        )
    )

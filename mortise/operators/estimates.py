"""Approximate join statistics that shuffle a small sample or a few sketches instead of every key."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import (
    all_not_null,
    explode_records,
    column,
    columns,
    total,
)
from mortise.functions.hashing import is_key_sampled
from mortise.operators.bloom import BloomFilter
from mortise.operators.counting import count_rows_per_key
from mortise.operators.profile import join_rows_per_key
from mortise.plans.keys import JoinKeys, On

# Error bound of a size estimate, in standard deviations.
_NUM_STD_DEVS = 5
# Maximum of x**2 * (1 + x) * exp(-x) / 4. A key with x expected rows in a pilot sample of rate q
# is missed with probability (1 + x) * exp(-x), and produces at most (x / 2q)**2 pairs.
_MISSED_PAIRS_FACTOR = 0.46

# Per-task sketches are first merged in this many groups, so no single task receives them all.
_MERGE_GROUPS = 256
# 2**15 entries give a standard error of 0.55%.
_THETA_LG_ENTRIES = 15


def estimate_join_sizes(
    left: DataFrame,
    right: DataFrame,
    on: On,
    *,
    of_size: float = 0.1,
    of_input: float = 0.02,
) -> DataFrame:
    """Estimate the row count ``est_rows`` of each keyed join type, regardless of key skew.

    The error is at most ``of_size`` times the true size or ``of_input`` times the total input rows,
    whichever is larger. A pilot sample of rows identifies the frequent keys, which are counted
    exactly. The remaining keys are sampled and their counts scaled up. Both sample rates decrease
    as the inputs grow: 25% at 400,000 rows, 10% at 6 million and 1% at 6 billion.
    """
    keys = JoinKeys.of(on)
    key_cols = list(keys.left)
    key_rows = left.select(*columns(key_cols), F.lit(True).alias("__is_left")).union(
        right.select(*columns(keys.right), F.lit(False))
    )
    n_rows = key_rows.count()
    rate = _sample_rate(n_rows, of_size * of_input)
    frequent_keys = count_rows_per_key(key_rows.sample(rate, seed=0), key_cols).filter(
        F.col("n_rows") > 1
    )
    # A false positive only causes a key to be counted exactly, so a few bits per key are enough.
    bloom_filter = BloomFilter.of(
        frequent_keys, key_cols, bits_per_key=3, n_keys=int(n_rows * rate / 2)
    )

    def estimate_shard_sizes(shard: DataFrame, is_frequent: Column) -> DataFrame:
        weight = F.when(is_frequent, 1.0).when(
            is_key_sampled(shard, key_cols, rate), 1 / rate
        )
        is_left = F.col("__is_left")
        counts = (
            shard.withColumn("__weight", weight)
            .filter(F.col("__weight").isNotNull())
            .groupBy(
                *columns(key_cols), "__weight", F.when(~all_not_null(key_cols), is_left)
            )
            .agg(
                F.count_if(is_left).alias("__left"),
                F.count_if(~is_left).alias("__right"),
            )
        )
        sizes = join_rows_per_key(
            F.col("__left").cast("double"), F.col("__right").cast("double")
        )
        return counts.select(
            explode_records(
                {
                    "join_type": F.lit(kind.value),
                    "est_rows": total(size * F.col("__weight")),
                }
                for kind, size in sizes.items()
            )
        )

    shard_estimates = bloom_filter.probe(key_rows, key_cols, estimate_shard_sizes)
    return shard_estimates.groupBy("join_type").agg(
        F.sum("est_rows").cast("long").alias("est_rows")
    )


def _sample_rate(n_rows: int, tolerance: float) -> float:
    """Return the sample rate used for both the pilot rows and the infrequent keys.

    With a pilot rate q and a key rate p, an estimate of size S has a variance of at most
    ``S * _MISSED_PAIRS_FACTOR / (p * q**2)``. This rate meets the error bound in the tightest case,
    where the size-relative and input-relative tolerances are equal.
    """
    return min(
        1.0,
        (_NUM_STD_DEVS**2 * _MISSED_PAIRS_FACTOR / (max(n_rows, 1) * tolerance))
        ** (1 / 3),
    )


def estimate_key_overlap(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Estimate the number of distinct and shared non-null keys for each pair of tables.

    Each table is scanned once to build a theta sketch, and the sketches are intersected.
    """
    tagged_dfs = [
        table.select(
            F.lit(position).alias("table"),
            column(key).alias("key"),
            _merge_group_column(),
        )
        for position, table in enumerate(tables.values())
    ]
    merged_sketch = F.theta_union_agg("sketch", _THETA_LG_ENTRIES)
    sketches_df = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("table", "merge_group")
        .agg(F.theta_sketch_agg("key", _THETA_LG_ENTRIES).alias("sketch"))
        .groupBy("table")
        .agg(merged_sketch.alias("sketch"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("table", "sketch"))).alias(
                "sketches"
            )
        )
    )
    sketches = {
        name: F.try_element_at("sketches", F.lit(i)) for i, name in enumerate(tables)
    }

    def estimate_cardinality(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0))

    return sketches_df.select(
        explode_records(
            {
                "left_table": F.lit(a),
                "right_table": F.lit(b),
                "est_left_keys": estimate_cardinality(sketches[a]),
                "est_right_keys": estimate_cardinality(sketches[b]),
                "est_shared_keys": estimate_cardinality(
                    F.theta_intersection(sketches[a], sketches[b])
                ),
            }
            for a, b in combinations(tables, 2)
        )
    )


def estimate_frequent_keys(
    table: DataFrame, key: str, *, share: float = 0.01, error: float = 0.002
) -> DataFrame:
    """Find the keys that account for at least ``share`` of the rows, with ``est_rows``, in one pass.

    The count error is less than ``error`` times the table's row count, and no key below
    ``share - error`` is returned. These bounds are deterministic: a frequent-items sketch that
    tracks k keys has an error of at most 3.5 / k of the rows.
    """
    if not 0 < error < share <= 1:
        raise ValueError("expected 0 < error < share <= 1")
    max_items_tracked = F.lit(math.ceil(3.5 / (error / 2)))
    top_k = F.lit(math.ceil(1 / (share - error)))
    sketch = F.call_function("approx_top_k_accumulate", column(key), max_items_tracked)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    return (
        table.select(column(key), _merge_group_column())
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("n_rows"))
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("n_rows").alias("n_rows"))
        .select(
            "n_rows",
            F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k)),
        )
        .filter(F.col("count") >= (share - error / 2) * F.col("n_rows"))
        .select(F.col("item").alias(key), F.col("count").alias("est_rows"))
    )


def _merge_group_column() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")

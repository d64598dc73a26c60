"""As-of join: match each left row to the latest right row at or before its time.

Both tables are unioned into one timeline per key and the latest right row is forward-filled, so
the join costs one sort and never generates row pairs. A hot key's timeline is range-partitioned at
sampled time quantiles into slices that are sorted by separate tasks. Each slice is seeded with the
latest right row from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mortise.functions.columns import (
    all_not_null,
    columns,
    get_joined_column_names,
    columns_except,
)
from mortise.functions.hashing import salt_hash
from mortise.plans.hot_keys import (
    join_hot_keys,
    snapshot_if_nonempty,
    hot_key_names,
    hot_keys,
    sample_for_hot_keys,
)
from mortise.plans.keys import JoinKeys, On


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: On,
    left_time: str,
    right_time: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add the non-key columns of the latest matching right row, or nulls if there is none.

    Ties on time are resolved in favour of the right row with the greatest ``tie_break`` values.
    Null keys and times never match. Time columns may be timestamps, dates or numbers.
    """
    keys = JoinKeys.of(on)
    key_cols = tuple(f"by_{position}" for position in range(len(keys.left)))
    right_value_cols = columns_except(right, keys.right)
    probes = left.select(
        *columns([*keys.left, left_time]), F.struct(*columns(left.columns))
    ).toDF(*key_cols, "time", "probe")
    candidates = (
        right.filter(all_not_null([*keys.right, right_time]))
        .select(
            *columns([*keys.right, right_time]),
            F.struct(*columns([right_time, *tie_break])),
            F.struct(*columns(right_value_cols)),
        )
        .toDF(*key_cols, "time", "rank", "candidate")
    )
    timeline = _build_sliced_timeline(probes, candidates, key_cols)

    # Probe rows have a null rank, so they sort after candidates with the same time.
    fill_window = (
        Window.partitionBy(*key_cols, "slice")
        .orderBy("time", F.asc_nulls_last("rank"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "candidate", F.last("candidate", ignorenulls=True).over(fill_window)
        )
        .filter(F.col("probe").isNotNull())
        .select("probe.*", "candidate.*")
        .toDF(*get_joined_column_names(left.columns, right_value_cols))
    )


def _build_sliced_timeline(
    probes: DataFrame, candidates: DataFrame, key_cols: tuple[str, ...]
) -> DataFrame:
    """Union probes and candidates so that each key's ``slice`` can be processed independently."""
    timeline = probes.unionByName(candidates, allowMissingColumns=True)
    boundaries = _compute_hot_key_boundaries(
        timeline.select(*key_cols, "time"), key_cols
    )
    if boundaries is None:
        return timeline.withColumn("slice", F.lit(0))
    max_boundaries = boundaries.agg(F.max(F.size("cuts"))).first()[0]
    first, last = F.col("first"), F.col("last")
    salt = F.when(
        last > first, F.pmod(salt_hash(timeline), last - first + 1)
    ).otherwise(0)
    sliced = _assign_slice_range(
        timeline, key_cols, boundaries, max_boundaries
    ).withColumn("slice", first + salt)
    forward_filled = _forward_fill_candidates(
        _assign_slice_range(candidates, key_cols, boundaries, max_boundaries), key_cols
    )
    return sliced.select(*timeline.columns, "slice").unionByName(
        forward_filled, allowMissingColumns=True
    )


def _compute_hot_key_boundaries(
    key_times: DataFrame, key_cols: tuple[str, ...]
) -> DataFrame | None:
    """Return each hot key's sorted time boundaries, one fewer than its ``__lanes`` slices."""
    hot_keys_df = hot_keys(key_times, key_cols)
    if hot_keys_df is None:
        return None
    n_quantiles = hot_keys_df.agg(F.max("__lanes")).first()[0]
    quantiles = F.percentile_approx(
        "time", [i / n_quantiles for i in range(n_quantiles)], 10 * n_quantiles
    )
    boundaries = F.transform(
        F.sequence(F.lit(1), F.col("__lanes") - 1),
        lambda slice_id: F.get(
            "quantiles", (slice_id * n_quantiles / F.col("__lanes")).cast("int")
        ),
    )
    return snapshot_if_nonempty(
        join_hot_keys(sample_for_hot_keys(key_times), key_cols, hot_keys_df)
        .filter(F.col("__lanes").isNotNull())
        .groupBy(*key_cols, "__lanes")
        .agg(quantiles.alias("quantiles"))
        .select(*key_cols, boundaries)
        .toDF(*hot_key_names(len(key_cols)), "cuts")
    )


def _assign_slice_range(
    df: DataFrame, key_cols: tuple[str, ...], boundaries: DataFrame, max_boundaries: int
) -> DataFrame:
    """Add each row's ``first`` and ``last`` eligible slice and its key's boundary count ``n_cuts``.

    The two differ when a time value is so frequent that it is itself a boundary, possibly a
    repeated one. Both are found by binary search: ``first`` counts the boundaries strictly before
    the row's time, and ``last`` counts those at or before it.
    """
    time = F.col("time")
    first = F.col("first")
    last = F.col("last")
    n_boundaries = F.coalesce(F.array_size("cuts"), F.lit(0))
    with_range = join_hot_keys(df, key_cols, boundaries).withColumns(
        {
            "n_cuts": n_boundaries,
            "first": F.lit(0),
            "last": F.when(time.isNull(), n_boundaries).otherwise(0),
        }
    )
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        with_range = with_range.withColumns(
            {
                "first": first
                + F.when(F.get("cuts", first + step - 1) < time, step).otherwise(0),
                "last": last
                + F.when(F.get("cuts", last + step - 1) <= time, step).otherwise(0),
            }
        )
    return with_range.drop("cuts")


def _forward_fill_candidates(
    candidates: DataFrame, key_cols: tuple[str, ...]
) -> DataFrame:
    """Replicate each hot-key slice's latest candidate through the next slice that has its own."""
    end_slice = F.coalesce(
        F.lead("first").over(Window.partitionBy(*key_cols).orderBy("first")), "n_cuts"
    )
    return (
        candidates.filter(F.col("n_cuts") > 0)
        .groupBy(*key_cols, "first", "n_cuts")
        .agg(F.max_by(F.struct("time", "rank", "candidate"), "rank").alias("best"))
        .withColumn("until", end_slice)
        .select(
            *key_cols, "best.*", F.explode(F.sequence("first", "until")).alias("slice")
        )
    )

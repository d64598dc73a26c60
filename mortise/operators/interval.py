"""Interval join: match each left row to the right rows whose time range contains its timestamp.

Joining on the key alone tests every point against every range for that key, which is fastest when
keys have few ranges. Otherwise, time is split into bins and the bin becomes an extra join key: a
point falls in one bin, and a range is replicated to the bins it overlaps. Long and open-ended
ranges are replicated only to bins that contain a point for their key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mortise.functions.columns import (
    all_not_null,
    column,
    columns,
    get_joined_column_names,
    columns_except,
)
from mortise.functions.time import time_bin
from mortise.operators.as_of import as_of_join
from mortise.operators.counting import count_rows_per_key
from mortise.operators.joins import aliased_join, join
from mortise.operators.lookups import lookup
from mortise.plans.hot_keys import NO_SKEW, SkewProfile, salt_join_inputs
from mortise.plans.keys import JoinKeys, On
from mortise.plans.sizing import fits_broadcast
from mortise.sinks.scratch import materialize_if_large

# Testing a point against this many ranges is cheaper than binning the ranges.
_FEW_RANGES = 100
_RANGE_SAMPLE_RATE = 0.1
# A range that overlaps more bins than this is treated as long.
_SHORT_RANGE_BINS = 12
_MAX_BIN = 2**62


def interval_join(
    points: DataFrame,
    ranges: DataFrame,
    on: On,
    time: str,
    start: str,
    end: str,
    how: str = "left",
    *,
    bin_width: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Add the non-key columns of each range with ``start <= time < end``; a null end is unbounded.

    ``how`` is ``"left"`` or ``"inner"``. The three time columns are timestamps. ``bin_width``
    affects only performance, and works best near the length of a typical range.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"an interval join is a left or an inner join, not {how!r}")
    keys = JoinKeys.of(on)
    value_cols = columns_except(ranges, keys.right)
    output_cols = [*columns(points.columns, "l"), *columns(value_cols, "r")]
    output_names = get_joined_column_names(points.columns, value_cols)

    is_nonempty = column(end).isNull() | (column(end) > column(start))
    ranges = ranges.filter(all_not_null([*keys.right, start]) & is_nonempty)
    if _has_hot_key(ranges, keys.right):
        points = points.withColumn("__bin", time_bin(column(time), bin_width))
        ranges = _explode_range_bins(ranges, points, keys, start, end, bin_width)
        keys = keys.plus("__bin", "__bin")
    skew = (
        NO_SKEW if fits_broadcast(ranges) else SkewProfile.measure(points, ranges, keys)
    )

    def join_ranges(df: DataFrame, how: str) -> DataFrame:
        inputs = salt_join_inputs(df, ranges, keys, skew)
        point_time = column(time, "l")
        range_end = column(end, "r")
        in_range = (column(start, "r") <= point_time) & (
            range_end.isNull() | (point_time < range_end)
        )
        join_condition = inputs.keys.condition("l", "r") & in_range
        return inputs.finish(
            inputs.left.alias("l").join(inputs.right.alias("r"), join_condition, how)
        )

    if how == "inner" or skew.right is None:
        return join_ranges(points, how).select(*output_cols).toDF(*output_names)

    # With ranges split across salt buckets, no single task can tell that a point is unmatched.
    # Match the distinct (key, time) pairs first, then equi-join the points to those matches.
    point_aliases = {
        name: f"__instant_{i}" for i, name in enumerate([*keys.left, time])
    }
    matched = (
        join_ranges(points.select(*columns(point_aliases)).distinct(), "inner")
        .select(*columns(point_aliases, "l"), *columns(value_cols, "r"))
        .toDF(*point_aliases.values(), *value_cols)
    )
    joined = aliased_join(
        {"l": points, "r": materialize_if_large(matched)}, point_aliases, "left"
    )
    return joined.select(*output_cols).toDF(*output_names)


def _has_hot_key(ranges: DataFrame, keys: Sequence[str]) -> bool:
    """Check a sample for a key with many ranges. The result affects only performance."""
    sample_counts = count_rows_per_key(ranges.sample(_RANGE_SAMPLE_RATE, seed=0), keys)
    return not sample_counts.filter(
        F.col("n_rows") > _FEW_RANGES * _RANGE_SAMPLE_RATE
    ).isEmpty()


def _explode_range_bins(
    ranges: DataFrame,
    points: DataFrame,
    keys: JoinKeys,
    start: str,
    end: str,
    bin_width: timedelta,
) -> DataFrame:
    """Explode each range into one row per ``__bin`` in which it may contain a point."""
    first_bin = time_bin(column(start), bin_width)
    last_bin = time_bin(column(end), bin_width)
    is_open = column(end).isNull()
    is_long = is_open | (last_bin - first_bin >= _SHORT_RANGE_BINS)
    short_ranges = ranges.filter(~is_long).withColumn(
        "__bin", F.explode(F.sequence(first_bin, last_bin))
    )

    point_keys = [f"__point_{position}" for position in range(len(keys.left))]
    point_bins = points.select(*columns(keys.left), "__bin").toDF(*point_keys, "__bin")
    point_bins = join(
        point_bins, ranges.filter(is_long), dict(zip(point_keys, keys.right)), "semi"
    )
    bin_rank = F.row_number().over(Window.partitionBy(*point_keys).orderBy("__bin"))
    point_bins = materialize_if_large(
        point_bins.distinct().withColumn("__place", bin_rank)
    )

    # Two as-of joins find the span of non-empty bins that a range covers, so no extra pairs are built.
    on = dict(zip(keys.right, point_keys))
    long_ranges = ranges.filter(is_long)
    for name, boundary in (
        ("__before", first_bin - 1),
        ("__last", F.coalesce(last_bin, F.lit(_MAX_BIN))),
    ):
        long_ranges = as_of_join(
            long_ranges.withColumn("__edge", boundary),
            point_bins,
            on,
            "__edge",
            "__bin",
        )
        long_ranges = long_ranges.withColumn(
            name, F.coalesce("__place", F.lit(0))
        ).drop("__bin", "__place")
        long_ranges = materialize_if_large(long_ranges)
    covered_ranks = F.explode(F.expr("sequence(__before + 1, __last)")).alias("__place")
    long_ranges = long_ranges.filter("__before < __last").select(
        *columns(ranges.columns), covered_ranks
    )
    long_ranges = lookup(long_ranges, point_bins, {**on, "__place": "__place"}).drop(
        "__place"
    )
    return short_ranges.union(materialize_if_large(long_ranges))

"""Stream-stream interval joins on join keys and event-time bounds.

These build on Spark's stream-stream join, which evicts a row from state once the watermark has
passed its latest possible match. This module adds the following:

* Anti joins, which Spark lacks for streams, implemented as the unmatched rows of a left join.
* Rows with a null join key bypass the join, because Spark's full outer join would match them.
* A time bin is added to the join key, so each row is compared only with rows close to it in time.
  A row's *home* bin is the one containing its event time, and its candidate matches are replicated
  to that bin. Only results from the home bin are emitted.
* Hot keys are salted, since adaptive query execution does not apply to stateful streams.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import all_not_null, column, columns
from mortise.functions.time import to_micros, time_bin
from mortise.operators.joins import append_unmatched_rows
from mortise.plans.hot_keys import NO_SKEW, SkewProfile, hot_keys, salt_join_inputs
from mortise.plans.keys import JoinKeys, On
from mortise.plans.kinds import JoinKind
from mortise.sinks.folders import Folder
from mortise.sinks.stored import StoredTable
from mortise.streaming.feeds import CLOCK, EventFeed

# Lower and upper bounds on the event-time offset from a row to its match.
TimeBounds = tuple[timedelta, timedelta]

_ZERO_BOUNDS = (timedelta(0), timedelta(0))
# With bins eight times as wide as the join interval, one row in eight is replicated to a second bin.
_BOUNDS_PER_BIN = 8
_MIN_BIN_WIDTH = timedelta(minutes=1)


@dataclass(frozen=True)
class _JoinSide:
    """One input of a join. Its ``CLOCK`` column may be up to ``lag`` ahead of ``time``."""

    rows: DataFrame
    keys: tuple[str, ...]
    time: str
    hot: DataFrame | None = None
    lag: timedelta = timedelta(0)


def stream_join(
    left: EventFeed,
    right: EventFeed,
    on: On,
    how: str,
    *,
    within: TimeBounds,
    skew: SkewProfile = NO_SKEW,
) -> DataFrame:
    """Join two event feeds with any keyed join type, returning the same columns as the batch join.

    Rows match when their join keys are equal and the right event time minus the left event time
    lies ``within`` the two bounds, inclusive. Matches are emitted immediately, and unmatched rows
    once no match can still arrive. Obtain ``skew`` from :func:`load_or_measure_skew`.
    """
    kind, keys, (lower, upper) = JoinKind.from_api(how), JoinKeys.of(on), within
    if kind is JoinKind.CROSS:
        raise ValueError("streams can only be joined on keys")
    if lower > upper:
        raise ValueError(f"the lower time bound {lower} is above the upper one {upper}")

    def build_side(
        feed: EventFeed, key_columns: tuple[str, ...], hot_keys_df: DataFrame | None
    ) -> _JoinSide:
        keyed_df = feed.watermarked().filter(all_not_null(key_columns))
        return _JoinSide(keyed_df, key_columns, feed.event_time, hot_keys_df)

    left_side = build_side(left, keys.left, skew.left)
    right_side = build_side(right, keys.right, skew.right)
    if (kind.judges_left and right_side.hot is not None) or (
        kind.judges_right and left_side.hot is not None
    ):
        joined_df = _decomposed_join(left_side, right_side, kind, within)
    else:
        joined_df = _stateful_join(left_side, right_side, kind, within)
    left_null_key_df = left.counted().filter(~all_not_null(keys.left))
    right_null_key_df = right.counted().filter(~all_not_null(keys.right))
    return append_unmatched_rows(joined_df, left_null_key_df, right_null_key_df, kind)


def load_or_measure_skew(
    folder: Folder, left_history: DataFrame, right_history: DataFrame, on: On
) -> SkewProfile:
    """Load both streams' hot keys from ``folder``, detecting them from the history on first use.

    Salts are part of the join state, so they must not change for the lifetime of the checkpoint.
    """
    keys = JoinKeys.of(on)
    completion_marker = folder / "measured"
    tables = [StoredTable(folder / "left"), StoredTable(folder / "right")]
    if not completion_marker.exists():
        histories = [(left_history, keys.left), (right_history, keys.right)]
        for table, (history_df, key_columns) in zip(tables, histories):
            hot_keys_df = hot_keys(
                history_df.filter(all_not_null(key_columns)), key_columns
            )
            if hot_keys_df is not None:
                table.overwrite(hot_keys_df)
        completion_marker.create()
    return SkewProfile(*[table.read() if table.exists() else None for table in tables])


def _stateful_join(
    left: _JoinSide, right: _JoinSide, kind: JoinKind, within: TimeBounds
) -> DataFrame:
    """Build a single stateful join on the join keys, time bin and salt."""
    lower, upper = within
    bin_width = max(_BOUNDS_PER_BIN * (upper - lower), _MIN_BIN_WIDTH)
    left_offsets = [_ZERO_BOUNDS]
    right_offsets = [(-upper, -lower)]
    if kind.judges_right:
        left_offsets.append(within)
        right_offsets.append(_ZERO_BOUNDS)
    keys = JoinKeys(left.keys, right.keys)
    salted = salt_join_inputs(
        left.rows, right.rows, keys, SkewProfile(left.hot, right.hot)
    )
    left_df = _explode_time_bins(salted.left, left.time, bin_width, left_offsets).alias(
        "l"
    )
    right_df = _explode_time_bins(
        salted.right, right.time, bin_width, right_offsets
    ).alias("r")

    # Spark derives state eviction from the range condition on the two watermark columns.
    clock_bounds = (min(lower, timedelta(0)), max(upper, timedelta(0)) + right.lag)
    join_condition = (
        salted.keys.plus("__bin", "__bin").condition("l", "r")
        & _within_time_bounds(left.time, right.time, within)
        & _within_time_bounds(CLOCK, CLOCK, clock_bounds)
    )
    joined_df = left_df.join(
        right_df, join_condition, "left" if kind is JoinKind.ANTI else kind.value
    )
    if kind is JoinKind.ANTI:
        joined_df = joined_df.filter(F.col("r.__bin").isNull()).select("l.*")
    is_home_bin = (
        F.col("__home") if kind.filters_left else F.coalesce("l.__home", "r.__home")
    )
    return salted.finish(joined_df.filter(is_home_bin)).drop("__bin", "__home", CLOCK)


def _within_time_bounds(left_time: str, right_time: str, bounds: TimeBounds) -> Column:
    earliest, latest = (column(left_time, "l") + F.lit(bound) for bound in bounds)
    return column(right_time, "r").between(earliest, latest)


def _explode_time_bins(
    df: DataFrame, time_column: str, bin_width: timedelta, offsets: list[TimeBounds]
) -> DataFrame:
    """Replicate each row to every ``__bin`` that overlaps an offset range from its event time."""
    event_time = column(time_column)
    bins = [
        F.sequence(
            time_bin(event_time, bin_width, lower),
            time_bin(event_time, bin_width, upper),
        )
        for lower, upper in offsets
    ]
    exploded_df = df.withColumn("__bin", F.explode(F.array_distinct(F.concat(*bins))))
    return exploded_df.withColumn(
        "__home", F.col("__bin") == time_bin(event_time, bin_width)
    )


def _decomposed_join(
    left: _JoinSide, right: _JoinSide, kind: JoinKind, within: TimeBounds
) -> DataFrame:
    """Join when matches span several salts, so no single task can tell that a row is unmatched.

    Matched pairs come from an inner join. Whether a row has any match is determined by joining it
    against the other side's window endpoints.
    """
    lower, upper = within
    left_endpoints = _aggregate_window_endpoints(left, upper - lower)
    right_endpoints = _aggregate_window_endpoints(right, upper - lower)
    if kind.filters_left:
        return _stateful_join(left, right_endpoints, kind, within)
    return append_unmatched_rows(
        _stateful_join(left, right, JoinKind.INNER, within),
        _stateful_join(left, right_endpoints, JoinKind.ANTI, within),
        _stateful_join(right, left_endpoints, JoinKind.ANTI, (-upper, -lower)),
        kind,
    )


def _aggregate_window_endpoints(side: _JoinSide, span: timedelta) -> _JoinSide:
    """Reduce each key to its first and last event time per tumbling window of length ``span``.

    Rows are partially aggregated before the shuffle. A time range of length ``span`` covers the
    start or end of every window it overlaps, so it contains one of these endpoints if and only if
    it contains any event.
    """
    event_time = column(side.time)
    window_duration = max(span, timedelta(microseconds=1))
    window = F.window(CLOCK, f"{to_micros(window_duration)} microseconds").alias(
        "__window"
    )
    endpoints_df = (
        side.rows.groupBy(
            *columns(side.keys), window, time_bin(event_time, window_duration)
        )
        .agg(
            F.array_distinct(F.array(F.min(event_time), F.max(event_time))).alias(
                "__ends"
            )
        )
        .withColumn(CLOCK, F.window_time("__window"))
        .select(*columns(side.keys), CLOCK, F.explode("__ends").alias("__time"))
    )
    return _JoinSide(endpoints_df, side.keys, "__time", lag=span)

"""Mitigate join skew by salting hot keys.

A shuffle sends all rows for a key to one task. Adaptive query execution splits skewed partitions
only in some plans: not in a full join, not on the null-padded side of an outer join and not next
to an aggregate. So before a large input is shuffled, its key frequencies are estimated from a
sample. Each hot key's rows are distributed across salt buckets (``lane`` in column and method
names), the other side's rows for that key are replicated to every bucket, and the salt becomes an
extra join key. A key that is hot on both sides, or that produces very many pairs, gets a grid of
salt buckets in which every pair of rows is still joined exactly once.

Sampling affects only partitioning, never the join result. Inputs that are small, broadcast or
free of hot keys are passed to Spark unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from mortise.functions.columns import all_not_null, columns
from mortise.functions.hashing import file_position_hash, salt_hash
from mortise.operators.counting import count_by
from mortise.plans.keys import JoinKeys
from mortise.plans.kinds import JoinKind
from mortise.plans.sizing import fits_broadcast, is_large, shuffle_partitions

HOT_ROWS_SETTING = "spark.mortise.hotKeyRows"
_DEFAULT_HOT_ROWS = 50_000
# The sample rate is chosen to draw about this many rows for a key at the hot key threshold.
_SAMPLED_HOT_ROWS = 200
# Salt buckets are hashed to partitions, so they must be smaller than a partition to balance load.
_SALT_BUCKETS_PER_PARTITION = 8
# Producing this many pairs costs about as much as shuffling and sorting one row.
_PAIRS_PER_ROW = 20

_LEFT_LANE = "__left_lane"
_RIGHT_LANE = "__right_lane"
_LEFT_COPIED = "__left_copied"
_RIGHT_COPIED = "__right_copied"


@dataclass(frozen=True)
class SkewProfile:
    """The keys that need salting on each side of a join, and the inputs they were measured on."""

    left: DataFrame | None = None
    right: DataFrame | None = None
    measured_on: tuple[DataFrame, DataFrame, JoinKeys] | None = None

    @classmethod
    def measure(cls, left: DataFrame, right: DataFrame, keys: JoinKeys) -> SkewProfile:
        """Sample both sides in one job to find :func:`hot_keys` and keys with too many pairs.

        The latter produce more pairs than an average shuffle partition, so they are also few.
        """
        if (
            left.isStreaming
            or right.isStreaming
            or not (is_large(left) or is_large(right))
        ):
            return NO_SKEW
        if not _has_compatible_key_types(left, right, keys):
            return NO_SKEW
        key_names = hot_key_names(len(keys.left))
        samples = {
            side: sample_for_hot_keys(df.select(*columns(side_keys)).toDF(*key_names))
            for side, df, side_keys in (
                ("left", left, keys.left),
                ("right", right, keys.right),
            )
        }
        counts = count_by(samples, key_names)
        can_match = F.lit(keys.null_safe) | all_not_null(key_names)
        salt_grid_df = _build_salt_grid(counts, key_names, can_match).filter(
            "left > 1 OR right > 1"
        )
        arrow_table = salt_grid_df.toArrow()

        def get_side_hot_keys(side: str) -> DataFrame | None:
            rows = arrow_table.filter(arrow_table[side].to_numpy() > 1)
            if not len(rows):
                return None
            hot_keys_df = left.sparkSession.createDataFrame(rows, salt_grid_df.schema)
            return hot_keys_df.select(*key_names, F.col(side).alias("__lanes"))

        return cls(
            get_side_hot_keys("left"), get_side_hot_keys("right"), (left, right, keys)
        )

    @property
    def is_even(self) -> bool:
        return self.left is None and self.right is None

    def holds_for(self, left: DataFrame, right: DataFrame, keys: JoinKeys) -> bool:
        """Whether every hot key is guaranteed to occur in these inputs, as outer joins require."""
        if self.is_even or self.measured_on is None:
            return self.is_even
        return keys == self.measured_on[2] and all(
            df.sameSemantics(measured_df)
            and set(df.inputFiles()) == set(measured_df.inputFiles())
            for df, measured_df in zip((left, right), self.measured_on)
        )


NO_SKEW = SkewProfile()


@dataclass(frozen=True)
class JoinInputs:
    """The prepared DataFrames and keys for a join. Pass the join result through :meth:`finish`."""

    left: DataFrame
    right: DataFrame
    keys: JoinKeys

    def finish(self, joined_df: DataFrame) -> DataFrame:
        """Remove unmatched replicas and salt columns from the join result.

        A row is replicated only when its key was seen on the other side, so it has a match. If an
        outer join null-pads one of its replicas, that replica was just sent to an empty bucket.
        """
        if _LEFT_LANE not in self.keys.left:
            return joined_df
        for replicated_col, other_salt_col in (
            (_LEFT_COPIED, _RIGHT_LANE),
            (_RIGHT_COPIED, _LEFT_LANE),
        ):
            if (
                replicated_col in joined_df.columns
                and other_salt_col in joined_df.columns
            ):
                joined_df = joined_df.filter(
                    F.col(other_salt_col).isNotNull() | ~F.col(replicated_col)
                )
        return self.without_lanes(joined_df)

    def in_partitions(self, num_partitions: int | None) -> JoinInputs:
        """Repartition both sides by their join keys, so that the join reuses the partitioning.

        Does nothing for null-safe keys or mismatched key types, which Spark partitions differently.
        """
        sides = [
            (self.left, columns(self.keys.left)),
            (self.right, columns(self.keys.right)),
        ]
        if num_partitions is None or self.keys.null_safe:
            return self
        key_types = [
            [dtype for _, dtype in df.select(*keys).dtypes] for df, keys in sides
        ]
        if key_types[0] != key_types[1]:
            return self
        left, right = (df.repartition(num_partitions, *keys) for df, keys in sides)
        return JoinInputs(left, right, self.keys)

    def same_lane(self) -> Column:
        """Return the salt equality that a custom join condition must include for salted inputs."""
        return F.col(_LEFT_LANE) == F.col(_RIGHT_LANE)

    def without_lanes(self, joined_df: DataFrame) -> DataFrame:
        """Drop the salt columns. Use instead of :meth:`finish` if no replica can be null-padded."""
        return joined_df.drop(_LEFT_LANE, _LEFT_COPIED, _RIGHT_LANE, _RIGHT_COPIED)


def prepare_join_inputs(
    left: DataFrame,
    right: DataFrame,
    keys: JoinKeys,
    kind: JoinKind,
    skew: SkewProfile | None = None,
) -> JoinInputs:
    """Prepare the inputs of an equi-join so that no key overloads a task.

    The inputs are sampled unless ``skew`` is ``NO_SKEW`` or was measured on the same inputs.
    """
    if will_broadcast(left, right, kind):
        return JoinInputs(left, right, keys)
    if skew and not skew.holds_for(left, right, keys):
        skew = None
    if kind.filters_left:
        distinct_keys = right.select(*columns(dict.fromkeys(keys.right))).distinct()
        left_hot_keys = skew.left if skew else hot_keys(left, keys.left)
        return salt_join_inputs(
            left, distinct_keys, keys, SkewProfile(left=left_hot_keys)
        )
    return salt_join_inputs(
        left, right, keys, skew or SkewProfile.measure(left, right, keys)
    )


def hot_keys(
    df: DataFrame, key_names: Sequence[str], num_partitions: int | None = None
) -> DataFrame | None:
    """Return the hot keys with their salt bucket count (``__lanes``), or ``None`` if none exist.

    A key is hot if its row count exceeds both ``spark.mortise.hotKeyRows`` and the average shuffle
    partition size. Hot keys are therefore fewer than partitions and safe to broadcast.
    ``num_partitions`` defaults to the session's shuffle partition count.
    """
    if df.isStreaming or not is_large(df):
        return None
    keys = hot_key_names(len(key_names))
    counts = (
        sample_for_hot_keys(df.select(*columns(key_names)).toDF(*keys))
        .groupBy(*keys)
        .count()
    )
    row_count = F.col("count") / _sample_rate(df)
    num_partitions = num_partitions or shuffle_partitions(df.sparkSession)
    num_buckets = _salt_bucket_count(
        row_count,
        counts.agg(F.sum(row_count)).scalar() / num_partitions,
        _get_hot_row_threshold(df),
    )
    return snapshot_if_nonempty(
        counts.select(*keys, num_buckets.alias("__lanes")).filter(F.col("__lanes") > 1)
    )


def hot_key_names(num_keys: int) -> tuple[str, ...]:
    """Return the key column names used in a hot keys DataFrame."""
    return tuple(f"__hot_key_{index}" for index in range(num_keys))


def sample_for_hot_keys(df: DataFrame) -> DataFrame:
    """Sample rows at a rate high enough to detect every hot key."""
    return df.sample(_sample_rate(df), seed=0)


def snapshot_if_nonempty(small_df: DataFrame) -> DataFrame | None:
    """Collect a small DataFrame once so that all uses see the same rows; ``None`` if empty."""
    arrow_table = small_df.toArrow()
    return (
        small_df.sparkSession.createDataFrame(arrow_table, small_df.schema)
        if arrow_table.num_rows
        else None
    )


def join_hot_keys(
    df: DataFrame, key_names: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    """Left join ``df`` to the broadcast ``hot_keys_df``. Rows whose key is not hot get nulls."""
    keys = JoinKeys(tuple(key_names), hot_key_names(len(key_names)), null_safe=True)
    return (
        df.alias("rows")
        .join(
            F.broadcast(hot_keys_df).alias("hot"), keys.condition("rows", "hot"), "left"
        )
        .drop(*keys.right)
    )


def salt_join_inputs(
    left: DataFrame, right: DataFrame, keys: JoinKeys, skew: SkewProfile
) -> JoinInputs:
    """Salt each side's hot keys and replicate the other side's matching rows to every bucket.

    A key's salt buckets form a grid. Each left row is assigned to one grid row and replicated
    across it; each right row is assigned to one grid column and replicated down it.

    The output rows and columns are the same for every join type, so that Spark can reuse one
    shuffle for all joins in a query.
    """
    if skew.is_even or not _has_compatible_key_types(left, right, keys):
        return JoinInputs(left, right, keys)
    salted_left, grid_row = _salt_and_replicate(
        left, keys.left, keys.null_safe, skew.left, skew.right
    )
    salted_right, grid_column = _salt_and_replicate(
        right, keys.right, keys.null_safe, skew.right, skew.left
    )
    salted_left = salted_left.select(
        *columns(left.columns),
        (grid_row * F.col("__other_lanes") + F.col("__copy"))
        .cast("long")
        .alias(_LEFT_LANE),
        *_replicated_flag_columns(left, skew.right, _LEFT_COPIED),
    )
    salted_right = salted_right.select(
        *columns(right.columns),
        (F.col("__copy") * F.col("__own_lanes") + grid_column)
        .cast("long")
        .alias(_RIGHT_LANE),
        *_replicated_flag_columns(right, skew.left, _RIGHT_COPIED),
    )
    # The salt is never null, but Spark would infer this filter for only some join types, which
    # would prevent shuffle reuse.
    return JoinInputs(
        salted_left.filter(F.col(_LEFT_LANE).isNotNull()),
        salted_right.filter(F.col(_RIGHT_LANE).isNotNull()),
        keys.plus(_LEFT_LANE, _RIGHT_LANE),
    )


def _salt_bucket_count(load: Column, partition_load: Column, threshold: int) -> Column:
    """Return a key's bucket count: 1 unless its load exceeds both a partition's and the threshold."""
    limit = F.greatest(partition_load, F.lit(threshold))
    return F.when(
        load > limit, F.ceil(load * _SALT_BUCKETS_PER_PARTITION / limit)
    ).otherwise(1)


def _build_salt_grid(
    counts: DataFrame, key_names: Sequence[str], can_match: Column
) -> DataFrame:
    """Convert each key's sampled ``left`` and ``right`` row counts into salt bucket counts.

    The grid for a key's pairs is shaped so that each bucket holds equally many rows from both
    sides, which minimizes replication.
    """
    threshold = _get_hot_row_threshold(counts)
    num_partitions = shuffle_partitions(counts.sparkSession)
    row_counts = {
        side: F.col(side) / _sample_rate(counts) for side in ("left", "right")
    }
    pair_count = F.when(can_match, row_counts["left"] * row_counts["right"])
    # A single aggregation reuses the counts' shuffle. Separate ones would each scan both tables.
    averages = counts.agg(
        (F.sum(row_counts["left"]) / num_partitions).alias("average_left"),
        (F.sum(row_counts["right"]) / num_partitions).alias("average_right"),
        (F.sum(pair_count) / num_partitions).alias("average_pairs"),
    )
    grid_size = _salt_bucket_count(
        pair_count, F.col("average_pairs"), threshold * _PAIRS_PER_ROW
    )

    def compute_bucket_count(side: str, other_side: str) -> Column:
        pair_buckets = F.least(
            F.ceil(
                F.sqrt(
                    grid_size * F.try_divide(row_counts[side], row_counts[other_side])
                )
            ),
            grid_size,
        )
        row_buckets = _salt_bucket_count(
            row_counts[side], F.col(f"average_{side}"), threshold
        )
        return F.greatest(row_buckets, pair_buckets).alias(side)

    with_averages = counts.crossJoin(F.broadcast(averages))
    return with_averages.select(
        *key_names,
        compute_bucket_count("left", "right"),
        compute_bucket_count("right", "left"),
    )


def _salt_and_replicate(
    df: DataFrame,
    key_names: Sequence[str],
    null_safe: bool,
    own_hot_keys: DataFrame | None,
    other_hot_keys: DataFrame | None,
) -> tuple[DataFrame, Column]:
    """Return the rows with one ``__copy`` per salt bucket of the other side, and this side's salt.

    Row contents are hashed only for hot keys, and in the same projection that computes the salt.
    Otherwise Spark would move an EXISTS check between the two steps and shuffle each row's hash
    instead of its salt.
    """
    result_df = df
    row_hash = F.lit(0) if own_hot_keys is None else salt_hash(df)
    if file_position_hash(df) is not None:
        # File position metadata is not available after a join, so compute the hash first.
        result_df = df.select("*", row_hash.alias("__scatter"))
        row_hash = F.col("__scatter")
    for hot_keys_df, name in (
        (own_hot_keys, "__own_lanes"),
        (other_hot_keys, "__other_lanes"),
    ):
        if hot_keys_df is None:
            result_df = result_df.withColumn(name, F.lit(1))
        else:
            result_df = join_hot_keys(
                result_df, key_names, hot_keys_df
            ).withColumnRenamed("__lanes", name)
            result_df = result_df.withColumn(name, F.coalesce(name, F.lit(1)))
    own_buckets = F.col("__own_lanes")
    other_buckets = F.col("__other_lanes")
    # Null keys are salted like any other, but only need replicating in a null-safe join.
    num_replicas = (
        other_buckets
        if null_safe
        else F.when(all_not_null(key_names), other_buckets).otherwise(1)
    )
    salt = F.when(own_buckets > 1, F.pmod(row_hash, own_buckets)).otherwise(0)
    replica_index = (
        F.lit(0)
        if other_hot_keys is None
        else F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    return (
        result_df.withColumn("__copies", num_replicas).withColumn(
            "__copy", replica_index
        ),
        salt,
    )


def _replicated_flag_columns(
    df: DataFrame, other_hot_keys: DataFrame | None, name: str
) -> list[Column]:
    """Return the column that flags replicated rows, or an empty list if none are replicated.

    Streaming inputs always get the flag, because a join can only resume from a checkpoint if its
    state schema is unchanged.
    """
    if other_hot_keys is None and not df.isStreaming:
        return []
    return [(F.col("__copies") > 1).alias(name)]


def will_broadcast(left: DataFrame, right: DataFrame, kind: JoinKind) -> bool:
    """Whether Spark will broadcast one side, so that the other is never shuffled."""
    if not kind.judges_right and fits_broadcast(right):
        return True
    return not kind.judges_left and fits_broadcast(left)


def _has_compatible_key_types(
    left: DataFrame, right: DataFrame, keys: JoinKeys
) -> bool:
    """Whether the key types guarantee that matching keys have the same value on both sides.

    Comparing strings with numbers does not: '01' and '1' both match 1. Such joins are not salted.
    """
    key_schemas = (
        left.select(*columns(keys.left)).schema,
        right.select(*columns(keys.right)).schema,
    )
    return all(
        a.dataType.simpleString() == b.dataType.simpleString()
        or (
            isinstance(a.dataType, IntegralType)
            and isinstance(b.dataType, IntegralType)
        )
        for a, b in zip(*key_schemas)
    )


def _sample_rate(df: DataFrame) -> float:
    return min(1.0, _SAMPLED_HOT_ROWS / _get_hot_row_threshold(df))


def _get_hot_row_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))

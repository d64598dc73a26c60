"""The seven join types and related variants, implemented with the DataFrame API.

Joins use bag semantics: duplicates are kept, and a key with m left and n right rows gives m * n
pairs. A null key matches nothing unless the join is null-safe. Two-sided results contain the left
columns, then the right columns, including both keys, so a null key shows which side is missing.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import (
    SIDE_PREFIXES,
    column,
    columns,
    get_joined_column_names,
    typed_null_columns,
    columns_except,
)
from mortise.functions.hashing import is_key_sampled
from mortise.functions.text import text_key
from mortise.plans.conditions import JoinCondition
from mortise.plans.hot_keys import (
    SkewProfile,
    prepare_join_inputs,
    will_broadcast,
    salt_join_inputs,
)
from mortise.plans.keys import JoinKeys, On
from mortise.plans.kinds import JoinKind
from mortise.plans.sizing import is_large
from mortise.sinks.scratch import materialize

_log = logging.getLogger(__name__)


def join(
    left: DataFrame,
    right: DataFrame,
    on: On | Column | None = None,
    how: str = "inner",
    *,
    null_safe: bool = False,
    prefixes: tuple[str, str] = SIDE_PREFIXES,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Join two tables, salting hot keys and prefixing conflicting column names.

    ``on`` is a key name, a list of names, a mapping of left to right names, or ``None`` for a
    cross join. It may also be an arbitrary condition, whose equality predicates supply the join
    keys. ``how`` is any join type name that Spark accepts. In a cross join, Spark broadcasts a side
    only if it is within the session's threshold, and otherwise uses a Cartesian product.

    Large inputs are eagerly sampled for hot keys. Passing a ``skew`` profile measured on the same
    inputs skips the sampling; a profile of other inputs is ignored.
    """
    kind = JoinKind.from_api(how)
    if kind is JoinKind.CROSS:
        if on is not None:
            raise ValueError(
                "a cross join takes no key; Spark would run it as an inner join"
            )
        joined = left.crossJoin(right)
    elif isinstance(on, Column):
        if null_safe:
            raise ValueError(
                "null_safe applies to key names; use eqNullSafe in the condition"
            )
        joined = _join_on_condition(left, right, on, kind)
    else:
        joined = aliased_join(
            {"l": left, "r": right}, on, how, null_safe=null_safe, skew=skew
        )
    return joined.toDF(*get_result_columns(left, right, kind, prefixes))


def aliased_join(
    sides: dict[str, DataFrame],
    on: On | None,
    how: str = "inner",
    *,
    null_safe: bool = False,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Join two tables given as ``{alias: table}``, left first, without renaming any column.

    Select from the result with qualified names such as ``"child.depot"`` or ``"child.*"``.
    """
    (left_alias, left), (right_alias, right) = sides.items()
    kind = JoinKind.from_api(how)
    if kind is JoinKind.CROSS:
        raise ValueError("aliased_join runs keyed joins; use join() for a cross join")
    inputs = prepare_join_inputs(left, right, JoinKeys.of(on, null_safe), kind, skew)
    condition = inputs.keys.condition(left_alias, right_alias)
    return inputs.finish(
        inputs.left.alias(left_alias).join(
            inputs.right.alias(right_alias), condition, how
        )
    )


def _join_on_condition(
    left: DataFrame, right: DataFrame, on: Column, kind: JoinKind
) -> DataFrame:
    native_join = left.join(right, on, kind.value)
    if (
        native_join.isStreaming
        or not is_large(native_join)
        or will_broadcast(left, right, kind)
    ):
        return native_join
    condition = JoinCondition.of(left, right, on)
    if condition.keys is None:
        _log.warning(
            "no hot keys are spread, since %s equates no two plain columns", on
        )
        return native_join
    skew = SkewProfile.measure(left, right, condition.keys)
    if skew.is_even:
        return native_join
    if condition.tests_more:
        return _salted_conditional_join(condition, kind, skew)
    inputs = prepare_join_inputs(left, right, condition.keys, kind, skew)
    key_condition = inputs.keys.condition("l", "r")
    return inputs.finish(
        inputs.left.alias("l").join(inputs.right.alias("r"), key_condition, kind.value)
    )


def _salted_conditional_join(
    condition: JoinCondition, kind: JoinKind, skew: SkewProfile
) -> DataFrame:
    """Run a salted join with a residual predicate, which can leave a hot key's rows unmatched.

    No single task can tell that a row replicated across salt buckets is unmatched. For a side with
    replicated rows, the matched values are materialized first and the other rows are null-padded.
    """
    tables = (condition.left, condition.right)
    inputs = salt_join_inputs(*tables, condition.keys, skew)

    def filter_by_match(side: int, how: str) -> DataFrame:
        this_df, other_df = (inputs.left, inputs.right)[:: -1 if side else 1]
        condition_cols = condition.reads[side]
        matched = this_df.join(other_df, condition.test & inputs.same_lane(), "semi")
        matched = materialize(matched.select(*columns(condition_cols)).distinct())
        return join(tables[side], matched, condition_cols, how, null_safe=True)

    left_unreplicated = skew.right is None
    right_unreplicated = skew.left is None
    if kind.filters_left and not left_unreplicated:
        return filter_by_match(0, kind.value)
    is_preserved = (
        kind.judges_left and left_unreplicated,
        kind.judges_right and right_unreplicated,
    )
    join_type = {
        (True, True): "full",
        (True, False): "left",
        (False, True): "right",
    }.get(is_preserved, "inner")
    how = kind.value if kind.filters_left else join_type
    joined = inputs.left.join(inputs.right, condition.test & inputs.same_lane(), how)
    unmatched_dfs = (
        (
            filter_by_match(side, "anti")
            if needs_unmatched and not is_preserved[side]
            else tables[side].limit(0)
        )
        for side, needs_unmatched in enumerate((kind.judges_left, kind.judges_right))
    )
    return append_unmatched_rows(inputs.without_lanes(joined), *unmatched_dfs, kind)


def get_result_columns(
    left: DataFrame,
    right: DataFrame,
    kind: JoinKind,
    prefixes: tuple[str, str] = SIDE_PREFIXES,
) -> list[str]:
    """Return the output column names of a join."""
    if kind.filters_left:
        return left.columns
    return get_joined_column_names(left.columns, right.columns, prefixes)


def join_where(
    left: DataFrame,
    right: DataFrame,
    on: On,
    how: str,
    *,
    left_test: Column,
    right_test: Column,
) -> DataFrame:
    """Join on ``keys AND left_test AND right_test``, where each predicate references only its side.

    A row that fails its predicate is unmatched rather than dropped, so an outer join null-pads it.
    Such rows bypass the shuffle and are appended directly to the result.
    """
    return append_unmatched_rows(
        join(left.filter(left_test), right.filter(right_test), on, how),
        left.filter(~left_test.eqNullSafe(True)),
        right.filter(~right_test.eqNullSafe(True)),
        JoinKind.from_api(how),
    )


def append_unmatched_rows(
    joined: DataFrame, left: DataFrame, right: DataFrame, kind: JoinKind
) -> DataFrame:
    """Append the rows excluded from a join because they cannot match, as the join type requires."""
    if kind is JoinKind.ANTI:
        joined = joined.union(left)
    if kind in (JoinKind.LEFT, JoinKind.FULL):
        joined = joined.union(left.select("*", *typed_null_columns(right)))
    if kind in (JoinKind.RIGHT, JoinKind.FULL):
        joined = joined.union(right.select(*typed_null_columns(left), "*"))
    return joined.toDF(*get_result_columns(left, right, kind))


def unmatched(left: DataFrame, right: DataFrame, on: On) -> DataFrame:
    """Return the null-padded rows of the full join without producing any matching pairs."""
    left_only = join(left, right, on, "anti").select("*", *typed_null_columns(right))
    right_only = join(right, left, JoinKeys.of(on).flipped(), "anti")
    combined = left_only.union(right_only.select(*typed_null_columns(left), "*"))
    return combined.toDF(*get_result_columns(left, right, JoinKind.FULL))


def text_join(
    left: DataFrame, right: DataFrame, on: On, how: str = "inner"
) -> DataFrame:
    """Join on text keys, normalizing ASCII case and whitespace. Blank keys match nothing."""
    keys = JoinKeys.of(on)
    normalized_cols = [f"__text_{position}" for position in range(len(keys.left))]

    def add_normalized_keys(df: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
        return df.withColumns(
            {
                alias: text_key(column(name))
                for alias, name in zip(normalized_cols, key_cols)
            }
        )

    sides = {
        "l": add_normalized_keys(left, keys.left),
        "r": add_normalized_keys(right, keys.right),
    }
    joined = aliased_join(sides, normalized_cols, how).drop(*normalized_cols)
    return joined.toDF(*get_result_columns(left, right, JoinKind.from_api(how)))


def sampled_join(
    left: DataFrame,
    right: DataFrame,
    on: On,
    how: str,
    *,
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Join a pseudo-random ``fraction`` of the keys, as a cheap preview of the result.

    Both sides are filtered on the same key hash before the shuffle. Sampling rows instead would
    make matched rows look unmatched.
    """
    keys = JoinKeys.of(on)
    return join(
        left.filter(is_key_sampled(left, keys.left, fraction, seed)),
        right.filter(is_key_sampled(right, keys.right, fraction, seed)),
        on,
        how,
    )


def full_join_with_presence(left: DataFrame, right: DataFrame, on: On) -> DataFrame:
    """Run a full join with coalesced keys and a ``presence`` column: both, left_only or right_only."""
    keys = JoinKeys.of(on)
    sides = {"l": left, "r": right}
    joined = aliased_join(
        {
            alias: side.withColumn("__present", F.lit(True))
            for alias, side in sides.items()
        },
        on,
        "full",
    )
    left_value_cols = columns_except(left, keys.left)
    right_value_cols = columns_except(right, keys.right)
    return joined.select(
        *[
            F.coalesce(column(a, "l"), column(b, "r"))
            for a, b in zip(keys.left, keys.right)
        ],
        *columns(left_value_cols, "l"),
        *columns(right_value_cols, "r"),
        F.when(F.col("r.__present").isNull(), "left_only")
        .when(F.col("l.__present").isNull(), "right_only")
        .otherwise("both"),
    ).toDF(
        *get_joined_column_names([*keys.left, *left_value_cols], right_value_cols),
        "presence",
    )

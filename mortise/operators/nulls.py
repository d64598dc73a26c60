"""Report column nullability and null counts for each join type.

Nullability is read from the schemas of the actual joins. Null counts are derived from per-key row
and null counts on each side, so the inputs are aggregated once and no join is executed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import all_not_null, explode_records, column, total
from mortise.operators.joins import join
from mortise.plans.hot_keys import NO_SKEW
from mortise.plans.keys import JoinKeys, On
from mortise.plans.kinds import JoinKind

_LEFT, _RIGHT, _CROSSED = range(3)


def build_null_report(tables: Mapping[str, DataFrame], on: On) -> DataFrame:
    """Return ``source_column``, ``is_nullable`` and ``n_null`` per ``subject`` and ``column_no``.

    ``tables`` holds, in order, the left table, the right table for keyed joins and the right table
    for the cross join. The subjects are these three tables and the seven join types. Counts include
    both source nulls and nulls introduced by outer joins.
    """
    keys = JoinKeys.of(on)
    table_names = list(tables)
    sides = list(tables.values())
    records = []

    def add_records(
        subject: str,
        result: DataFrame,
        source_sides: Sequence[int],
        kind: JoinKind | None,
    ) -> None:
        source_cols = [
            (side, *entry)
            for side in source_sides
            for entry in enumerate(sides[side].columns)
        ]
        for column_no, (field, (side, position, name)) in enumerate(
            zip(result.schema, source_cols), 1
        ):
            records.append(
                {
                    "subject": F.lit(subject),
                    "column_no": F.lit(column_no),
                    "source_column": F.lit(f"{table_names[side]}.{name}"),
                    "is_nullable": F.lit(field.nullable),
                    "n_null": _null_count(
                        kind, side, F.col(f"nulls_{side}_{position}")
                    ),
                }
            )

    for side, name in enumerate(table_names):
        add_records(name, sides[side], [side], None)
    for kind in JoinKind:
        other_side, join_key = (
            (_CROSSED, None) if kind is JoinKind.CROSS else (_RIGHT, on)
        )
        result = join(
            sides[_LEFT], sides[other_side], join_key, kind.value, skew=NO_SKEW
        )
        add_records(kind.value, result, [_LEFT, other_side], kind)
    return _count_nulls_per_key(sides, (keys.left, keys.right, ())).select(
        explode_records(records)
    )


def _count_nulls_per_key(
    sides: Sequence[DataFrame], keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute ``rows_SIDE`` and ``nulls_SIDE_POSITION`` per key. Null keys are grouped per side."""

    def build_null_flags(side: int) -> DataFrame:
        can_match = all_not_null(keys[side]) if keys[side] else F.lit(False)
        return sides[side].select(
            F.when(~can_match, side).alias("key_apart"),
            *[
                column(name).alias(f"key_{position}")
                for position, name in enumerate(keys[side])
            ],
            F.lit(True).alias(f"rows_{side}"),
            *[
                column(name).isNull().alias(f"nulls_{side}_{position}")
                for position, name in enumerate(sides[side].columns)
            ],
        )

    flags_df = reduce(
        lambda acc, df: acc.unionByName(df, True),
        map(build_null_flags, range(len(sides))),
    )
    group_cols = [name for name in flags_df.columns if name.startswith("key_")]
    counts = [
        F.count_if(name).alias(name)
        for name in flags_df.columns
        if name not in group_cols
    ]
    return flags_df.groupBy(*group_cols).agg(*counts)


def _null_count(kind: JoinKind | None, side: int, n_nulls: Column) -> Column:
    """Count a column's nulls in the join result, or in its source table if ``kind`` is None."""
    if kind is None:
        return total(n_nulls)
    if kind is JoinKind.CROSS:
        return total(n_nulls) * total(F.col(f"rows_{_CROSSED - side}"))
    n_rows = F.col(f"rows_{side}")
    n_other_rows = F.col(f"rows_{_RIGHT - side}")
    if kind.filters_left:
        return total(F.when((n_other_rows > 0) == (kind is JoinKind.SEMI), n_nulls))
    is_preserved = (kind.judges_left, kind.judges_right)
    source_nulls = n_nulls * F.greatest(n_other_rows, F.lit(int(is_preserved[side])))
    return total(
        F.when(
            (n_rows == 0) & F.lit(is_preserved[_RIGHT - side]), n_other_rows
        ).otherwise(source_nulls)
    )

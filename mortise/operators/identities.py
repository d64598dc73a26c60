"""Check which common rewrites of outer joins as unions hold for a given pair of tables.

"A full join is the left join UNION the right join" is often taught but rarely true: UNION drops
duplicate rows, and UNION ALL doubles the matching pairs.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import (
    SIDE_PREFIXES,
    explode_records,
    columns,
    typed_null_columns,
    columns_except,
    total,
)
from mortise.operators.counting import blocks, joined_row_count
from mortise.operators.joins import join
from mortise.plans.hot_keys import NO_SKEW
from mortise.plans.keys import JoinKeys, On
from mortise.sinks.scratch import materialize_all


class JoinIdentity(NamedTuple):
    """A claim that ``expected`` equals the union of ``parts``, with or without duplicates."""

    expected: str
    parts: tuple[str, ...]
    keeps_repeats: bool


JOIN_IDENTITIES = {
    "left_union_all": JoinIdentity("left", ("inner", "anti"), True),
    "right_union_all": JoinIdentity("right", ("inner", "right_only"), True),
    "full_union_all": JoinIdentity("full", ("left", "right"), True),
    "left_union": JoinIdentity("left", ("inner", "anti"), False),
    "right_union": JoinIdentity("right", ("inner", "right_only"), False),
    "full_union": JoinIdentity("full", ("left", "right"), False),
    "semi_plus_anti": JoinIdentity("left_table", ("semi", "anti"), True),
}


def check_identities(left: DataFrame, right: DataFrame, on: On) -> DataFrame:
    """Return ``n_expected``, ``n_rewritten`` and ``n_diff`` (differing rows) for each identity.

    The joins run on per-key counts. Each joined row represents a block of result rows that no other
    key can produce, so comparing block by block is equivalent to comparing the full results.
    """
    results = _build_aggregated_joins(left, right, on)
    tagged_dfs = [
        df.withColumn("__result", F.lit(name)) for name, df in results.items()
    ]
    combined = reduce(DataFrame.union, tagged_dfs)
    count_cols = [
        prefix + name for prefix in SIDE_PREFIXES for name in ("n_rows", "n_distinct")
    ]
    n_rows = joined_row_count(combined, "n_rows")
    block_counts = combined.groupBy(
        *columns(columns_except(combined, ["__result", *count_cols]))
    ).agg(
        F.max(joined_row_count(combined, "n_distinct")).alias("__distinct"),
        *[
            total(F.when(F.col("__result") == name, n_rows)).alias(f"__{name}")
            for name in results
        ],
    )

    def build_metrics(name: str, identity: JoinIdentity) -> dict[str, Column]:
        expected = F.col(f"__{identity.expected}")
        rewritten = reduce(add, [F.col(f"__{part}") for part in identity.parts])
        if not identity.keeps_repeats:
            rewritten = F.least(rewritten, F.col("__distinct"))
        return {
            "claim": F.lit(name),
            "n_expected": total(expected),
            "n_rewritten": total(rewritten),
            "n_diff": total(F.abs(expected - rewritten)),
        }

    return block_counts.select(
        explode_records(
            build_metrics(name, identity) for name, identity in JOIN_IDENTITIES.items()
        )
    )


def _build_aggregated_joins(
    left: DataFrame, right: DataFrame, on: On
) -> dict[str, DataFrame]:
    """Build every result that an identity references, null-padded to the full join's schema."""
    keys = JoinKeys.of(on)
    left, right = materialize_all(blocks(left, keys.left), blocks(right, keys.right))
    run_join = partial(join, left, right, on, skew=NO_SKEW)
    results = {how: run_join(how) for how in ("inner", "left", "right", "full")}
    one_sided = {"anti": run_join("anti"), "semi": run_join("semi"), "left_table": left}
    results |= {
        name: df.select("*", *typed_null_columns(right))
        for name, df in one_sided.items()
    }
    right_only = join(right, left, keys.flipped(), "anti", skew=NO_SKEW)
    results["right_only"] = right_only.select(*typed_null_columns(left), "*")
    return results

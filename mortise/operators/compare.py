"""Compare tables as multisets (bags): order is ignored, duplicates count and nulls are equal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import (
    all_not_null,
    as_column_list,
    column,
    columns,
    get_joined_column_names,
)
from mortise.functions.hashing import row_hash
from mortise.operators.counting import count_by
from mortise.operators.joins import aliased_join
from mortise.plans.keys import JoinKeys, On
from mortise.sinks.scratch import materialize_if_large

# Hashes are summed in chunks of this many bits, so each sum can cover 2**47 rows without overflow.
_DIGEST_PIECE_BITS = 16


def bag_diff(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return each row whose occurrence count differs, with ``delta`` as actual minus expected.

    Columns are matched by position, so their names may differ or repeat. The result is empty if
    and only if the multisets are equal.
    """
    if len(actual.columns) != len(expected.columns):
        raise ValueError(
            f"cannot compare columns {actual.columns} with {expected.columns}"
        )
    column_names = _positional_column_names(actual)
    counts = count_by(
        {
            "actual": actual.toDF(*column_names),
            "expected": expected.toDF(*column_names),
        },
        column_names,
    )
    delta = F.col("actual") - F.col("expected")
    return (
        counts.filter(delta != 0)
        .select(*column_names, delta)
        .toDF(*actual.columns, "delta")
    )


def multiset_digest(table: DataFrame) -> DataFrame:
    """Return one row with the table's ``n_rows`` and an order-independent ``digest`` of its data.

    The digest is the sum of the 64-bit row hashes, so no input row is shuffled. Equal multisets
    always have the same digest, and different ones match only on a hash collision.
    """
    column_names = _positional_column_names(table)
    hashes = table.toDF(*column_names).select(row_hash(column_names).alias("hash"))
    hash_chunks = [
        F.shiftright("hash", shift).bitwiseAND(2**_DIGEST_PIECE_BITS - 1)
        for shift in range(0, 64, _DIGEST_PIECE_BITS)
    ]
    return hashes.agg(
        F.count("*").alias("n_rows"), F.array(*map(F.sum, hash_chunks)).alias("digest")
    )


def find_changed_keys(
    before: DataFrame, after: DataFrame, key: str | Sequence[str]
) -> DataFrame:
    """Return the keys whose multiset of rows differs between two versions of a table.

    ``change_kind`` is added, removed or changed; ``n_before`` and ``n_after`` count the key's rows.
    """
    key_cols = columns(as_column_list(key))
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    change_kind = (
        F.when(n_before == 0, "added")
        .when(n_after == 0, "removed")
        .otherwise("changed")
    )
    return (
        count_by({"n_before": before, "n_after": after}, before.columns)
        .groupBy(*key_cols)
        .agg(
            F.bool_or(n_before != n_after).alias("__differs"),
            F.sum(n_before).alias("n_before"),
            F.sum(n_after).alias("n_after"),
        )
        .filter("__differs")
        .select(*key_cols, change_kind.alias("change_kind"), n_before, n_after)
    )


def left_join_diff(
    left: DataFrame, before: DataFrame, after: DataFrame, on: On
) -> DataFrame:
    """Return the :func:`bag_diff` of ``left`` left-joined with ``after`` versus with ``before``.

    Neither join is executed. A left row matches the right rows with its key, or one null-padded row
    if there are none, so the diff is computed by joining ``left`` to the changes in those matches.
    """
    keys = JoinKeys.of(on)
    match_deltas = materialize_if_large(_diff_right_matches(before, after, keys.right))
    joined = aliased_join({"l": left, "r": match_deltas}, on)
    column_names = get_joined_column_names(left.columns, before.columns)
    return (
        joined.select("l.*", "r.__partner.*", "r.__delta")
        .toDF(*column_names, "__delta")
        .groupBy(*columns(column_names))
        .agg(F.sum("__delta").alias("delta"))
    )


def _diff_right_matches(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the right rows added or removed per key. A null ``__partner`` is the padding row."""
    n_before = F.col("__before")
    n_after = F.col("__after")
    counts = count_by({"__before": before, "__after": after}, before.columns)
    counts = counts.filter(all_not_null(keys))
    row_deltas = counts.select(
        *columns(keys),
        F.struct(*[column(name).alias(name) for name in before.columns]).alias(
            "__partner"
        ),
        (n_after - n_before).alias("__delta"),
    )
    padded_after, padded_before = (
        (F.sum(n) == 0).cast("long") for n in (n_after, n_before)
    )
    padding_deltas = counts.groupBy(*columns(keys)).agg(
        (padded_after - padded_before).alias("__delta")
    )
    return row_deltas.unionByName(padding_deltas, allowMissingColumns=True).filter(
        F.col("__delta") != 0
    )


def _positional_column_names(table: DataFrame) -> list[str]:
    return [f"column_{position}" for position in range(len(table.columns))]

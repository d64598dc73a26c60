"""Key and row hashes. None depends on row order, so task retries produce the same output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    IntegralType,
    StructType,
    VariantType,
)

from mortise.functions.columns import column, columns

_SAMPLE_RESOLUTION = 1_000_000


def row_hash(names: Sequence[str]) -> Column:
    """Return a 64-bit row hash that distinguishes ``(null, 'a')`` from ``('a', null)``.

    Spark's hash functions skip nulls, so each column's is-null flag is hashed as well.
    """
    cols = columns(names)
    return F.xxhash64(*cols, *[col.isNull() for col in cols])


def salt_hash(df: DataFrame) -> Column:
    """Return a salting hash that distributes the rows of one key across tasks.

    Rows read directly from Parquet are hashed by file name and row index, which preserves predicate
    pushdown and column pruning. Other rows are hashed by content, with the input partition id added
    to separate exact duplicates.
    """
    if (position_hash := file_position_hash(df)) is not None:
        return position_hash
    hashable_cols = [field.name for field in df.schema if _is_hashable(field.dataType)]
    # Add the partition id instead of hashing it, so duplicates go to salt buckets round-robin.
    return (
        F.shiftright(F.xxhash64(F.lit(0), *columns(hashable_cols)), 1)
        + F.spark_partition_id()
    )


def file_position_hash(df: DataFrame) -> Column | None:
    """Hash each row's file name and row index. Return None unless ``df`` is a Parquet scan."""
    if not _has_file_positions(df):
        return None
    metadata = df.metadataColumn("_metadata")
    return F.xxhash64(metadata["file_name"], metadata["row_index"])


def key_hash(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Return a 64-bit key hash that is consistent across tables, regardless of integer width."""
    fields = df.select(*columns(key_cols)).schema
    return F.xxhash64(
        *[
            (
                column(name).cast("long")
                if isinstance(field.dataType, IntegralType)
                else column(name)
            )
            for name, field in zip(key_cols, fields)
        ]
    )


def is_key_sampled(
    df: DataFrame, key_cols: Sequence[str], fraction: float, seed: int = 0
) -> Column:
    """Return a predicate that samples a ``fraction`` of keys by hash, the same in every table."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, got {fraction}")
    seeded_hash = F.xxhash64(F.lit(seed), key_hash(df, key_cols))
    return (
        F.pmod(seeded_hash, F.lit(_SAMPLE_RESOLUTION)) < fraction * _SAMPLE_RESOLUTION
    )


def _has_file_positions(df: DataFrame) -> bool:
    """Check whether ``df`` is an uncached Parquet scan with only projections and filters on top.

    Spark also exposes file metadata above other operators, but using it there can fail or undo a
    DISTINCT.
    """
    if df.isStreaming:
        return False
    plan = node = df._jdf.queryExecution().withCachedData()
    while node.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        node = node.child()
    if node.nodeName() != "LogicalRelation":
        return False
    metadata = plan.metadataOutput()
    return (
        metadata.size() == 1
        and "row_index" in metadata.head().dataType().catalogString()
    )


def _is_hashable(data_type: DataType) -> bool:
    """Check for an atomic type or a struct of such types. Spark cannot hash maps or variants."""
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    return isinstance(data_type, AtomicType) and not isinstance(data_type, VariantType)

"""Helpers for naming, ordering and reshaping columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDE_PREFIXES = ("left_", "right_")


def quoted(name: str) -> str:
    """Quote an identifier so that Spark treats dots, spaces and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str, qualifier: str | None = None) -> Column:
    """Return the column with this literal name, optionally qualified by a table alias or struct."""
    return F.col(
        quoted(name) if qualifier is None else f"{quoted(qualifier)}.{quoted(name)}"
    )


def columns(names: Iterable[str], qualifier: str | None = None) -> list[Column]:
    """Return the columns with these literal names."""
    return [column(name, qualifier) for name in names]


def as_column_list(names: str | Iterable[str]) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names of ``df``, excluding ``names`` (case-insensitive)."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def get_joined_column_names(
    left: Sequence[str], right: Sequence[str], prefixes: tuple[str, str] = SIDE_PREFIXES
) -> list[str]:
    """Return the left then right column names, prefixing those that appear on both sides.

    The prefix is repeated until the name no longer collides, so a join result can be joined again.
    """
    left_lower, right_lower = (
        {name.lower() for name in side} for side in (left, right)
    )
    ambiguous = left_lower & right_lower
    reserved = left_lower ^ right_lower

    def disambiguate(name: str, prefix: str) -> str:
        if name.lower() not in ambiguous:
            return name
        name = prefix + name
        while name.lower() in reserved:
            name = prefix + name
        return name

    return [
        disambiguate(name, prefix)
        for side, prefix in zip((left, right), prefixes)
        for name in side
    ]


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return reduce(and_, (column(name).isNotNull() for name in names))


def typed_null_columns(df: DataFrame) -> list[Column]:
    """Return a typed null for each column of ``df``, to pad unmatched rows in an outer join."""
    return [F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema]


def nulls_last_struct(names: Sequence[str]) -> Column:
    """Build a struct of the columns that sorts like ``ORDER BY ... NULLS LAST``.

    Structs sort null fields first, so each column is preceded by an is-null flag.
    """
    fields = []
    for position, name in enumerate(names):
        fields += [
            column(name).isNull().alias(f"__null_{position}"),
            column(name).alias(name),
        ]
    return F.struct(*fields)


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one row per record, for reports computed in one aggregation."""
    return F.inline(
        F.array(
            *[
                F.struct(*[v.alias(name) for name, v in record.items()])
                for record in records
            ]
        )
    )


def total(value: Column) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))

"""The key columns of an equi-join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from mortise.functions.columns import as_column_list, quoted

# One or more column names shared by both sides, or a mapping of left names to right names.
On = str | Sequence[str] | Mapping[str, str]


@dataclass(frozen=True)
class JoinKeys:
    """Left and right columns that must be pairwise equal. ``null_safe`` lets nulls match."""

    left: tuple[str, ...]
    right: tuple[str, ...]
    null_safe: bool = False

    @classmethod
    def of(cls, on: On | None, null_safe: bool = False) -> JoinKeys:
        """Parse an ``on`` argument. Rejects an empty one, which Spark would run as a cross join."""
        if not on:
            raise ValueError("this join needs at least one key column")
        if isinstance(on, Mapping):
            return cls(tuple(on.keys()), tuple(on.values()), null_safe)
        names = tuple(as_column_list(on))
        return cls(names, names, null_safe)

    def plus(self, left: str, right: str) -> JoinKeys:
        """Return a copy with one more key pair appended."""
        return JoinKeys((*self.left, left), (*self.right, right), self.null_safe)

    def flipped(self) -> On:
        """Return the ``on`` argument for the same join with its sides swapped."""
        return dict(zip(self.right, self.left))

    def sql(self, left_alias: str, right_alias: str) -> str:
        """Return the join condition as a SQL string over two table aliases."""
        operator = "<=>" if self.null_safe else "="
        return " AND ".join(
            f"{left_alias}.{quoted(left)} {operator} {right_alias}.{quoted(right)}"
            for left, right in zip(self.left, self.right)
        )

    def condition(self, left_alias: str, right_alias: str) -> Column:
        """Return the join condition over two aliased DataFrames. Safe for self-joins."""
        return F.expr(self.sql(quoted(left_alias), quoted(right_alias)))

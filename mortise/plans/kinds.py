"""The seven join types and their DataFrame API and SQL aliases."""

from __future__ import annotations

from enum import Enum


class JoinKind(Enum):
    INNER = "inner"
    LEFT = "left"
    RIGHT = "right"
    FULL = "full"
    ANTI = "anti"
    SEMI = "semi"
    CROSS = "cross"

    @classmethod
    def from_api(cls, how: str) -> JoinKind:
        """Parse the join type from a DataFrame API ``how`` argument."""
        return _resolve_join_kind(how.lower(), API_JOIN_ALIASES)

    @classmethod
    def from_sql(cls, keywords: str) -> JoinKind:
        """Parse the join type from SQL keywords.

        A bare ``OUTER JOIN`` is rejected: Spark would parse ``OUTER`` as a table alias and
        silently run an inner join.
        """
        return _resolve_join_kind(" ".join(keywords.upper().split()), SQL_JOIN_ALIASES)

    @property
    def keywords(self) -> str:
        """The canonical SQL keywords for this join type."""
        return SQL_JOIN_ALIASES[self][0]

    @property
    def filters_left(self) -> bool:
        """Whether the join only filters left rows and returns no right columns."""
        return self in (JoinKind.ANTI, JoinKind.SEMI)

    @property
    def judges_left(self) -> bool:
        """Whether the join must track if each left row has a match."""
        return self in (JoinKind.LEFT, JoinKind.FULL) or self.filters_left

    @property
    def judges_right(self) -> bool:
        """Whether the join must track if each right row has a match."""
        return self in (JoinKind.RIGHT, JoinKind.FULL)


# The aliases that Spark accepts for each join type, with the canonical one first.
API_JOIN_ALIASES = {
    JoinKind.INNER: ("inner",),
    JoinKind.LEFT: ("left", "leftouter", "left_outer"),
    JoinKind.RIGHT: ("right", "rightouter", "right_outer"),
    JoinKind.FULL: ("full", "outer", "fullouter", "full_outer"),
    JoinKind.ANTI: ("leftanti", "anti", "left_anti"),
    JoinKind.SEMI: ("leftsemi", "semi", "left_semi"),
    JoinKind.CROSS: ("cross",),
}
SQL_JOIN_ALIASES = {
    JoinKind.INNER: ("INNER JOIN",),
    JoinKind.LEFT: ("LEFT JOIN", "LEFT OUTER JOIN"),
    JoinKind.RIGHT: ("RIGHT JOIN", "RIGHT OUTER JOIN"),
    JoinKind.FULL: ("FULL JOIN", "FULL OUTER JOIN"),
    JoinKind.ANTI: ("LEFT ANTI JOIN", "ANTI JOIN"),
    JoinKind.SEMI: ("LEFT SEMI JOIN", "SEMI JOIN"),
    JoinKind.CROSS: ("CROSS JOIN",),
}


def get_alternate_aliases(
    aliases_by_kind: dict[JoinKind, tuple[str, ...]],
) -> dict[str, JoinKind]:
    """Map each non-canonical alias to its join type."""
    return {
        alias: kind
        for kind, aliases in aliases_by_kind.items()
        for alias in aliases[1:]
    }


def _resolve_join_kind(
    name: str, aliases_by_kind: dict[JoinKind, tuple[str, ...]]
) -> JoinKind:
    for kind, aliases in aliases_by_kind.items():
        if name in aliases:
            return kind
    accepted = ", ".join(
        alias for aliases in aliases_by_kind.values() for alias in aliases
    )
    raise ValueError(f"unknown join type {name!r}; expected one of: {accepted}")

"""Tests for hierarchy traversal and connected components (iterative self-joins)."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from mortise.operators import hierarchy
from mortise.operators.components import find_connected_groups
from mortise.operators.hierarchy import find_roots, find_nearest_marked_ancestor
from tests.support import to_multiset, table

PARENTS = {
    **{node: node + 1 for node in range(40)},
    40: None,
    50: 51,
    51: 999,
    60: 60,
    **{70 + step: 70 + (step + 1) % 4 for step in range(4)},
    **{80 + step: 80 + (step + 1) % 3 for step in range(3)},
    90: 80,
    91: 90,
}


def reference_ancestor_path(node: int) -> list[int]:
    """Return ``node`` and its ancestors in order, stopping at a root, missing parent or cycle."""
    path = []
    while node in PARENTS and node not in path:
        path.append(node)
        node = PARENTS[node]
    return path


@pytest.fixture
def tree(spark):
    return table(spark, list(PARENTS.items()), "id INT, parent INT")


def test_find_roots_detects_roots_broken_links_and_cycles(tree, either_size):
    def expected_row(node):
        path = reference_ancestor_path(node)
        last_parent = PARENTS[path[-1]]
        if last_parent in path:
            return (node, "cycle", None, None)
        return (
            node,
            "root" if last_parent is None else "broken",
            path[-1],
            len(path) - 1,
        )

    assert to_multiset(find_roots(tree, "id", "parent")) == Counter(
        map(expected_row, PARENTS)
    )


def test_finds_nearest_marked_ancestor_including_in_cycles(spark, tree, either_size):
    marked_ids = [5, 30, 30, 81, 999]
    expected = Counter()
    for node in PARENTS:
        matches = [
            (node, ancestor, hops)
            for hops, ancestor in enumerate(reference_ancestor_path(node))
            if ancestor in marked_ids
        ]
        expected.update(matches[:1])
    marked_df = table(spark, list(zip(marked_ids)), "id INT")
    assert (
        to_multiset(find_nearest_marked_ancestor(tree, "id", "parent", marked_df))
        == expected
    )


def test_iteration_count_is_logarithmic_in_depth(spark, monkeypatch):
    materialized = []
    materialize = hierarchy.materialize
    monkeypatch.setattr(
        hierarchy, "materialize", lambda df: materialized.append(df) or materialize(df)
    )
    chain = spark.range(4000).selectExpr("id", "nullif(id - 1, -1) AS parent")
    assert (
        find_roots(chain, "id", "parent").filter("top = 0 AND hops = id").count()
        == 4000
    )
    assert len(materialized) <= 13


def reference_groups(rows: list[tuple]) -> Counter:
    groups = {key: {key} for key, _ in rows if key is not None}
    first_key_by_value = {}
    for key, value in rows:
        if None not in (key, value):
            merged = groups[key] | groups[first_key_by_value.setdefault(value, key)]
            groups.update(dict.fromkeys(merged, merged))
    return Counter((key, min(group), len(group)) for key, group in groups.items())


def test_connected_groups_for_chains_stars_and_isolated_nodes(spark, either_size):
    rng = random.Random(3)
    chain = [(node + step, f"chain {node}") for node in range(300) for step in (0, 1)]
    star = [(2**62 + node, "busy") for node in range(100)] * 2
    hub = [
        (key, f"spoke {node}") for node in range(1, 60) for key in (-1000, -1000 - node)
    ]
    random_edges = [
        (1000 + rng.randrange(200), str(rng.randrange(220))) for _ in range(260)
    ]
    rows = [*chain, *star, *hub, *random_edges, (-5, None), (-6, None), (None, "busy")]
    result = find_connected_groups(
        table(spark, rows, "id BIGINT, shared STRING"), "id", "shared"
    )
    assert to_multiset(result) == reference_groups(rows)

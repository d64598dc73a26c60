"""Tests for multiset comparisons and join statistics derived from row counts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from mortise import bag_diff
from mortise.operators.compare import multiset_digest, find_changed_keys, left_join_diff
from mortise.operators.counting import count_rows_by_join_key
from mortise.operators.identities import check_identities
from mortise.operators.profile import find_top_join_keys, compute_join_sizes
from tests.support import KEYED_KINDS, to_multiset, nested_loop_join, table

SCHEMA = "k INT, v STRING"


def random_rows(seed: int, n_rows: int = 30) -> list[tuple]:
    rng = random.Random(seed)
    keys = [None, *rng.sample(range(12), 8)]
    return [(rng.choice(keys), rng.choice([None, "", "a"])) for _ in range(n_rows)]


def reference_diff(actual: Counter, expected: Counter) -> Counter:
    return Counter(
        (*row, actual[row] - expected[row])
        for row in actual | expected
        if actual[row] != expected[row]
    )


def test_bag_diff_counts_duplicates_and_is_null_safe(spark):
    actual_df = table(spark, [(1, None), (2, "a"), (3, "")], SCHEMA).toDF(
        "same", "same"
    )
    expected_df = table(spark, [(2, "a"), (1, None), (2, "a"), (3, None)], SCHEMA)
    diff_df = bag_diff(actual_df, expected_df).toDF("k", "v", "delta")
    assert to_multiset(diff_df) == Counter([(2, "a", -1), (3, "", 1), (3, None, -1)])


def test_bag_diff_rejects_different_column_counts(spark):
    with pytest.raises(ValueError, match="cannot compare"):
        bag_diff(table(spark, [], SCHEMA), spark.range(1))


def test_digest_ignores_only_row_order(spark):
    def compute_digest(*rows):
        return multiset_digest(table(spark, rows, "a STRING, b STRING")).first()

    x, y = ("x", None), ("y", "z")
    assert compute_digest(x, x, y) == compute_digest(y, x, x)
    assert compute_digest(x, x, y) != compute_digest(y, y, y)
    assert compute_digest(x) != compute_digest((None, "x"))


def test_find_changed_keys_detects_changed_duplicate_count(spark):
    before_df = table(spark, [(1, "a"), (2, "a"), (3, None), (None, "a")], SCHEMA)
    after_df = table(
        spark, [(1, "a"), (1, "a"), (3, None), (4, "a"), (None, "b")], SCHEMA
    )
    assert to_multiset(find_changed_keys(before_df, after_df, "k")) == Counter(
        [
            (1, "changed", 1, 2),
            (2, "removed", 1, 0),
            (4, "added", 0, 1),
            (None, "changed", 1, 1),
        ]
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_left_join_diff_matches_diff_of_both_joins(spark, seed):
    left, before, after = (random_rows(10 * seed + offset) for offset in range(3))
    diff_df = left_join_diff(
        *[table(spark, rows, SCHEMA) for rows in (left, before, after)], "k"
    )
    join_results = [nested_loop_join(left, right, "left") for right in (after, before)]
    assert to_multiset(diff_df) == reference_diff(*join_results)


def test_computed_join_sizes_match_actual_row_counts(spark):
    left, right = random_rows(1), random_rows(2)
    sizes_df = compute_join_sizes(
        count_rows_by_join_key(
            table(spark, left, SCHEMA), table(spark, right, SCHEMA), "k"
        )
    )
    expected = {
        how: nested_loop_join(left, right, how).total()
        for how in (*KEYED_KINDS, "cross")
    }
    assert dict(sizes_df.collect()) == expected


def test_computed_join_sizes_are_exact_beyond_64_bits(spark):
    large_count = 10**15 + 1
    counts_df = table(
        spark, [(large_count, large_count), (3, 0)], "n_left BIGINT, n_right BIGINT"
    )
    sizes = dict(compute_join_sizes(counts_df).collect())
    assert (sizes["left"], sizes["cross"]) == (
        large_count * large_count + 3,
        (large_count + 3) * large_count,
    )


def test_top_join_keys_break_ties_by_key_and_report_share_of_all_pairs(spark):
    df = table(
        spark,
        [(3, "a"), (3, "b"), (2, "a"), (1, "a"), (None, "a"), (None, "b")],
        SCHEMA,
    )
    top_keys_df = find_top_join_keys(df, df, "k", top=2)
    assert to_multiset(top_keys_df) == Counter(
        [(3, 1, 2, 2, 4, 4 / 6), (1, 2, 1, 1, 1, 1 / 6)]
    )


def test_identity_checks_match_materialised_joins(spark):
    left = [*random_rows(3), (None, "l")]
    right = [*random_rows(4), (None, "r"), (None, "r")]
    joined = {how: nested_loop_join(left, right, how) for how in KEYED_KINDS}
    rewrites = {"left": joined["left"], "right": joined["right"]}
    rewrites["full"] = joined["left"] + joined["right"]
    identities = {"semi_plus_anti": (Counter(left), joined["semi"] + joined["anti"])}
    for how, rewritten in rewrites.items():
        identities[f"{how}_union_all"] = (joined[how], rewritten)
        identities[f"{how}_union"] = (joined[how], Counter(set(rewritten)))

    report_df = check_identities(
        table(spark, left, SCHEMA), table(spark, right, SCHEMA), "k"
    )
    assert to_multiset(report_df) == Counter(
        (name, a.total(), b.total(), ((a - b) + (b - a)).total())
        for name, (a, b) in identities.items()
    )

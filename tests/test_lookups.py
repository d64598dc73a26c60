"""Tests for lookup joins (one output row per left row), coverage and relational division."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from mortise.operators.coverage import coverage, relational_divide
from mortise.operators.lookups import (
    checked_join,
    flag_matches,
    lookup,
    lookup_min_match,
    nest_matches,
)
from mortise.plans.hot_keys import HOT_ROWS_SETTING
from mortise.plans.sizing import LARGE_INPUT_SETTING
from mortise.session import scoped_settings
from mortise.sinks.scratch import materialize
from tests.support import to_multiset, table


@pytest.fixture
def parcels(spark):
    return table(spark, [(1,), (1,), (2,), (3,), (None,)], "place INT")


@pytest.fixture
def vans(spark):
    rows = [
        (1, None, "a"),
        (1, "V", None),
        (1, "V", "z"),
        (2, None, None),
        (2, None, None),
    ]
    return table(
        spark, [*rows, (None, "W", "a")], "depot INT, van STRING, shift STRING"
    )


ON = {"place": "depot"}


def test_match_flag_is_never_null(parcels, vans):
    expected = [(1, True), (1, True), (2, True), (3, False), (None, False)]
    assert to_multiset(flag_matches(parcels, vans, ON, "has_van")) == Counter(expected)


def test_min_match_takes_all_columns_from_same_row(parcels, vans):
    expected = [(1, "V", "z", 3), (1, "V", "z", 3), (2, None, None, 2)]
    expected += [(3, None, None, 0), (None, None, None, 0)]
    assert to_multiset(
        lookup_min_match(parcels, vans, ON, ["van", "shift"])
    ) == Counter(expected)


def test_nested_matches_are_sorted_and_keep_duplicates(parcels, vans):
    rows = nest_matches(parcels, vans, ON, "vans").collect()
    assert len(rows) == 5
    assert {row.place: [tuple(van) for van in row.vans] for row in rows} == {
        1: [("V", "z"), ("V", None), (None, "a")],
        2: [(None, None), (None, None)],
        3: [],
        None: [],
    }


def test_exact_duplicates_are_not_ambiguous(parcels, vans):
    result = checked_join(parcels, vans, ON)
    assert to_multiset(result.ambiguous_keys) == Counter([(1, 3)])
    assert to_multiset(result.rows.select("place", "depot", "is_ambiguous")) == Counter(
        [
            (1, None, True),
            (1, None, True),
            (2, 2, False),
            (3, None, False),
            (None, None, False),
        ]
    )


def test_checked_join_max_partition_size_does_not_grow_with_input(spark):
    """One key holds 10% of the rows, less than the share of one session shuffle partition."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.mortise.inputBytesPerTask": "20000",
        LARGE_INPUT_SETTING: "-1",
        HOT_ROWS_SETTING: "200",
    }

    def get_max_partition_size(n_rows):
        parcels = spark.range(n_rows).selectExpr(
            "IF(id % 10 = 0, 0, id) AS depot", "hash(id) item"
        )
        vans = spark.range(0, n_rows, 4).selectExpr("id AS depot", "id AS van")
        with scoped_settings(spark, settings):
            joined = checked_join(materialize(parcels), materialize(vans), "depot").rows
            partition_counts = to_multiset(
                joined.select(F.spark_partition_id(), "is_ambiguous")
            )
        assert partition_counts.total() == n_rows
        return max(partition_counts.values())

    assert get_max_partition_size(150_000) < 1.5 * get_max_partition_size(25_000)


def test_lookup_rejects_full_outer_join(parcels, vans):
    with pytest.raises(ValueError, match="left or an inner"):
        lookup(parcels, vans, ON, "full")


@pytest.mark.parametrize(
    ("required", "qualified"),
    [(["a", "z", "z", None], [1]), (["a", "Z"], []), ([None], [1, 2, 3])],
    ids=["repeats and nulls", "case matters", "nothing required"],
)
def test_relational_division(spark, vans, required, qualified):
    depots = table(spark, [(1,), (2,), (3,)], "depot INT")
    shifts = table(spark, [(shift,) for shift in required], "shift STRING")
    assert to_multiset(
        relational_divide(depots, vans, shifts, "depot", "shift")
    ) == Counter(zip(qualified))


def test_coverage_counts_missing_combinations_as_zero(spark, vans):
    depots = table(spark, [(1,), (3,)], "depot INT")
    shifts = table(spark, [("a",), ("a",), ("b",), (None,)], "shift STRING")
    expected = [(1, "a", 1), (1, "b", 0), (3, "a", 0), (3, "b", 0)]
    assert to_multiset(coverage(depots, vans, shifts, "depot", "shift")) == Counter(
        expected
    )

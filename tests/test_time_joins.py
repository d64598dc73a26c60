"""Test as-of and interval joins against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest

from mortise import as_of_join, interval_join
from mortise.operators import interval
from mortise.plans.hot_keys import HOT_ROWS_SETTING
from mortise.session import scoped_settings
from tests.support import at, to_multiset, largest_task_share, nested_loop_join, table

KEYS = [None, 1, 1, 1, 1, 2, 3]
CENTURY = 100 * 365 * 24


@pytest.mark.parametrize(
    "times",
    [[None, *range(60)], [None, *range(10), *[5] * 30], [None] * 9 + [1, 2]],
    ids=["spread out", "one busy instant", "mostly no time"],
)
def test_as_of_join_matches_latest_row_at_or_before_time(spark, either_size, times):
    rng = random.Random(len(times))
    left = [(rng.choice(KEYS), rng.choice(times)) for _ in range(300)]
    right = [
        (rng.choice(KEYS), rng.choice(times), rng.randrange(99)) for _ in range(80)
    ]

    def find_latest_match(key, time):
        candidates = [
            row for row in right if None not in (key, time, row[1]) and row[0] == key
        ]
        return max(
            (row[1:] for row in candidates if row[1] <= time), default=(None, None)
        )

    input_dfs = table(spark, left, "k INT, t INT"), table(
        spark, right, "j INT, t INT, id INT"
    )
    result_df = as_of_join(*input_dfs, {"k": "j"}, "t", "t", tie_break=["id"])
    assert result_df.columns == ["k", "left_t", "right_t", "id"]
    assert to_multiset(result_df) == Counter(
        row + find_latest_match(*row) for row in left
    )


@pytest.mark.parametrize(
    "hot_time", ["id", "30000"], ids=["over time", "at one instant"]
)
def test_as_of_join_handles_key_skew_on_both_sides(spark, as_if_large, hot_time):
    events_df = spark.range(60_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id % 3000) AS k", f"if(id % 3 = 0, {hot_time}, id) AS t"
    )
    with scoped_settings(
        spark, {HOT_ROWS_SETTING: "4000", "spark.sql.shuffle.partitions": "16"}
    ):
        result_df = as_of_join(events_df, events_df, "k", "t", "t")
        assert largest_task_share(result_df) < 0.15
        assert result_df.filter("left_t <=> right_t").count() == 60_000


def contains(point: tuple, span: tuple) -> bool:
    (key, time), (span_key, start, end) = point, span
    if None in (key, time, start):
        return False
    return key == span_key and start <= time and (end is None or time < end)


@pytest.mark.parametrize(
    ("n_ranges", "few_ranges", "how"),
    [(25, 1000, "left"), (250, 0, "left"), (250, 0, "inner")],
    ids=["left", "left in bins", "inner in bins"],
)
def test_interval_join_finds_every_containing_range(
    spark, either_size, monkeypatch, n_ranges, few_ranges, how
):
    monkeypatch.setattr(interval, "_FEW_RANGES", few_ranges)
    rng = random.Random(n_ranges)
    typical_times = [at(hour / 2, offset) for hour in range(100) for offset in (-1, 0)]
    times = [None] * 9 + typical_times + [at(-CENTURY), at(CENTURY)] * 3

    def make_random_range():
        start = rng.choice(times)
        hours = rng.choice([None, -1, 0, 0.5, 0.5, 2, 2, 30, CENTURY])
        end = None if None in (start, hours) else start + timedelta(hours=hours)
        return (rng.choice(KEYS), start, end)

    points = [(rng.choice([*KEYS, 4]), rng.choice(times)) for _ in range(120)] * 2
    ranges = [make_random_range() for _ in range(n_ranges)]
    result_df = interval_join(
        table(spark, points, "k INT, t TIMESTAMP"),
        table(spark, ranges + ranges[:5], "j INT, since TIMESTAMP, until TIMESTAMP"),
        {"k": "j"},
        "t",
        "since",
        "until",
        how,
    )
    expected = nested_loop_join(points, ranges + ranges[:5], how, contains)
    assert to_multiset(result_df) == Counter(
        row[:2] + row[3:] for row in expected.elements()
    )


def test_interval_join_avoids_cartesian_product_on_hot_key(spark):
    """A Cartesian product would require 40 billion comparisons."""
    points_df = spark.range(200_000).selectExpr(
        "0 AS k", "timestamp_seconds(id * 3600) AS t"
    )
    ranges_df = points_df.selectExpr(
        "k", "t AS since", "t + INTERVAL 90 MINUTES AS until"
    )
    assert (
        interval_join(points_df, ranges_df, "k", "t", "since", "until").count()
        == 2 * 200_000 - 1
    )

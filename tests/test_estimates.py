"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest

from mortise.jobs import estimates as jobs
from mortise.jobs.audits import JOIN_SIZES_SQL
from mortise.jobs.joins import FULL_JOIN_SQL
from mortise.operators import bloom, estimates
from mortise.operators.bloom import BloomFilter
from mortise.operators.counting import count_rows_by_join_key
from mortise.operators.joins import sampled_join
from mortise.operators.profile import compute_join_sizes
from tests.support import to_multiset, connect_duckdb, get_physical_plan


@pytest.fixture
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


def query(data_dir, sql):
    with connect_duckdb(data_dir) as db:
        return db.sql(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_approx_join_size_is_within_error_bound(spark, sample_data, scale):
    data_dir = str(sample_data / scale)
    exact_sizes = dict(query(data_dir, f"{JOIN_SIZES_SQL} WHERE join_type <> 'cross'"))
    [(n_rows,)] = query(
        data_dir, "SELECT count(*) FROM (FROM parcels UNION ALL FROM vans)"
    )
    expected = pytest.approx(
        {how: int(n) for how, n in exact_sizes.items()}, rel=0.1, abs=0.02 * n_rows
    )
    assert dict(jobs.approx_join_size(spark, data_dir).collect()) == expected


def test_sampled_join_sizes_are_within_error_bound_for_skewed_keys(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 499 = 0 THEN -(id % 50) ELSE id % 900000 END AS k"
    left_df = spark.range(4_000_000).selectExpr(key_expr)
    right_df = spark.range(1_000_000).selectExpr(
        "if(id < 5000, -(id % 60), id + 400000) AS k"
    )
    estimates_df = estimates.estimate_join_sizes(left_df, right_df, "k")
    assert "xxhash64" in get_physical_plan(estimates_df)
    exact_sizes = dict(
        compute_join_sizes(count_rows_by_join_key(left_df, right_df, "k")).collect()
    )
    for how, estimated in estimates_df.collect():
        assert estimated == pytest.approx(
            int(exact_sizes[how]), rel=0.1, abs=0.02 * 5_000_000
        ), how


def test_approx_key_overlap_is_exact_on_sample_data(spark, data_dir):
    table_names = ("depots", "parcels", "scans", "van_stops", "vans")
    keys = {
        n: set(query(data_dir, f"SELECT depot FROM {n} WHERE depot NOT NULL"))
        for n in table_names
    }
    assert to_multiset(jobs.approx_key_overlap(spark, data_dir)) == Counter(
        (a, b, len(keys[a]), len(keys[b]), len(keys[a] & keys[b]))
        for a, b in combinations(table_names, 2)
    )


def test_key_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    tables = {
        "a": spark.range(600_000),
        "b": spark.range(400_000, 900_000),
        "c": spark.range(0),
    }
    overlaps = {
        row[:2]: row[2:]
        for row in estimates.estimate_key_overlap(tables, "id").collect()
    }
    assert overlaps["a", "b"] == pytest.approx((600_000, 500_000, 200_000), rel=0.05)
    assert overlaps["a", "c"] == (overlaps["a", "b"][0], 0, 0)


def test_approx_hot_keys_are_within_error_bound(spark, data_dir):
    exact_counts = Counter(
        dict(query(data_dir, "SELECT depot, count(*) FROM parcels GROUP BY depot"))
    )
    hot_keys = dict(jobs.approx_hot_keys(spark, data_dir).collect())
    n_rows = exact_counts.total()
    assert {
        depot for depot, count in exact_counts.items() if count >= 0.01 * n_rows
    } <= set(hot_keys)
    for depot, estimated in hot_keys.items():
        assert (
            exact_counts[depot] >= 0.008 * n_rows
            and abs(estimated - exact_counts[depot]) <= 0.002 * n_rows
        )


def test_frequent_keys_at_threshold_boundaries(spark):
    """In a million rows of mostly unique keys, -1 makes up 1%, -2 just under 0.8% and null 10%."""
    df = spark.range(1_000_000, numPartitions=300).selectExpr(
        "CASE WHEN id % 100 = 1 THEN -1 WHEN id % 100 = 2 AND id < 799900 THEN -2 "
        "WHEN id % 10 = 0 THEN NULL ELSE id END AS k"
    )
    frequent_keys = dict(estimates.estimate_frequent_keys(df, "k").collect())
    assert frequent_keys == pytest.approx({-1: 10_000, None: 100_000}, abs=2_000)


@pytest.mark.parametrize("shard_words", [bloom._SHARD_WORDS, 4000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, shard_words
):
    monkeypatch.setattr(bloom, "_SHARD_WORDS", shard_words)
    keys_df = spark.range(0, 100_000, 2).selectExpr("CAST(id AS INT) AS k")
    bloom_filter = BloomFilter.of(keys_df, "k", bits_per_key=16)
    assert bloom_filter.n_words < 50_000 / 3
    filtered_df = bloom_filter.thin(
        spark.range(100_000).selectExpr("nullif(id, 1) AS id"), "id"
    )
    assert "Join" not in get_physical_plan(filtered_df)
    counts_by_parity = dict(
        filtered_df.selectExpr("id % 2 AS odd").groupBy("odd").count().collect()
    )
    assert (
        counts_by_parity[0] == 50_000
        and counts_by_parity[1] < 250
        and None not in counts_by_parity
    )


def test_approx_semi_filter_keeps_or_drops_all_rows_per_depot(spark, data_dir):
    filtered_rows = to_multiset(jobs.approx_semi_filter(spark, data_dir))
    parcels = query(data_dir, "FROM parcels")
    retained_depots = {row[0] for row in filtered_rows}
    van_depots = {depot for (depot,) in query(data_dir, "SELECT depot FROM vans")}
    assert filtered_rows == Counter(
        row for row in parcels if row[0] in retained_depots or row[0] in van_depots
    )
    assert len(retained_depots - van_depots) <= 5


def test_join_key_sample_returns_all_rows_for_ten_percent_of_keys(spark, data_dir):
    def get_depot(row):
        return row[3] if row[0] is None else row[0]

    sample = to_multiset(jobs.join_key_sample(spark, data_dir))
    all_rows = query(data_dir, FULL_JOIN_SQL)
    sampled_depots = set(map(get_depot, sample))
    n_depots = len(set(map(get_depot, all_rows)))
    assert sample == Counter(
        row for row in all_rows if get_depot(row) in sampled_depots
    )
    assert abs(len(sampled_depots) - n_depots / 10) <= 1.5 * math.sqrt(n_depots)


def test_int_and_bigint_keys_are_sampled_consistently(spark):
    bigint_df = spark.range(1000)
    int_df = spark.range(1000).selectExpr("CAST(id AS INT) AS id")
    rows = to_multiset(sampled_join(bigint_df, int_df, "id", "full", fraction=0.5))
    assert rows and all(left == right for left, right in rows)

"""Tests that hot keys are salted across tasks and that joins without skew are not salted."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from mortise import bag_diff, join, lookup, publish, sql_join
from mortise.jobs.tables import load_tables
from mortise.plans.hot_keys import (
    HOT_ROWS_SETTING,
    SkewProfile,
    hot_keys,
    salt_join_inputs,
)
from mortise.plans.keys import JoinKeys
from mortise.plans.kinds import JoinKind
from mortise.session import scoped_settings
from tests.support import (
    KEYED_KINDS,
    to_multiset,
    largest_task_share,
    nested_loop_join,
    get_physical_plan,
    table,
    work_of,
)

PARTITIONS = 16


@pytest.fixture(autouse=True)
def sampling(spark, as_if_large):
    settings = {HOT_ROWS_SETTING: "4000", "spark.sql.shuffle.partitions": PARTITIONS}
    with scoped_settings(spark, settings):
        yield


def make_skewed_df(spark, hot_key="0", payload="id"):
    """Return 60,000 rows with keys below 3,000, where a third of the rows have ``hot_key``."""
    return spark.range(60_000, numPartitions=32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 3000) AS k", f"{payload} AS x"
    )


def make_uniform_df(spark):
    """Return one row per key, covering most keys of ``make_skewed_df`` plus some unmatched ones."""
    return spark.range(-100, 2900).selectExpr("id AS k", "id AS y")


@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "semi"])
def test_salts_hot_left_key(spark, how):
    left = make_skewed_df(spark)
    right = make_uniform_df(spark)
    unsalted = left.join(right, left.k == right.k, how)
    salted = join(left, right, "k", how)
    assert largest_task_share(unsalted) > 0.33
    assert largest_task_share(salted) < 0.13
    assert bag_diff(salted, unsalted).isEmpty()


@pytest.mark.parametrize("how", ["left", "full"])
def test_sql_join_salts_hot_right_key(spark, how):
    publish(a=make_uniform_df(spark), b=make_skewed_df(spark))
    salted = sql_join(spark, "a", JoinKind(how).keywords, "b", "k")
    assert largest_task_share(salted) < 0.13
    assert bag_diff(
        salted, spark.sql(f"SELECT * FROM a {how} JOIN b ON a.k = b.k")
    ).isEmpty()


@pytest.mark.parametrize(
    ("hot_key", "payload"),
    [("0", "7"), ("NULL", "id")],
    ids=["exact copies", "null keys"],
)
def test_salts_duplicate_rows_and_null_keys(spark, hot_key, payload):
    left = make_skewed_df(spark, hot_key, payload)
    assert largest_task_share(join(left, make_uniform_df(spark), "k", "full")) < 0.13
    assert largest_task_share(lookup(left, make_uniform_df(spark), "k")) < 0.13


@pytest.mark.parametrize("how", KEYED_KINDS)
def test_empty_salt_buckets_add_no_rows(spark, how):
    """Duplicates in one partition share a salt, so most replicas on the other side are unmatched."""
    left = [(1, "a")] * 9 + [(2, "b")] * 6 + [(None, "c")] * 6 + [(4, "d"), (5, "e")]
    right = [(1, "x")] * 9 + [(3, "y")] * 6 + [(None, "z")] * 6 + [(4, "w")] * 6
    inputs = [
        table(spark, rows, "k INT, v STRING").coalesce(1) for rows in (left, right)
    ]
    with scoped_settings(spark, {HOT_ROWS_SETTING: "1"}):
        result = join(*inputs, "k", how)
    assert "__left_lane" in get_physical_plan(result)
    assert to_multiset(result) == nested_loop_join(left, right, how)


def test_hot_key_count_is_below_partition_count(spark):
    df = spark.range(200_000).select(F.floor(F.log(F.col("id") + 1) * 3).alias("k"))
    assert 0 < hot_keys(df, ["k"]).count() < PARTITIONS


def test_uniform_keys_are_not_salted(spark):
    plan = get_physical_plan(
        join(make_uniform_df(spark), make_uniform_df(spark), "k", "full")
    )
    assert "lane" not in plan and "Broadcast" not in plan


def test_mismatched_key_types_use_spark_type_coercion(spark):
    string_keys_df = table(spark, [("01",)] * 5 + [("1",)] * 5, "k STRING")
    with scoped_settings(spark, {HOT_ROWS_SETTING: "1"}):
        assert (
            join(string_keys_df, table(spark, [(1,)], "k INT"), "k", "full").count()
            == 10
        )


def test_salting_preserves_predicate_pushdown_and_column_pruning(spark, sample_data):
    parcels, vans = load_tables(spark, str(sample_data / "sf0.1"), "parcels", "vans")
    joined = (
        join(parcels, vans, "depot")
        .filter("size_class = 'bulky'")
        .select("left_depot", "van")
    )
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(joined)
    assert "__left_lane" in plan and "EqualTo(size_class,bulky)" in plan
    assert not re.search("ReadSchema: .*item", plan)


def test_stale_skew_profile_preserves_unmatched_rows(spark):
    stale_profile = SkewProfile.measure(
        make_skewed_df(spark), make_uniform_df(spark), JoinKeys.of("k")
    )
    left = make_skewed_df(spark).filter("k <> 0")
    right = make_uniform_df(spark)
    for skew in (stale_profile, SkewProfile(left=stale_profile.left)):
        salted = join(left, right, "k", "right", skew=skew)
        assert bag_diff(salted, left.join(right, left.k == right.k, "right")).isEmpty()


def test_salts_key_with_few_input_rows_but_high_fanout(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 30 = 0, 0, id) AS k", "id AS x"
    )
    assert hot_keys(df, ["k"]) is None
    joined = join(df, df, "k", "full")
    assert joined.count() == 2000**2 + 58_000
    assert largest_task_share(joined) < 0.15


def test_salts_join_on_column_equality_condition(spark):
    left = make_skewed_df(spark)
    right = make_uniform_df(spark)
    salted = join(left, right, right.k == left.k, "full")
    assert largest_task_share(salted) < 0.13
    assert bag_diff(salted, left.join(right, left.k == right.k, "full")).isEmpty()


@pytest.mark.parametrize("how", KEYED_KINDS)
@pytest.mark.parametrize("hot_right", [False, True], ids=["left hot", "both hot"])
def test_salted_join_applies_residual_predicate(spark, how, hot_right):
    left = (
        [(1, "a")] * 9 + [(2, "a")] * 7 + [(2, "b"), (1, None), (None, "c"), (5, "e")]
    )
    right = [(1, "a"), (1, None), (2, "a"), (2, "b"), (None, "z")]
    right += [(n, "y") for n in range(9, 40)]
    right += [(2, "a")] * 12 * hot_right
    left_df, right_df = (
        table(spark, rows, "k INT, v STRING") for rows in (left, right)
    )
    with scoped_settings(spark, {HOT_ROWS_SETTING: "5"}):
        result = join(
            left_df.alias("a"),
            right_df.alias("b"),
            F.expr("a.v <> b.v AND b.k = a.k"),
            how,
        )

    def matches(left_row, right_row):
        return (
            None not in left_row + right_row
            and left_row[0] == right_row[0]
            and left_row[1] != right_row[1]
        )

    assert "__left_lane" in get_physical_plan(result)
    assert to_multiset(result) == nested_loop_join(left, right, how, matches)


def test_skewed_self_join_with_residual_predicate(spark):
    rows = [(1, n) for n in range(12)] + [(2, 0), (None, 1)]
    df = table(spark, rows, "k INT, n INT")
    with scoped_settings(spark, {HOT_ROWS_SETTING: "5"}):
        result = join(
            df.alias("a"), df.alias("b"), F.expr("a.k = b.k AND a.n < b.n"), "full"
        )
    expected = nested_loop_join(
        rows, rows, "full", lambda a, b: a[0] == b[0] == 1 and a[1] < b[1]
    )
    assert to_multiset(result) == expected


def test_salting_preserves_row_count_of_file_derived_inputs(spark, folder):
    make_skewed_df(spark, payload="id % 30000").write.parquet(
        path := (folder / "rows").path
    )
    parquet_df = spark.read.parquet(path)
    for left in (
        spark.sql(f"SELECT DISTINCT * FROM parquet.`{path}`"),
        parquet_df.mapInArrow(lambda batches: batches, parquet_df.schema),
    ):
        salted = join(left, make_uniform_df(spark), "k", "left")
        assert (
            "__left_lane" in get_physical_plan(salted)
            and salted.count() == left.count()
        )


def test_salted_streams_keep_state_store_schema(spark, folder):
    events = spark.readStream.schema("k BIGINT").parquet(folder.path)
    inputs = salt_join_inputs(
        events,
        events,
        JoinKeys.of("k"),
        SkewProfile(left=hot_keys(make_skewed_df(spark), ["k"])),
    )
    assert inputs.left.columns == ["k", "__left_lane", "__left_copied"]
    assert inputs.right.columns == ["k", "__right_lane", "__right_copied"]


@pytest.mark.parametrize(("hot_key", "found"), [("0", 0), ("NULL", None)])
def test_both_sides_are_sampled_in_one_scan(spark, hot_key, found):
    left = make_skewed_df(spark, hot_key)
    right = make_uniform_df(spark)
    with work_of(spark) as stages:
        skew = SkewProfile.measure(left, right, JoinKeys.of("k"))
    assert [key for key, _ in skew.left.collect()] == [found] and skew.right is None
    assert sum(stage.inputRecords() for stage in stages) == left.count() + right.count()

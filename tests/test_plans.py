"""Tests for the physical plan properties that job performance depends on."""

from __future__ import annotations

import re

import pytest

from mortise.jobs import audits, conditions, enrichment, estimates, joins, loading
from mortise.session import scoped_settings
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, sample_data):
    """Return a function that gets a job's physical plan with auto-broadcast disabled."""

    def get_job_plan(job) -> str:
        with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return get_physical_plan(job(spark, str(sample_data / "sf0.01")))

    return get_job_plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (joins.join_inner, 2),
        (joins.join_full, 2),
        (joins.sql_join_right, 2),
        (joins.join_left_semi, 2),
        (joins.std_anti_via_is_null, 2),
        (joins.std_semi_via_exists, 2),
        (conditions.join_null_safe, 2),
        (conditions.join_text_key, 2),
        (conditions.join_interval, 2),
        (conditions.join_as_of, 1),
        (enrichment.join_lookup_one, 2),
        (enrichment.join_nested_matches, 2),
        (audits.join_size_forecast, 1),
        (audits.orphan_report, 1),
        (audits.reconcile_three_way, 1),
        (loading.source_typed_rows, 0),
        (loading.sink_preview, 0),
    ],
)
def test_plan_has_expected_shuffles_and_no_broadcast_cartesian_or_udf(
    plan, job, shuffles
):
    plan_text = plan(job)
    assert len(re.findall(r"Exchange (hash|range)partitioning", plan_text)) == shuffles
    assert not re.search("Broadcast|CartesianProduct|Python|Pandas", plan_text)


def test_semi_join_prunes_right_side_to_join_key(plan):
    assert "ReadSchema: struct<depot:bigint>" in plan(joins.join_left_semi)


def test_filters_are_pushed_down_to_file_scan(plan):
    assert "EqualTo(o_orderpriority,1-URGENT)" in plan(loading.source_sql_query)
    assert "EqualTo(size_class,bulky)" in plan(conditions.outer_join_extra_condition)


def test_cross_join_respects_broadcast_threshold(spark, sample_data, plan):
    assert "Broadcast" not in plan(joins.join_cross)
    assert "Broadcast" in get_physical_plan(
        joins.join_cross(spark, str(sample_data / "sf0.01"))
    )


def test_bloom_filter_does_not_shuffle_large_table(plan):
    lines = plan(estimates.approx_semi_filter).splitlines()
    main_plan_lines = [line for line in lines if not line.lstrip().startswith(":")]
    operators = [re.search(r"\w+", line)[0] for line in main_plan_lines[1:3]]
    assert operators == ["Filter", "FileScan"]

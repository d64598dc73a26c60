"""Tests that compare each job that has an exact result with its reference SQL query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from mortise.cli import discover_jobs
from mortise.jobs import (
    audits,
    catalog,
    conditions,
    enrichment,
    estimates,
    joins,
    loading,
    maintenance,
    network,
    projections,
    streams,
)
from mortise.jobs.tables import SCHEMAS
from mortise.session import scoped_settings
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_TABLE_SETTINGS, assert_equals_sql

EXPECTED_SQL = {
    catalog.join_catalog_results: catalog.FORM_SUMMARY_SQL,
    catalog.join_equivalence: catalog.FORM_EQUIVALENCE_SQL,
    catalog.join_identity_check: catalog.UNION_REWRITES_SQL,
    catalog.join_type_synonyms: catalog.API_SYNONYM_SIZES_SQL,
    catalog.sql_join_synonyms: catalog.SQL_SYNONYM_SIZES_SQL,
    loading.feed_join_to_table: loading.FEED_WITH_VANS_SQL,
    loading.source_typed_rows: loading.TYPED_FEED_SQL,
    loading.source_rejected_rows: loading.REJECTED_FEED_SQL,
    loading.source_temp_view: loading.NEXT_ROSTER_SQL,
    loading.source_sql_query: loading.CUSTOMERS_WITH_URGENT_ORDERS_SQL,
    loading.sql_script_to_table: loading.STRANDED_PARCELS_SQL,
    loading.join_schema_report: loading.NULL_COUNTS_SQL,
    loading.sink_preview: loading.FIRST_PARCELS_SQL,
    joins.join_inner: joins.INNER_JOIN_SQL,
    joins.join_left: joins.LEFT_JOIN_SQL,
    joins.join_right: joins.RIGHT_JOIN_SQL,
    joins.join_full: joins.FULL_JOIN_SQL,
    joins.join_left_anti: joins.ANTI_JOIN_SQL,
    joins.join_left_semi: joins.SEMI_JOIN_SQL,
    joins.join_cross: joins.CROSS_JOIN_SQL,
    joins.sql_join_inner: joins.INNER_JOIN_SQL,
    joins.sql_join_left: joins.LEFT_JOIN_SQL,
    joins.sql_join_right: joins.RIGHT_JOIN_SQL,
    joins.sql_join_full: joins.FULL_JOIN_SQL,
    joins.sql_join_left_anti: joins.ANTI_JOIN_SQL,
    joins.sql_join_left_semi: joins.SEMI_JOIN_SQL,
    joins.sql_join_cross: joins.CROSS_JOIN_SQL,
    joins.std_anti_via_is_null: joins.ANTI_JOIN_SQL,
    joins.std_semi_via_exists: joins.SEMI_JOIN_SQL,
    joins.std_cross_via_full_true: joins.PADDED_CROSS_JOIN_SQL,
    joins.unmatched_both_sides: joins.UNMATCHED_SQL,
    projections.project_star: projections.ROSTERS_BY_DEPOT_SQL,
    projections.project_qualified_star: projections.PARCELS_PER_VAN_SQL,
    projections.project_alias: projections.DEPOTS_WITH_PARENTS_SQL,
    projections.predicate_equality: projections.SAME_SHIFT_SQL,
    projections.filter_is_null: projections.NO_VAN_NAMED_SQL,
    conditions.join_composite_key: conditions.SCANS_AND_STOPS_SQL,
    conditions.anti_join_null_keys: conditions.UNSCANNED_DEPOT_STOPS_SQL,
    conditions.join_null_safe: conditions.ROSTERS_LINED_UP_SQL,
    conditions.outer_join_extra_condition: conditions.BULKY_AT_NIGHT_SQL,
    conditions.join_text_key: conditions.SITES_BY_NAME_SQL,
    conditions.join_two_sided_condition: conditions.OTHER_VANS_SQL,
    conditions.join_edit_distance: conditions.NEAR_NAMES_SQL,
    conditions.join_interval: conditions.SCANS_DURING_STOPS_SQL,
    conditions.join_as_of: conditions.LAST_ARRIVAL_SQL,
    conditions.join_point_in_time: conditions.DEPOT_AT_SCAN_TIME_SQL,
    enrichment.enrich_chain: enrichment.ENRICHED_PARCELS_SQL,
    enrichment.semi_anti_chain: enrichment.STRANDED_DEPOTS_SQL,
    enrichment.join_lookup_one: enrichment.FIRST_VAN_SQL,
    enrichment.join_nested_matches: enrichment.VAN_LISTS_SQL,
    enrichment.coverage_grid: enrichment.VANS_PER_SHIFT_SQL,
    enrichment.match_all_required: enrichment.FULLY_STAFFED_SQL,
    audits.join_size_forecast: audits.JOIN_SIZES_SQL,
    audits.key_match_profile: audits.MATCH_KINDS_SQL,
    audits.join_hot_keys: audits.HEAVIEST_DEPOTS_SQL,
    audits.duplicate_audit: audits.REPEATED_DEPOTS_SQL,
    audits.orphan_report: audits.ORPHANS_SQL,
    audits.match_rate_by_area: audits.MATCH_RATES_SQL,
    audits.join_miss_reasons: audits.MISS_REASONS_SQL,
    audits.reconcile_three_way: audits.DEPOT_TOTALS_SQL,
    audits.join_pair_counts: audits.SIZE_BY_SHIFT_SQL,
    audits.result_diff: audits.JOIN_DIFFERENCE_SQL,
    audits.snapshot_changes: audits.ROSTER_CHANGES_SQL,
    maintenance.split_by_match: maintenance.PARCELS_WITH_FLAG_SQL,
    maintenance.full_join_to_folders: maintenance.PRESENCE_SQL,
    maintenance.join_checked_many_to_one: maintenance.SINGLE_VAN_SQL,
    maintenance.append_new_rows: maintenance.EXTENDED_ROSTER_SQL,
    maintenance.merge_depot_changes: maintenance.MERGED_DEPOTS_SQL,
    maintenance.depot_history_to_table: maintenance.DEPOT_VERSIONS_SQL,
    maintenance.purge_deleted_depots: maintenance.REMAINING_PARCELS_SQL,
    maintenance.join_refresh_changed_keys: maintenance.REFRESHED_JOIN_SQL,
    network.depot_root_lookup: network.DEPOT_ROOTS_SQL,
    network.cascade_delete_reach: network.DELETE_REACH_SQL,
    network.shared_van_groups: network.DEPOT_GROUPS_SQL,
    streams.stream_lookup_left: streams.DESCRIBED_SCANS_SQL,
    streams.stream_split_by_match: streams.ROUTED_SCANS_SQL,
    streams.stream_merge_changes: maintenance.MERGED_DEPOTS_SQL,
    streams.stream_join_inner: streams.MATCHED_SCANS_SQL,
    streams.stream_join_left: streams.ALL_SCANS_WITH_ARRIVALS_SQL,
    streams.stream_join_right: streams.ALL_ARRIVALS_WITH_SCANS_SQL,
    streams.stream_join_full: streams.SCANS_AND_ARRIVALS_SQL,
    streams.stream_join_semi: streams.CONFIRMED_ARRIVALS_SQL,
    streams.stream_join_anti: streams.UNCONFIRMED_ARRIVALS_SQL,
}

# These jobs have no single correct result. Their guarantees are covered by the operator tests.
JOBS_WITHOUT_EXACT_RESULTS = {
    catalog.join_catalog_preview,
    estimates.approx_join_size,
    estimates.approx_key_overlap,
    estimates.approx_hot_keys,
    estimates.approx_semi_filter,
    estimates.join_key_sample,
}


@pytest.fixture(scope="module")
def data_dirs(spark, sample_data, tmp_path_factory):
    return {
        "sample": str(sample_data / "sf0.001"),
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_edge_case_tables(
            tmp_path_factory.mktemp("empty"), empty=SCHEMAS
        ),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Run the selected comparisons concurrently, since each mostly waits on query planning."""

    def assert_job_matches_sql(job, dataset):
        session = spark.newSession()
        data_dir = data_dirs[dataset]
        with scoped_settings(session, LARGE_TABLE_SETTINGS if dataset == "odd" else {}):
            assert_equals_sql(job(session, data_dir), EXPECTED_SQL[job], data_dir)

    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(assert_job_matches_sql, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


def test_all_jobs_are_covered():
    assert (
        set(discover_jobs().values()) == set(EXPECTED_SQL) | JOBS_WITHOUT_EXACT_RESULTS
    )


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_reference_sql(comparisons, job, tables):
    """The edge-case ("odd") dataset runs with settings that force large-table join plans."""
    comparisons[job, tables].result()


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (catalog.join_catalog_preview, 0),
        (estimates.approx_join_size, 6),
        (estimates.approx_key_overlap, 10),
        (estimates.approx_hot_keys, 0),
        (estimates.approx_semi_filter, 0),
        (estimates.join_key_sample, 0),
    ],
)
def test_inexact_jobs_return_zeros_or_no_rows_for_empty_tables(
    spark, data_dirs, job, n_rows
):
    rows = job(spark, data_dirs["empty"]).collect()
    assert len(rows) == n_rows
    assert all(
        value == 0 for row in rows for value in row if not isinstance(value, str)
    )

"""Tests for previews, summaries and equivalence checks of all 17 join forms."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from mortise import JoinCatalog, SchemaViolation, publish
from mortise.jobs import audits, catalog
from mortise.jobs.tables import table_path
from mortise.operators import sql_joins
from mortise.operators.catalog import FORMS
from mortise.plans.hot_keys import NO_SKEW, SkewProfile
from mortise.plans.keys import JoinKeys
from mortise.session import scoped_settings
from mortise.sources.tables import conform
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    arrow_table,
    assert_equals_sql,
    to_multiset,
    nested_loop_join,
    table,
    work_of,
)

NULL_ROW = (None, None)


def make_catalog(spark, left, right) -> JoinCatalog:
    publish(
        a=table(spark, left, "k INT, x STRING"),
        b=table(spark, right, "k INT, y STRING"),
    )
    return JoinCatalog(spark, "a", "b", "k")


def publish_parquet_table(
    spark, folder, name, n_rows, key_expr, key_type="BIGINT NOT NULL"
) -> None:
    """Publish a table of four Parquet files whose join key ``k`` is derived from ``id``."""
    df = spark.range(n_rows, numPartitions=4).selectExpr(
        f"{key_expr} AS k", f"id AS {name}_id"
    )
    df.write.parquet(path := (folder / name).path)
    publish(
        **{name: conform(spark.read.parquet(path), f"k {key_type}, {name}_id BIGINT")}
    )


@pytest.mark.parametrize(
    ("left", "right"),
    [
        (
            [(n % 120, str(n % 7)) for n in range(300)] + [(None, "keyless")] * 50,
            [(n, "v") for n in range(70, 170)] + [(None, "keyless")],
        ),
        ([(1, "hot")] * 90 + [(2, "rare")], [(1, "v")]),
        ([(1, "alone")] * 3, []),
        ([], [(1, None), (1, None), (None, "")]),
    ],
    ids=["many keys", "one hot key", "empty right", "empty left"],
)
def test_previews_reach_row_limit_and_are_subsets_of_full_results(
    spark, either_size, left, right
):
    previews = defaultdict(Counter)
    row_numbers = defaultdict(list)
    for subject, form, row_no, *row in (
        make_catalog(spark, left, right).previews().collect()
    ):
        previews[subject, form][tuple(row)] += 1
        row_numbers[subject, form].append(row_no)

    full_results = {
        form: nested_loop_join(left, right, form.join_type, widths=(2, 2))
        for form in FORMS
    }
    full_results["cross", "standard_sql"] = nested_loop_join(
        left, right, "full", lambda *_: True, (2, 2)
    )
    full_results["a", "input"], full_results["b", "input"] = Counter(left), Counter(
        NULL_ROW + b for b in right
    )
    assert set(previews) <= set(full_results)
    for name, rows in full_results.items():
        padded_rows = Counter(
            {(row + NULL_ROW)[:4]: count for row, count in rows.items()}
        )
        expected_size = min(36 if name[0] == "cross" else 20, rows.total())
        assert previews[name] <= padded_rows, name
        assert sorted(row_numbers[name]) == list(range(1, expected_size + 1)), name


def test_preview_job_covers_both_inputs_and_all_forms(spark, sample_data):
    previews_df = catalog.join_catalog_preview(spark, str(sample_data / "sf0.001"))
    expected = {form: 36 if form.join_type == "cross" else 20 for form in FORMS}
    expected |= {("parcels", "input"): 20, ("vans", "input"): 20}
    assert to_multiset(previews_df.select("subject", "form")) == expected


@pytest.mark.parametrize(
    ("row", "key_type"),
    [((None, "V", "dawn"), "BIGINT"), (("1", "V", "dawn"), "STRING")],
)
def test_preview_job_raises_on_schema_violation(spark, tmp_path, row, key_type):
    data_dir = write_edge_case_tables(tmp_path)
    vans = arrow_table([row], f"depot {key_type}, van STRING, shift STRING")
    pq.write_table(vans, table_path(data_dir, "vans"))
    with pytest.raises(SchemaViolation, match="depot"):
        catalog.join_catalog_preview(spark, data_dir)


def test_summary_job_registers_each_full_result_in_session(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path, empty=["shifts"])
    summary_df = catalog.join_catalog_results(spark, data_dir)
    assert_equals_sql(summary_df, catalog.FORM_SUMMARY_SQL, data_dir)
    for row in summary_df.collect():
        assert spark.table(f"parcels_{row.join_type}_{row.form}").count() == row.n_rows


def test_summary_of_single_form(spark):
    join_catalog = make_catalog(
        spark, [(1, "a"), (1, "a"), (2, "b")], [(1, "x"), (1, "y"), (3, "z")]
    )
    assert to_multiset(join_catalog.summary([("full", "sql")])) == Counter(
        [("full", "sql", 6, 4, 2)]
    )


def test_all_null_rows_from_both_sides_count_as_one_distinct_row(spark):
    join_catalog = make_catalog(spark, [NULL_ROW, NULL_ROW, (None, "a")], [NULL_ROW])
    assert to_multiset(join_catalog.summary([("full", "api")])) == Counter(
        [("full", "api", 4, 2, 4)]
    )


def get_mismatched_forms(report_df) -> dict:
    rows = report_df.collect()
    assert len(rows) == 10
    return {
        (row.join_type, row.form): (row.n_rows, row.n_diff)
        for row in rows
        if row.n_diff
    }


@pytest.mark.parametrize("trust_hashes", [True, False])
def test_standard_sql_cross_join_differs_when_one_side_is_empty(spark, trust_hashes):
    report_df = make_catalog(spark, [(1, "a"), (1, "a")], []).equivalence(
        trust_hashes=trust_hashes
    )
    assert get_mismatched_forms(report_df) == {("cross", "standard_sql"): (2, 2)}


def test_equivalence_detects_incorrect_rewrite_with_matching_row_count(
    spark, monkeypatch
):
    incorrect_sql = sql_joins._SEMI_VIA_EXISTS.replace("EXISTS", "NOT EXISTS")
    monkeypatch.setattr(sql_joins, "_SEMI_VIA_EXISTS", incorrect_sql)
    report_df = make_catalog(spark, [(1, "a"), (2, "b")], [(1, "x")]).equivalence()
    assert get_mismatched_forms(report_df) == {("semi", "standard_sql"): (1, 2)}


def test_equivalence_detects_modified_value(spark, monkeypatch):
    incorrect_sql = sql_joins._SEMI_VIA_EXISTS.replace("l.*", "l.k, upper(l.x)")
    monkeypatch.setattr(sql_joins, "_SEMI_VIA_EXISTS", incorrect_sql)
    report_df = make_catalog(spark, [(1, "a"), (1, "B")], [(1, "x")]).equivalence()
    assert get_mismatched_forms(report_df) == {("semi", "standard_sql"): (2, 2)}


def test_salted_forms_match_forecast_row_counts(spark, tmp_path, as_if_large):
    data_dir = write_edge_case_tables(tmp_path)
    forecast = dict(audits.join_size_forecast(spark, data_dir).collect())
    for row in (
        catalog.join_equivalence(spark, data_dir)
        .filter("join_type <> 'cross'")
        .collect()
    ):
        assert row.n_rows == forecast[row.join_type] > 0


def test_sql_previews_reference_published_tables(spark, monkeypatch):
    join_catalog = make_catalog(spark, [(1, "a")], [(1, "x")])
    original_sql = spark.sql
    statements = []
    monkeypatch.setattr(
        spark, "sql", lambda query: statements.append(query) or original_sql(query)
    )
    join_catalog.previews()
    assert len(statements) == 10 and all("FROM a AS l" in query for query in statements)


def test_previews_execute_identical_plans_once(spark, folder, as_if_large):
    publish_parquet_table(spark, folder, "a", 20_000, "id % 200")
    publish_parquet_table(spark, folder, "b", 100, "id + 150")
    with work_of(spark) as stages:
        JoinCatalog(spark, "a", "b", "k", skew=NO_SKEW).previews().collect()
    # Expect inner, right, full, and two plans each for semi and anti. The left join is not
    # counted because its limit is pushed down to the scan.
    assert sum(stage.shuffleReadRecords() > 2_000 for stage in stages) <= 7


@pytest.mark.parametrize(
    ("key", "key_type", "shuffles"),
    [
        ("if(id % 3 = 0, 160, id % 200)", "BIGINT NOT NULL", 1),
        # Joins that drop null keys share one shuffle; joins that keep them share another.
        ("CASE id % 3 WHEN 0 THEN 160 WHEN 1 THEN id % 200 END", "BIGINT", 2),
    ],
    ids=["required key", "null keys"],
)
def test_forms_reuse_shuffle_of_skewed_table(
    spark, folder, as_if_large, key, key_type, shuffles
):
    publish_parquet_table(spark, folder, "a", 6_000, key, key_type)
    publish_parquet_table(spark, folder, "b", 200, "id % 100 + 150")
    left_df = spark.table("a")
    right_df = spark.table("b")
    skew = SkewProfile.measure(left_df, right_df, JoinKeys.of("k"))
    assert skew.left is not None
    with work_of(spark) as stages:
        report_df = JoinCatalog(spark, "a", "b", "k", skew=skew).equivalence()
    assert sum(stage.shuffleWriteRecords() > 3_000 for stage in stages) == shuffles
    assert get_mismatched_forms(report_df) == {}
    for row in report_df.filter("join_type <> 'cross'").collect():
        assert row.n_rows == left_df.join(right_df, "k", row.join_type).count()


def test_cross_join_previews_stop_scanning_at_row_limit(spark, folder, as_if_large):
    publish_parquet_table(spark, folder, "a", 20_000, "id")
    publish_parquet_table(spark, folder, "b", 20_000, "id")
    small_batch_conf = {"spark.sql.parquet.columnarReaderBatchSize": 100}
    with scoped_settings(spark, small_batch_conf), work_of(spark) as stages:
        JoinCatalog(spark, "a", "b", "k", skew=NO_SKEW).previews()
    assert sum(stage.inputRecords() for stage in stages) < 2_000

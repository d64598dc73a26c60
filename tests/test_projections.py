"""Tests for an IS NULL filter on an outer join column. All test data is synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from mortise.jobs import projections
from mortise.jobs.tables import SCHEMAS, table_path
from tests.support import arrow_table, to_multiset, nested_loop_join

PARCELS = [
    (depot, item, None)
    for depot in (1, 2, 3, 4, None)
    for item in ("lamp", "lamp", None)
]
VANS = [
    *[(1, van, "dawn") for van in ("V-1", "V-1", "", "null", "any")],
    *[(2, "V-2", None), (2, None, "night"), (2, None, "night"), (2, None, None)],
    *[(3, None, ""), (5, None, "dawn"), (None, None, "dawn"), (None, "V-3", "dawn")],
]


def write_tables(data_dir, **tables) -> str:
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(rows, SCHEMAS[name]), table_path(str(data_dir), name)
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("parcels", "vans"),
    [(PARCELS, VANS), (PARCELS, []), ([], VANS)],
    ids=["nulls and repeats", "no vans", "no parcels"],
)
def test_null_filter_keeps_unmatched_rows_and_source_nulls(
    spark, tmp_path, either_size, parcels, vans
):
    result = projections.filter_is_null(
        spark, write_tables(tmp_path, parcels=parcels, vans=vans)
    )
    unfiltered = nested_loop_join(parcels, vans, "left", widths=(3, 3))
    assert to_multiset(result) == Counter(
        {row: n for row, n in unfiltered.items() if row[4] is None}
    )


def test_null_filter_avoids_join_fanout_on_non_null_vans(spark, tmp_path, monkeypatch):
    original_join, join_results = projections.join, []
    monkeypatch.setattr(
        projections,
        "join",
        lambda *args: join_results.append(original_join(*args)) or join_results[0],
    )
    parcels = [(1, "lamp", "small")] * 100
    vans = [(1, None, "night"), *[(1, f"V-{number}", "dawn") for number in range(100)]]
    result = projections.filter_is_null(
        spark, write_tables(tmp_path, parcels=parcels, vans=vans)
    )
    assert result.count() == 100
    assert join_results[0].count() <= result.count() + len(parcels)

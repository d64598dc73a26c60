"""Test reports and lookups on a small synthetic dataset against hand-computed results."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from mortise.jobs import audits, conditions, maintenance
from mortise.jobs.tables import SCHEMAS, table_path
from tests.support import arrow_table, at, to_multiset

ROWS = {
    "parcels": [
        *[(1, "lamp", "tiny")] * 2,
        (1, "desk", "bulky"),
        (2, "vase", "tiny"),
        *[(3, None, None)] * 2,
        (9, "rug", "bulky"),
    ],
    "vans": [
        (1, "V-1", "dawn"),
        (1, "V-2", "dawn"),
        (2, "V-3", "night"),
        (4, "V-4", None),
    ],
    "depots": [(1, "Hub", "N", None), (2, "Pier", "S", 1), (3, "Mill", "N", 8)],
    "depot_changes": [
        (10, 1, "upsert", "New Hub", "E", None, at(5)),
        (11, 2, "upsert", "Never", "W", None, at(5)),
        *[(12, 2, "delete", None, None, None, at(5))] * 2,
        (13, 2, "upsert", "Pier Again", "S", 1, at(8)),
        (14, 3, "DELETE", None, None, None, at(1)),
    ],
    "scans": [
        (1, 1, "V-1", "loaded", at(4), at(9)),
        (2, 1, " v-1", "loaded", at(5), at(9)),
        (3, 2, "V-1", "loaded", at(6), at(9)),
        (4, 2, "V-1", "loaded", at(8), at(9)),
        (5, 3, "V-9", "loaded", None, at(9)),
        (6, None, "V-1", "loaded", at(1), at(9)),
        (7, 9, None, "loaded", at(1), at(9)),
    ],
    "van_stops": [(1, 7, "V-1", at(0), None, at(1)), (2, 7, "V-1", at(2), None, at(3))],
}

EXPECTED = {
    conditions.join_point_in_time: [
        (1, 1, "Hub", "N", True),
        (2, 1, "New Hub", "E", True),
        (3, 2, None, None, False),
        (4, 2, "Pier Again", "S", True),
        (5, 3, None, None, None),
        (6, None, None, None, False),
        (7, 9, None, None, False),
    ],
    maintenance.depot_history_to_table: [
        (1, None, at(5), None, "Hub", "N", None),
        (1, at(5), None, 10, "New Hub", "E", None),
        (2, None, at(5), None, "Pier", "S", 1),
        (2, at(8), None, 13, "Pier Again", "S", 1),
        (3, None, None, None, "Mill", "N", 8),
    ],
    audits.join_miss_reasons: [
        ("spelling", 1, 1),
        ("other_depot", 1, 2),
        ("unknown_van", 1, 1),
        ("null_key", 2, 2),
    ],
    audits.key_match_profile: [
        ("left_only", 2, 3, 0, 0),
        ("right_only", 1, 0, 1, 0),
        ("one_to_one", 1, 1, 1, 1),
        ("one_to_many", 0, 0, 0, 0),
        ("many_to_one", 0, 0, 0, 0),
        ("many_to_many", 1, 3, 2, 6),
    ],
    audits.duplicate_audit: [
        ("parcels", 1, 3, 2, "mixed"),
        ("parcels", 3, 2, 1, "full"),
        ("vans", 1, 2, 2, "partial"),
    ],
    audits.orphan_report: [
        ("parcels.depot", 7, 0, 1, 1),
        ("vans.depot", 4, 0, 1, 1),
        ("scans.depot", 7, 1, 1, 1),
        ("van_stops.depot", 2, 0, 2, 1),
        ("depots.parent_depot", 3, 1, 1, 1),
    ],
    audits.match_rate_by_area: [("N", 5, 3, 0.6), ("S", 1, 1, 1.0), (None, 1, 0, 0.0)],
    audits.join_pair_counts: [
        ("tiny", "dawn", 4, 2, 2),
        ("bulky", "dawn", 2, 1, 2),
        ("tiny", "night", 1, 1, 1),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, tmp_path, job):
    for table_name, rows in ROWS.items():
        pq.write_table(
            arrow_table(rows, SCHEMAS[table_name]),
            table_path(str(tmp_path), table_name),
        )
    assert to_multiset(job(spark, str(tmp_path))) == Counter(EXPECTED[job])

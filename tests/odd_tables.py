"""Small synthetic versions of the carrier's tables that cover edge cases.

One hot depot key accounts for about a third of every table, rows are duplicated, and every
nullable column contains nulls.
"""

from __future__ import annotations

import random
from collections.abc import Collection
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from mortise.jobs.tables import SCHEMAS, table_path
from tests.support import arrow_table, at

HOT_KEY = 2**40
ITEMS = [
    None,
    "",
    "null",
    "007",
    " lamp ",
    "Lamp",
    "café",
    "café",
    "a\n'b'",
    "\U0001f4e6",
]
SIZES = [None, "", "bulky", "bulky", "Bulky", "tiny"]
VANS = [None, "", "V-1", "V-1", "v-1", " V-2", "V-2", "V-3", "￮", "\U0001f69a"]
SHIFTS = [None, "", "dawn", "dawn", "night", "night", "Night"]
NAMES = [None, " ", "North Yard", " north  YARD ", "Ås Dock", "ås dock", "East\tDock"]
AREAS = [None, "N", "n", "S"]
FEED_KEYS = [
    "1",
    "007",
    "-0",
    "2147483647",
    "-2147483648",
    "2147483648",
    "",
    " 3",
    "+4",
    "5\n",
]


def write_edge_case_tables(data_dir: Path, empty: Collection[str] = ()) -> str:
    """Write the tables to ``data_dir`` as Parquet. Tables listed in ``empty`` have no rows."""
    for name, rows in _rows(random.Random(7)).items():
        pa_table = arrow_table([] if name in empty else rows, SCHEMAS[name])
        pq.write_table(pa_table, table_path(str(data_dir), name))
    return str(data_dir)


def _rows(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def random_depot(low: int = -2, high: int = 24) -> int:
        return HOT_KEY if rng.random() < 1 / 3 else rng.randint(low, high)

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 5)

    def make_event(event_id: int, is_stop: bool) -> tuple:
        event_time = at(rng.randrange(60) / 2, choice([0, 0, 0, 1, -1]))
        received_at = event_time + timedelta(hours=choice([0, 1, 3, 6, 6, 7, -1]))
        common_fields = (event_id, maybe_null(random_depot(1, 5)), choice(VANS))
        if is_stop:
            left_at = event_time + timedelta(hours=choice([-1, 0, 1, 2, 40]))
            return (
                *common_fields,
                maybe_null(event_time),
                maybe_null(left_at),
                received_at,
            )
        return (
            *common_fields,
            maybe_null("loaded"),
            maybe_null(event_time),
            received_at,
        )

    def make_feed_line() -> str | None:
        return maybe_null(
            "\t".join(
                [choice(FEED_KEYS), *rng.sample(ITEMS[1:], choice([2, 2, 2, 1, 3]))]
            )
        )

    def make_change(change_id: int) -> tuple:
        operation = choice(["upsert", "upsert", "upsert", "delete", "DELETE", None])
        attributes = (choice(NAMES), choice(AREAS), maybe_null(random_depot()))
        return (
            change_id,
            rng.randint(10, 30),
            operation,
            *attributes,
            at(8 * rng.randrange(4)),
        )

    def make_order(order_id: int) -> tuple:
        order_date = maybe_null(datetime(choice([1995, 1996]), 12, 31, 23))
        return (
            order_id,
            maybe_null(rng.randrange(8)),
            "F",
            order_date,
            choice(["1-URGENT", "1-urgent", None]),
        )

    vans = add_duplicates(
        [(random_depot(5), choice(VANS), choice(SHIFTS)) for _ in range(45)]
    )
    return {
        "parcels": add_duplicates(
            [(random_depot(-2, 18), choice(ITEMS), choice(SIZES)) for _ in range(90)]
        ),
        "vans": vans,
        "vans_next": vans[8:]
        + [(random_depot(), choice(VANS), choice(SHIFTS)) for _ in range(8)],
        "shifts": [
            (1, "dawn", "01"),
            (1, "night", None),
            (1, "night", None),
            (2, None, "02"),
        ],
        "parcel_feed": [(i, make_feed_line()) for i in range(80)],
        "depots": [
            (key, choice(NAMES), choice(AREAS), maybe_null(random_depot()))
            for key in [HOT_KEY, *range(21)]
        ],
        "depot_changes": add_duplicates([make_change(i) for i in range(40)]),
        "scans": add_duplicates([make_event(i, is_stop=False) for i in range(200)]),
        "van_stops": add_duplicates([make_event(i, is_stop=True) for i in range(150)]),
        "site_listings": [(i, choice(NAMES), choice(AREAS)) for i in range(30)],
        "site_labels": [
            (i, maybe_null(random_depot()), choice(["train", "test"]))
            for i in range(20)
        ],
        "customer": [(i, maybe_null(f"Customer {i}")) for i in range(2, 12)],
        "orders": [make_order(i) for i in range(40)],
    }

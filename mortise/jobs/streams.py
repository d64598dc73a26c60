"""Structured Streaming jobs for scans, van stops and depot changes.

Each job processes all available input and returns its output. In the stream-stream joins, a scan
matches an arrival of the same van at the same depot up to ``LOADING_TIME`` earlier. Rows not
received within ``MAX_DELAY`` are quarantined in ``scans_set_aside`` and ``stops_set_aside``.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortise.jobs.maintenance import DEPOT_CHANGES
from mortise.jobs.tables import SCHEMAS, load_table, load_tables, table_path
from mortise.operators.lookups import flag_matches, lookup
from mortise.plans.kinds import JoinKind
from mortise.sinks.folders import Folder
from mortise.sinks.scratch import get_output_folder
from mortise.sinks.updates import MergedTable
from mortise.streaming.backfill import backfill
from mortise.streaming.feeds import EventFeed, read_stream
from mortise.streaming.joins import TimeBounds, load_or_measure_skew, stream_join
from mortise.streaming.runner import StreamJob, await_all, merge_stream

# Allowed lateness: the maximum delay between a scan's or stop's event time and its receipt.
MAX_DELAY = timedelta(hours=6)
# Join window: a scan matches a van's arrival if it occurs within this interval after it.
LOADING_TIME = timedelta(hours=2)

_DEPOT_VAN_KEYS = ["depot", "van"]


def stream_lookup_left(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each scan with its depot's name and area, using a stream-static left join.

    Late scans are never dropped. ``is_listed`` is false if the depot is missing from ``depots``.
    """
    historical_scans, depots = load_tables(spark, data_dir, "scans", "depots")
    scans = _read_table_stream(spark, data_dir, "scans").select(
        "scan_id", "depot", "van", "outcome"
    )
    depot_lookup = depots.select(
        "depot", "depot_name", "area", F.lit(True).alias("is_listed")
    )
    enriched = lookup(
        scans, depot_lookup, "depot", skewed_like=historical_scans
    ).fillna(False, "is_listed")
    job = StreamJob(
        get_output_folder(spark, output_dir, "stream_lookup_left"), {"scans": enriched}
    )
    job.catch_up()
    return job.read("scans")


DESCRIBED_SCANS_SQL = """
SELECT scan_id, s.depot, van, outcome, depot_name, area, d.depot IS NOT NULL AS is_listed
FROM scans s LEFT JOIN depots d ON s.depot = d.depot
"""


def stream_split_by_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each scan to one of two partitions, by whether its van is on its depot's roster."""
    folder = get_output_folder(spark, output_dir, "stream_split_by_match")
    historical_scans, vans = load_tables(spark, data_dir, "scans", "vans")
    scans = _read_table_stream(spark, data_dir, "scans").select(
        "scan_id", "depot", "van"
    )
    routed = flag_matches(
        scans, vans, _DEPOT_VAN_KEYS, "on_roster", skewed_like=historical_scans
    ).select(
        *scans.columns,
        F.when(F.col("on_roster"), "matched").otherwise("unmatched").alias("routed_to"),
    )
    job = StreamJob(folder, {"scans": routed}, partition_by=["routed_to"])
    job.catch_up()
    return job.read("scans")


ROUTED_SCANS_SQL = """
SELECT scan_id, s.depot, s.van, if(v.depot IS NULL, 'unmatched', 'matched') AS routed_to
FROM scans s
LEFT JOIN (SELECT DISTINCT depot, van FROM vans) v ON s.depot = v.depot AND s.van = v.van
"""


def stream_merge_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a CDC stream into the depots table, handling late, duplicate and out-of-order changes.

    The final table matches the output of ``merge_depot_changes``, regardless of batching.
    """
    folder = get_output_folder(spark, output_dir, "stream_merge_changes")
    changes = _read_table_stream(spark, data_dir, "depot_changes")
    target_table = MergedTable(
        folder, load_table(spark, data_dir, "depots"), changes, DEPOT_CHANGES
    )
    await_all([merge_stream(changes, target_table, folder / "checkpoints")])
    return target_table.read()


def stream_join_inner(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inner join scans with van arrivals up to ``LOADING_TIME`` earlier."""
    folder = get_output_folder(spark, output_dir, "stream_join_inner")
    return _run_backfill(folder, data_dir, "inner")


def stream_join_left(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Left join scans with van arrivals, keeping unmatched scans."""
    folder = get_output_folder(spark, output_dir, "stream_join_left")
    return _run_backfill(folder, data_dir, "left")


def stream_join_right(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Right join scans with van arrivals, keeping unmatched arrivals."""
    folder = get_output_folder(spark, output_dir, "stream_join_right")
    return _run_backfill(folder, data_dir, "right")


def stream_join_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Full outer join scans with van arrivals, keeping unmatched rows from both streams."""
    folder = get_output_folder(spark, output_dir, "stream_join_full")
    return _run_backfill(folder, data_dir, "full")


def stream_join_semi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return van arrivals followed by a matching scan within ``LOADING_TIME``."""
    folder = get_output_folder(spark, output_dir, "stream_join_semi")
    return _run_backfill(folder, data_dir, "semi")


def stream_join_anti(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return van arrivals not followed by a matching scan within ``LOADING_TIME``."""
    folder = get_output_folder(spark, output_dir, "stream_join_anti")
    return _run_backfill(folder, data_dir, "anti")


def open_feeds(
    folder: Folder, delivery_span: timedelta | None = None
) -> tuple[EventFeed, ...]:
    """Return the scan and stop feeds, which read from two subfolders of ``folder``.

    Set ``delivery_span`` for live feeds so that a backlog is processed in bounded micro-batches.
    """
    timing_args = ("received_at", MAX_DELAY, delivery_span)
    return (
        EventFeed(folder / "scans", SCHEMAS["scans"], "scanned_at", *timing_args),
        EventFeed(folder / "stops", SCHEMAS["van_stops"], "arrived_at", *timing_args),
    )


def build_arrival_join_job(
    folder: Folder, history: Mapping[EventFeed, DataFrame], how: str
) -> StreamJob:
    """Build the job that joins scans with van arrivals, for live feeds or a backfill.

    ``history`` maps the scan and stop feeds, in that order, to historical rows used to detect hot
    keys. Semi and anti joins return stops; all other join types have scans on the left side.
    """
    scans, stops = history

    def join_feeds(
        left: EventFeed, right: EventFeed, time_bounds: TimeBounds
    ) -> DataFrame:
        skew = load_or_measure_skew(
            folder / "hot_keys", history[left], history[right], _DEPOT_VAN_KEYS
        )
        return stream_join(
            left, right, _DEPOT_VAN_KEYS, how, within=time_bounds, skew=skew
        )

    if JoinKind.from_api(how).filters_left:
        joined = join_feeds(stops, scans, (timedelta(0), LOADING_TIME)).select(
            "stop_id", "depot", "van"
        )
    else:
        key_cols = [
            F.coalesce(f"left_{key}", f"right_{key}").alias(key)
            for key in _DEPOT_VAN_KEYS
        ]
        joined = join_feeds(scans, stops, (-LOADING_TIME, timedelta(0)))
        joined = joined.select("scan_id", *key_cols, "stop_id")
    quarantine_outputs = {
        "scans_set_aside": scans.set_aside(),
        "stops_set_aside": stops.set_aside(),
    }
    return StreamJob(folder, {"joined": joined, **quarantine_outputs})


def _run_backfill(folder: Folder, data_dir: str, how: str) -> DataFrame:
    """Replay all stored scans and stops via :func:`build_arrival_join_job`; return its output."""
    tables = load_tables(folder.spark, data_dir, "scans", "van_stops")
    history = dict(zip(open_feeds(folder / "feeds"), tables))
    job = build_arrival_join_job(folder, history, how)
    backfill(job, history)
    return job.read("joined")


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(Folder(spark, table_path(data_dir, name)), SCHEMAS[name])


COUNTED_EVENTS_SQL = """
WITH s AS (
  SELECT * FROM scans WHERE received_at BETWEEN scanned_at AND scanned_at + INTERVAL 6 HOURS
), t AS (
  SELECT * FROM van_stops WHERE received_at BETWEEN arrived_at AND arrived_at + INTERVAL 6 HOURS
)
"""

SCAN_FOLLOWS_ARRIVAL_SQL = """
s.depot = t.depot AND s.van = t.van
AND scanned_at BETWEEN arrived_at AND arrived_at + INTERVAL 2 HOURS
"""

SCANS_AND_ARRIVALS_SQL = f"""
{COUNTED_EVENTS_SQL}
SELECT scan_id, coalesce(s.depot, t.depot) AS depot, coalesce(s.van, t.van) AS van, stop_id
FROM s FULL JOIN t ON {SCAN_FOLLOWS_ARRIVAL_SQL}
"""

ALL_SCANS_WITH_ARRIVALS_SQL = f"{SCANS_AND_ARRIVALS_SQL} WHERE scan_id IS NOT NULL"

ALL_ARRIVALS_WITH_SCANS_SQL = f"{SCANS_AND_ARRIVALS_SQL} WHERE stop_id IS NOT NULL"

MATCHED_SCANS_SQL = f"{ALL_SCANS_WITH_ARRIVALS_SQL} AND stop_id IS NOT NULL"

CONFIRMED_ARRIVALS_SQL = f"""
{COUNTED_EVENTS_SQL}
SELECT stop_id, depot, van FROM t WHERE EXISTS (SELECT 1 FROM s WHERE {SCAN_FOLLOWS_ARRIVAL_SQL})
"""

UNCONFIRMED_ARRIVALS_SQL = f"""
{COUNTED_EVENTS_SQL}
SELECT stop_id, depot, van FROM t
WHERE NOT EXISTS (SELECT 1 FROM s WHERE {SCAN_FOLLOWS_ARRIVAL_SQL})
"""

"""Tests for stored tables and for job idempotency across crashes and reruns."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import permutations
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mortise.jobs import loading, maintenance
from mortise.jobs.tables import load_table
from mortise.sinks import stored
from mortise.sinks.scratch import (
    materialize,
    materialize_all,
    materialize_result,
    release,
    scratch_scope,
    get_shared_folder,
)
from mortise.sinks.stored import StoredTable, overwrite_table
from mortise.sinks.updates import ChangeLayout, MergedTable
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_equals_sql, to_multiset, table

SCHEMA = "k INT, v STRING"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


def test_failed_write_leaves_table_unchanged(spark, folder):
    stored_table = overwrite_table(spark.range(3), folder)
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('made-up failure')) AS id"
    )
    with pytest.raises(Exception, match="made-up failure"):
        stored_table.overwrite(failing_df)
    assert stored_table.read().count() == 3
    stored_table.overwrite(stored_table.read().filter("id > 0"))
    assert to_multiset(stored_table.read()) == Counter([(1,), (2,)])
    obsolete = [Path(path).name for path in stored_table.obsolete_paths()]
    assert obsolete == ["000001-whole", "000002-whole"]


def test_reading_missing_table_raises(folder):
    with pytest.raises(FileNotFoundError):
        StoredTable(folder).read()


@pytest.mark.parametrize(
    "max_live_writes", [2, 10], ids=["rewritten often", "never rewritten"]
)
def test_appends_and_patches_apply_in_order(
    spark, folder, monkeypatch, max_live_writes
):
    monkeypatch.setattr(stored, "_MAX_LIVE_WRITES", max_live_writes)
    target = overwrite_table(
        table(spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], SCHEMA), folder
    )
    target.replace_keys(table(spark, [(1, "d"), (2, "d")], SCHEMA), "k")
    snapshot_df = target.read()
    target.append(table(spark, [(1, "e"), (2, "f")], SCHEMA))
    target.append(table(spark, [(3, "g")], SCHEMA))
    target.replace_keys(table(spark, [(1, "h")] * 2, SCHEMA), "k")
    expected = [(1, "h"), (1, "h"), (2, "d"), (2, "f"), (3, "g"), (None, "c")]
    assert to_multiset(target.read()) == Counter(expected)
    assert to_multiset(snapshot_df) == Counter([(1, "d"), (2, "d"), (None, "c")])


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2], ids=str)
def test_merge_is_independent_of_batch_order(spark, folder, order):
    schema = f"{SCHEMA}, op STRING, version INT"
    batches = [
        [(1, "old", "upsert", 1), (2, None, "delete", 2), (3, "lost", "UPSERT", 9)],
        [(1, None, "delete", 3), (4, "new", "upsert", 4), (4, "new", "upsert", 4)],
        [
            (2, None, "upsert", 5),
            (5, None, "delete", 6),
            (None, "keyless", "upsert", 7),
        ],
    ]
    initial_df = table(spark, [(1, "a"), (2, "b"), (3, "c")], SCHEMA)
    layout = ChangeLayout("k", "op", ("version",))
    merged = MergedTable(folder, initial_df, table(spark, [], schema), layout)
    for batch_index in order:
        merged.merge(table(spark, batches[batch_index], schema))
    assert to_multiset(merged.read()) == Counter([(2, None), (3, "c"), (4, "new")])
    assert to_multiset(merged.set_aside.read().select("v")) == Counter(
        [("lost",), ("keyless",)]
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (loading.feed_join_to_table, loading.FEED_WITH_VANS_SQL),
        (loading.sql_script_to_table, loading.STRANDED_PARCELS_SQL),
        (maintenance.depot_history_to_table, maintenance.DEPOT_VERSIONS_SQL),
        (maintenance.split_by_match, maintenance.PARCELS_WITH_FLAG_SQL),
        (maintenance.full_join_to_folders, maintenance.PRESENCE_SQL),
        (maintenance.append_new_rows, maintenance.EXTENDED_ROSTER_SQL),
        (maintenance.merge_depot_changes, maintenance.MERGED_DEPOTS_SQL),
        (maintenance.purge_deleted_depots, maintenance.REMAINING_PARCELS_SQL),
        (maintenance.join_refresh_changed_keys, maintenance.REFRESHED_JOIN_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_is_idempotent_across_crashes(
    spark, data_dir, folder, monkeypatch, job, sql
):
    """Each attempt allows one more write. The crashed write leaves files but no _SUCCESS marker."""
    original_write = stored.write_parquet
    remaining_writes = []

    def write_or_crash(df, target, partition_by=()):
        original_write(df, target, partition_by)
        if not remaining_writes:
            Path(target.path, "_SUCCESS").unlink()
            raise SimulatedCrash
        remaining_writes.pop()

    with monkeypatch.context() as patch:
        patch.setattr(stored, "write_parquet", write_or_crash)
        for attempt in range(3):
            remaining_writes[:] = range(attempt)
            with suppress(SimulatedCrash):
                job(spark, data_dir, folder.path)
                break
    assert_equals_sql(job(spark, data_dir, folder.path), sql, data_dir)


def test_each_feed_line_is_loaded_or_quarantined(spark, data_dir, folder):
    loading.feed_join_to_table(spark, data_dir, folder.path)
    quarantined_df = StoredTable(folder / "quarantine").read()
    assert_equals_sql(quarantined_df, loading.REJECTED_FEED_SQL, data_dir)


def test_each_parcel_is_returned_or_quarantined(spark, data_dir, folder):
    result_df = maintenance.join_checked_many_to_one(spark, data_dir, folder.path)
    quarantined_df = spark.read.parquet(
        f"{folder.path}/parcels/000001-whole/quarantined=true"
    )
    combined_df = result_df.union(quarantined_df).select(
        "left_depot", "item", "size_class"
    )
    assert to_multiset(combined_df) == to_multiset(
        load_table(spark, data_dir, "parcels")
    )
    ambiguous_df = StoredTable(folder / "ambiguous_depots").read()
    assert quarantined_df.join(
        ambiguous_df, F.col("left_depot") == F.col("depot"), "anti"
    ).isEmpty()


def test_full_join_output_is_partitioned_by_presence(spark, data_dir, folder):
    files = maintenance.full_join_to_folders(spark, data_dir, folder.path).inputFiles()
    partition_dirs = {Path(file).parent.name for file in files}
    assert partition_dirs == {
        "presence=both",
        "presence=left_only",
        "presence=right_only",
    }


def test_purge_removes_rows_from_disk_and_rerun_writes_nothing(spark, data_dir, folder):
    maintenance.purge_deleted_depots(spark, data_dir, folder.path)
    files = sorted(Path(folder.path).rglob("*.parquet"))
    on_disk_df = spark.read.parquet(*map(str, files))
    assert_equals_sql(on_disk_df, maintenance.REMAINING_PARCELS_SQL, data_dir)
    maintenance.purge_deleted_depots(spark, data_dir, folder.path)
    assert sorted(Path(folder.path).rglob("*.parquet")) == files


def make_four_file_df(spark):
    """Return keys 0 to 39 in four partitions, which are written as ten keys per file."""
    return spark.range(40, numPartitions=4).selectExpr(
        "id AS k", "concat('a %', id % 2) AS v"
    )


def read_keys_on_disk(folder) -> list:
    files = [
        file
        for file in Path(folder.path).rglob("*.parquet")
        if "-files" not in str(file)
    ]
    key_tables = [
        pq.ParquetFile(file).read(["k"]) for file in files if "-keys" not in str(file)
    ]
    return sorted(key for key_table in key_tables for key in key_table["k"].to_pylist())


@pytest.mark.parametrize("partition_by", [(), ("v",)], ids=["flat", "in subfolders"])
def test_delete_rewrites_only_affected_files(spark, either_size, folder, partition_by):
    target = overwrite_table(make_four_file_df(spark), folder / "a table", partition_by)
    files_before = set(target.read().inputFiles())
    target.delete(table(spark, [(3,), (3,), (None,), (99,)], "id BIGINT"), {"k": "id"})
    remaining_keys = [key for key in range(40) if key != 3]
    assert to_multiset(target.read()) == Counter(
        (key, f"a %{key % 2}") for key in remaining_keys
    )
    assert target.vacuum() == [] and read_keys_on_disk(folder) == remaining_keys
    assert (
        len(files_before & set(target.read().inputFiles())) == len(files_before) * 3 / 4
    )


def test_deletes_patches_and_appends_apply_in_order(spark, folder):
    target = overwrite_table(make_four_file_df(spark), folder)
    target.replace_keys(table(spark, [(1, "patched"), (2, "patched")], SCHEMA), "k")
    target.delete(spark.range(1, 2), {"k": "id"})
    target.vacuum()
    assert read_keys_on_disk(folder) == [0, *range(2, 40)]
    target.append(table(spark, [(1, "back"), (None, "keyless")], SCHEMA))
    target.replace_keys(table(spark, [(3, "later")], SCHEMA), "k")
    target.delete(spark.range(4, 39), {"k": "id"})
    expected = {
        0: "a %0",
        1: "back",
        2: "patched",
        3: "later",
        39: "a %1",
        None: "keyless",
    }
    assert to_multiset(StoredTable(folder).read()) == Counter(expected.items())


def test_uncommitted_delete_is_ignored_and_its_files_are_reported(spark, folder):
    overwrite_table(make_four_file_df(spark), folder).delete(
        spark.range(1), {"k": "id"}
    )
    Path(folder.path, "000002-files", "_SUCCESS").unlink()
    target = StoredTable(folder)
    assert target.read().count() == 40
    target.delete(spark.range(2), {"k": "id"})
    assert target.read().count() == 38
    *uncommitted_paths, replaced_file = map(Path, target.vacuum())
    assert [path.name for path in uncommitted_paths] == ["000002-files", "000002-rest"]
    assert replaced_file.parent.name == "000001-whole" and 0 in read_keys_on_disk(
        folder
    )


def test_vacuum_keeps_files_written_by_another_run(spark, folder):
    overwrite_table(spark.range(1), folder)
    stored_table = overwrite_table(spark.range(2), folder)
    stored_table.overwrite(spark.range(3))
    assert [Path(path).name for path in stored_table.vacuum()] == ["000001-whole"]
    assert folder.names() == ["000001-whole", "000003-whole"]


def test_only_scratch_tables_are_released(spark, folder):
    scratch_df = materialize(spark.range(3))
    stored_df = overwrite_table(spark.range(3), folder).read()
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (scratch_df, stored_df)
    ]
    release(scratch_df, stored_df)
    assert [file.exists() for file in files] == [False, True]


def test_scratch_scope_removes_only_its_own_tables_on_failure(spark):
    outer_df = materialize(spark.range(3))
    shared_folder = get_shared_folder(spark)
    initial_count = len(shared_folder.names())
    with suppress(SimulatedCrash), scratch_scope(), ThreadPoolExecutor() as executor:
        other_thread_df = executor.submit(materialize, outer_df).result()
        result_df = materialize_result(lambda: materialize_all(outer_df, outer_df)[0])
        assert (
            result_df.count() == 3 and len(shared_folder.names()) == initial_count + 2
        )
        raise SimulatedCrash
    assert len(shared_folder.names()) == initial_count + 1
    assert outer_df.count() == other_thread_df.count() == 3


def test_incremental_merge_does_not_leak_scratch_tables(
    spark, as_if_large, folder, monkeypatch
):
    monkeypatch.setattr(stored, "_MAX_LIVE_WRITES", 1)
    changes_df = table(
        spark, [(1, "new", "upsert", 1)], f"{SCHEMA}, op STRING, version INT"
    )
    layout = ChangeLayout("k", "op", ("version",))
    names_before = get_shared_folder(spark).names()
    merged = MergedTable(
        folder, table(spark, [(1, "a"), (2, "b")], SCHEMA), changes_df, layout
    )
    merged.merge(changes_df)
    assert get_shared_folder(spark).names() == names_before
    assert to_multiset(merged.read()) == Counter([(1, "new"), (2, "b")])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

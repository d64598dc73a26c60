"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from mortise.plans.sizing import is_large
from mortise.session import run_concurrently
from mortise.sinks.folders import Folder

_log = logging.getLogger(__name__)
_scratch_folders_by_df: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_scoped_scratch_tables: ContextVar[list[DataFrame]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the shared folder that all executors can access.

    The checkpoint directory may be unset only in local mode, which falls back to a temporary
    directory that lasts for the lifetime of the process.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = f"file://{_get_process_temp_dir().name}"
    return Folder(spark, path) / "mortise"


def get_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Folder:
    """Return a job's output folder: ``output_dir`` if set, else a new one in the shared folder."""
    folder = (
        Folder(spark, output_dir)
        if output_dir
        else get_shared_folder(spark).new_child(job_name)
    )
    _log.info("%s writes to %s", job_name, folder.path)
    return folder


def materialize(table: DataFrame) -> DataFrame:
    """Write the table to the shared folder and read it back, truncating its lineage.

    The copy survives executor loss, and its file sizes let Spark decide whether to broadcast it.
    It is deleted when passed to :func:`release`, when the enclosing :func:`scratch_scope` exits,
    or otherwise when the application ends.
    """
    return _register_in_scope(_write_scratch_copy(table))


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    with scratch_scope():
        materialized_df = _write_scratch_copy(compute())
    return _register_in_scope(materialized_df)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in a block or decorated function when it exits.

    Results computed in the scope must be written or collected before it exits. Scratch tables
    belonging to other threads are unaffected.
    """
    scratch_tables: list[DataFrame] = []
    token = _scoped_scratch_tables.set(scratch_tables)
    try:
        yield
    finally:
        _scoped_scratch_tables.reset(token)
        release(*scratch_tables)


def release(*tables: DataFrame) -> None:
    """Delete :func:`materialize` results that are no longer needed. Other tables are ignored."""
    for table in tables:
        if folder := _scratch_folders_by_df.pop(table, None):
            folder.remove()


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize several tables concurrently."""
    return run_concurrently(tables[0].sparkSession, materialize, tables)


def materialize_if_large(table: DataFrame) -> DataFrame:
    """Materialize a reused table if it is large; small tables are cheaper to recompute."""
    return materialize(table) if is_large(table) else table


def materialize_all_if_large(*tables: DataFrame) -> list[DataFrame]:
    """Materialize all tables if any of them is large; otherwise return them unchanged."""
    return materialize_all(*tables) if any(map(is_large, tables)) else list(tables)


def _write_scratch_copy(table: DataFrame) -> DataFrame:
    spark = table.sparkSession
    folder = get_shared_folder(spark).new_child("scratch", temporary=True)
    table.write.parquet((folder / "rows").path)
    materialized_df = spark.read.schema(table.schema).parquet((folder / "rows").path)
    _scratch_folders_by_df[materialized_df] = folder
    return materialized_df


def _register_in_scope(materialized_df: DataFrame) -> DataFrame:
    _scoped_scratch_tables.get([]).append(materialized_df)
    return materialized_df


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="mortise-", ignore_cleanup_errors=True)

"""Parquet tables that can be updated safely without a transactional table format.

Overwriting a directory in place loses the table if the job fails midway, and the job cannot read
the data it replaces. Instead, each write goes to a new versioned directory and is committed once
Spark has finished writing it::

    000001-whole    full snapshot; all earlier versions are obsolete
    000002-added    appended rows
    000003-patch    upserted rows, which replace all earlier rows with the same key
    000003-keys     the upserted keys; writing them commits the patch
    000004-rest     the remaining rows of the files rewritten by a delete
    000004-files    the names of those files; writing them commits the delete

Uncommitted writes are never visible, and writes never delete files. Concurrent writers are not
supported.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mortise.functions.columns import as_column_list, columns, columns_except
from mortise.operators.joins import join
from mortise.operators.lookups import lookup
from mortise.plans.keys import JoinKeys, On
from mortise.sinks.folders import Folder, write_parquet
from mortise.sinks.scratch import materialize_if_large, scratch_scope

_FOLDER_NAME = re.compile(r"(\d+)-(whole|added|patch|keys|rest|files)")
# Maps each kind of data directory to the directory that is written last and commits the write.
_COMMIT_MARKER_BY_KIND = {
    "whole": "whole",
    "added": "added",
    "patch": "keys",
    "rest": "files",
}
# At this many live writes, the next write compacts the table into a snapshot to keep reads simple.
_MAX_LIVE_WRITES = 10


class StoredTable:
    """A versioned Parquet table in ``folder``, partitioned by the ``partition_by`` columns.

    Without a ``schema``, rows are written as is and the schema is inferred from the files on read.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by
        self._own_paths: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._live_writes())

    def read(self) -> DataFrame:
        """Return a snapshot as of the latest commit. Later writes do not affect the result."""
        return self._current(self._stored_rows())

    def overwrite(self, rows: DataFrame) -> None:
        """Replace all rows. ``rows`` may be derived from the table itself."""
        self._write(rows, self._next_number(), "whole")

    def append(self, rows: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        num_live_writes = len(self._live_writes())
        if num_live_writes >= _MAX_LIVE_WRITES:
            self.overwrite(self.read().unionByName(rows))
        else:
            self._write(
                rows, self._next_number(), "added" if num_live_writes else "whole"
            )

    @scratch_scope()
    def replace_keys(self, rows: DataFrame, key: str | Sequence[str]) -> None:
        """Upsert ``rows``, replacing all existing rows that have a matching ``key``.

        Only the new rows and their keys are written. Use the same key columns in every call.
        """
        if not 0 < len(self._live_writes()) < _MAX_LIVE_WRITES:
            rows = materialize_if_large(rows)
            self.overwrite(join(self.read(), rows, key, "anti").unionByName(rows))
            return
        version = self._next_number()
        self._write(rows, version, "patch")
        keys_df = (
            self._read_part(version, "patch")
            .select(*columns(as_column_list(key)))
            .distinct()
        )
        write_parquet(keys_df, self._new_part(version, "keys"))

    @scratch_scope()
    def delete(self, keys_to_delete: DataFrame, on: On) -> None:
        """Delete rows whose key is in ``keys_to_delete``, rewriting only the affected files.

        The scan for affected files reads only the key columns. It includes rows superseded by a
        patch, so afterwards the deleted keys remain only in :meth:`obsolete_paths`.
        """
        stored_df = self._stored_rows()
        keys_df = stored_df.select(*columns(JoinKeys.of(on).left), "__file")
        # Safe to collect: no larger than the file listing Spark already holds to plan any scan.
        affected_files = (
            join(keys_df, keys_to_delete, on, "semi")
            .select("__file")
            .distinct()
            .toArrow()
        )
        file_names = affected_files["__file"].to_pylist()
        if not file_names:
            return
        unaffected_files = (
            set(map(_file_name, stored_df.inputFiles()))
            - self._replaced_files()
            - set(file_names)
        )
        if not unaffected_files or len(self._live_writes()) >= _MAX_LIVE_WRITES:
            self.overwrite(join(self.read(), keys_to_delete, on, "anti"))
            return
        version = self._next_number()
        affected_df = stored_df.filter(F.col("__file").isin(file_names))
        self._write(
            join(self._current(affected_df), keys_to_delete, on, "anti"),
            version,
            "rest",
        )
        write_parquet(
            self.folder.spark.createDataFrame(affected_files),
            self._new_part(version, "files"),
        )

    def obsolete_paths(self) -> list[str]:
        """Return paths a retention job may delete: superseded or aborted writes, replaced files."""
        live_versions = {version for version, _ in self._live_writes()}
        paths = [
            self._part(version, kind).path
            for version, kind in self._started_writes()
            if version not in live_versions and version < max(live_versions, default=0)
        ]
        return paths + [path for _, path in self._replaced_paths()]

    def vacuum(self) -> list[str]:
        """Delete the obsolete paths written by this instance and return those of other writers.

        DataFrames previously returned by :meth:`read` may become invalid. Files from other runs
        are never deleted, because there is no way to tell whether they still have readers.
        """
        for path in self._own_paths.intersection(self.obsolete_paths()):
            Folder(self.folder.spark, path).remove()
        for part, path in self._replaced_paths():
            if part.path in self._own_paths:
                Folder(self.folder.spark, path).remove()
        return self.obsolete_paths()

    def _stored_rows(self) -> DataFrame:
        """Read all live files, tagging each row with its ``__file`` and ``__written`` version."""
        part_dfs = [
            df.withColumns(
                {"__written": F.lit(version), "__file": F.col("_metadata.file_name")}
            )
            for (version, _), df in self._live_parts().items()
        ]
        df = reduce(DataFrame.unionByName, part_dfs)
        # Spark prunes by file name when planning the scan, so replaced files are never opened.
        replaced_files = self._replaced_files()
        return (
            df.filter(~F.col("__file").isin(replaced_files)) if replaced_files else df
        )

    def _current(self, stored_df: DataFrame) -> DataFrame:
        """Filter out rows superseded by a patch and drop the metadata columns."""
        column_names = (
            self.schema.names
            if self.schema
            else columns_except(stored_df, ["__written", "__file"])
        )
        reader = self.folder.spark.read
        patched_keys = [
            reader.parquet(self._part(version, "keys").path).withColumn(
                "__at", F.lit(version)
            )
            for version, kind in self._live_writes()
            if kind == "patch"
        ]
        if patched_keys:
            stored_df = _drop_superseded_rows(
                stored_df, reduce(DataFrame.unionByName, patched_keys)
            )
        return stored_df.select(*columns(column_names))

    def _live_parts(self) -> dict[tuple[int, str], DataFrame]:
        """Read each live write. Only the latest is guaranteed to have a file with the schema."""
        writes = self._live_writes()
        if not writes:
            raise FileNotFoundError(f"no table is stored in {self.folder.path}")
        reader = self.folder.spark.read.schema(
            self.schema or self._read_part(*writes[0]).schema
        )
        return {write: reader.parquet(self._part(*write).path) for write in writes}

    def _replaced_files(self) -> set[str]:
        """Return the names of the files rewritten by deletes since the last full snapshot."""
        manifest_paths = [
            self._part(version, "files").path
            for version, kind in self._live_writes()
            if kind == "rest"
        ]
        if not manifest_paths:
            return set()
        return set(
            self.folder.spark.read.parquet(*manifest_paths)
            .toArrow()["__file"]
            .to_pylist()
        )

    def _replaced_paths(self) -> list[tuple[Folder, str]]:
        """Return the version directory and path of each replaced file that still exists."""
        if not (replaced_files := self._replaced_files()):
            return []
        return [
            (self._part(*write), unquote(uri))
            for write, df in self._live_parts().items()
            for uri in df.inputFiles()
            if _file_name(uri) in replaced_files
        ]

    def _read_part(self, version: int, kind: str) -> DataFrame:
        reader = self.folder.spark.read
        reader = reader.schema(self.schema) if self.schema else reader
        return reader.parquet(self._part(version, kind).path)

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        typed_df = rows.to(self.schema.toNullable()) if self.schema else rows
        write_parquet(typed_df, self._new_part(version, kind), self.partition_by)

    def _new_part(self, version: int, kind: str) -> Folder:
        part = self._part(version, kind)
        if not part.exists():
            self._own_paths.add(part.path)
        return part

    def _part(self, version: int, kind: str) -> Folder:
        return self.folder / f"{version:06d}-{kind}"

    def _started_writes(self) -> list[tuple[int, str]]:
        matches = filter(None, map(_FOLDER_NAME.fullmatch, self.folder.names()))
        return sorted((int(match[1]), match[2]) for match in matches)

    def _next_number(self) -> int:
        return 1 + max((version for version, _ in self._started_writes()), default=0)

    def _live_writes(self) -> list[tuple[int, str]]:
        """Return the committed writes, newest first, back to and including the last snapshot."""
        live_writes = []
        for version, kind in reversed(self._started_writes()):
            if (
                kind in _COMMIT_MARKER_BY_KIND
                and self._part(version, _COMMIT_MARKER_BY_KIND[kind]).is_complete()
            ):
                live_writes.append((version, kind))
                if kind == "whole":
                    break
        return live_writes


def overwrite_table(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> StoredTable:
    """Overwrite the table in ``folder`` with ``rows`` and return it."""
    table = StoredTable(folder, rows.schema, partition_by)
    table.overwrite(rows)
    return table


def create_table_if_absent(rows: DataFrame, folder: Folder) -> StoredTable:
    """Open the table in ``folder``, creating it from ``rows`` if it does not exist."""
    table = StoredTable(folder, rows.schema)
    if not table.exists():
        table.overwrite(rows)
    return table


def _file_name(uri: str) -> str:
    return uri.rpartition("/")[2]


def _drop_superseded_rows(rows: DataFrame, patched_keys: DataFrame) -> DataFrame:
    """Drop rows whose key was upserted by a later patch."""
    key_columns = columns_except(patched_keys, ["__at"])
    latest_patch_df = patched_keys.groupBy(*columns(key_columns)).agg(
        F.max("__at").alias("__at")
    )
    return lookup(rows, latest_patch_df, key_columns).filter(
        F.col("__written") >= F.coalesce("__at", F.lit(0))
    )

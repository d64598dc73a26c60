"""Directory operations on any Hadoop-compatible file system: HDFS, object store or local disk."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path on a Hadoop file system. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._location).isFile()

    def is_complete(self) -> bool:
        """Whether the folder contains the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return the sorted child names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def create(self) -> Folder:
        """Create the folder and any missing parents, unless it already exists."""
        if not self._files.mkdirs(self._location):
            raise OSError(f"could not create {self.path}")
        return self

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders the caller created in this run."""
        self._files.delete(self._location, True)

    def new_child(self, prefix: str, *, temporary: bool = False) -> Folder:
        """Create a uniquely named subfolder. A temporary one is deleted on application exit."""
        child = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        if temporary:
            self._files.deleteOnExit(child._location)
        return child

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


def write_parquet(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet to a folder that must not exist yet, adding a ``_SUCCESS`` marker when done."""
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.partitionBy(*partition_by).parquet(folder.path)

"""Register DataFrames as temporary views for use in SQL queries."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


def publish(**tables: DataFrame) -> None:
    """Create or replace a session-scoped temp view for each DataFrame, named after its keyword."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)


@contextmanager
def temporary_view(table: DataFrame) -> Iterator[str]:
    """Register ``table`` as a uniquely named temp view, yield the name and drop the view on exit.

    Queries built inside the block remain valid afterwards.
    """
    view_name = f"mortise_{uuid.uuid4().hex}"
    table.createTempView(view_name)
    try:
        yield view_name
    finally:
        table.sparkSession.catalog.dropTempView(view_name)

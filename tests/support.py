"""Brute-force reference implementations of the operators, and helpers for comparing results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mortise.jobs.tables import SCHEMAS, table_path
from mortise.plans.hot_keys import HOT_ROWS_SETTING
from mortise.plans.sizing import LARGE_INPUT_SETTING

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    LARGE_INPUT_SETTING: "-1",
    HOT_ROWS_SETTING: "1",
}
KEYED_KINDS = ("inner", "left", "right", "full", "anti", "semi")
MONDAY = datetime(2025, 3, 3, tzinfo=timezone.utc)


def at(hours: float = 0, microseconds: int = 0) -> datetime:
    return MONDAY + timedelta(hours=hours, microseconds=microseconds)


def arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema).toNullable())
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from local rows, with size statistics available to Spark."""
    return spark.createDataFrame(arrow_table(rows, schema))


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(zip(*[column.to_pylist() for column in df.toArrow().columns]))


@contextmanager
def work_of(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages += map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids)


def same_first_column(left: tuple, right: tuple) -> bool:
    return left[0] is not None and left[0] == right[0]


def nested_loop_join(
    left: Sequence[tuple],
    right: Sequence[tuple],
    how: str,
    condition: Callable[[tuple, tuple], bool] = same_first_column,
    widths: tuple[int, int] | None = None,
) -> Counter:
    """Compute any join type by brute force. Pass column counts in ``widths`` for empty inputs."""
    left_width, right_width = widths or (len(left[0]), len(right[0]))
    joined_rows = [
        a + b for a in left for b in right if how == "cross" or condition(a, b)
    ]
    left_only = [a for a in left if not any(condition(a, b) for b in right)]
    right_only = [b for b in right if not any(condition(a, b) for a in left)]
    if how in ("anti", "semi"):
        return (
            Counter(left_only) if how == "anti" else Counter(left) - Counter(left_only)
        )
    if how in ("left", "full"):
        joined_rows += [a + (None,) * right_width for a in left_only]
    if how in ("right", "full"):
        joined_rows += [(None,) * left_width + b for b in right_only]
    return Counter(joined_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the carrier's tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def assert_equals_sql(df: DataFrame, sql: str, data_dir) -> None:
    """Assert that ``df`` has the same columns, types and row multiset as ``sql`` run in DuckDB."""
    with connect_duckdb(data_dir) as db:
        db.register("actual", df.toArrow())
        db.execute(f"CREATE TABLE expected AS {sql}")
        actual, expected = db.sql("FROM actual"), db.sql("FROM expected")
        mismatches = {
            "columns": None if actual.columns == expected.columns else actual.columns,
            "types": None if actual.types == expected.types else actual.types,
            "extra": db.sql("FROM actual EXCEPT ALL FROM expected LIMIT 5").fetchall(),
            "missing": db.sql(
                "FROM expected EXCEPT ALL FROM actual LIMIT 5"
            ).fetchall(),
        }
    assert not any(mismatches.values()), mismatches

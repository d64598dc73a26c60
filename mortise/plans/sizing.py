"""Size estimates from Spark's plan statistics. These read file sizes and do not trigger a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LARGE_INPUT_SETTING = "spark.mortise.largeInputBytes"
TASK_INPUT_SETTING = "spark.mortise.inputBytesPerTask"
_ALWAYS_SMALL_BYTES = 1024 * 1024
_ALWAYS_LARGE_BYTES = 16 * 1024 * 1024
# Rows expand to 10-20 times their Parquet size when held in memory for sorting.
_INPUT_BYTES_PER_TASK = 4 * 1024 * 1024
_MAX_PARTITIONS = 100_000


def estimated_bytes(table: DataFrame) -> int:
    """Return the size estimate that Spark's optimizer uses to choose a join strategy."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(table: DataFrame) -> int:
    """Return the total size of the sources that the table is computed from."""
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_large(table: DataFrame) -> bool:
    """Whether the table's input is large enough that a single key could overload a task.

    The limit defaults to the broadcast threshold, clamped to a fixed range, since data that can
    be broadcast fits in any task.
    """
    spark = table.sparkSession
    default_limit = min(
        max(_broadcast_threshold(spark), _ALWAYS_SMALL_BYTES), _ALWAYS_LARGE_BYTES
    )
    return input_bytes(table) > int(
        spark.conf.get(LARGE_INPUT_SETTING, str(default_limit))
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _broadcast_threshold(table.sparkSession)
    return threshold >= 0 and estimated_bytes(table) <= threshold


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(*tables: DataFrame, copies: int = 1) -> int | None:
    """Estimate the partitions needed to sort ``copies`` of these tables with bounded task input.

    Returns ``None`` if the session's shuffle partition count is sufficient or a size is unknown.
    """
    spark = tables[0].sparkSession
    if any(table.isStreaming for table in tables):
        return None
    total_bytes = sum(map(input_bytes, tables))
    if total_bytes >= spark._jconf.defaultSizeInBytes():
        return None
    bytes_per_task = int(spark.conf.get(TASK_INPUT_SETTING, str(_INPUT_BYTES_PER_TASK)))
    num_partitions = min(total_bytes * copies // bytes_per_task + 1, _MAX_PARTITIONS)
    return num_partitions if num_partitions > shuffle_partitions(spark) else None


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()

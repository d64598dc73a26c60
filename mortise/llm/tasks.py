"""Helpers for running NumPy code in Spark tasks on blocks and samples of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mortise.functions.columns import column, columns
from mortise.llm.arrays import offsets_of, run_offsets
from mortise.plans.sizing import input_bytes

Batches = Iterator[pa.RecordBatch]

BLOCK_BYTES = 256 * 1024
_ROW_OVERHEAD_BYTES = 16
_BYTES_PER_CORE = 4 * 1024 * 1024
_SAMPLE_HASH_RANGE = 2**62


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(col_name).cast("string"), F.lit(""))


def valid_utf8_text(col_name: str) -> Column:
    """Apply :func:`text_or_empty` and replace invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(col_name))


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"__{uuid.uuid4().hex}"


def make_block_udf(
    block_fn: Callable[[pa.Array], pa.StructArray],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps a non-null string or binary column to ``schema`` structs.

    ``block_fn`` is called on each block from :func:`iter_blocks` and returns one struct per value.
    """

    def compute_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [block_fn(block) for block in iter_blocks(values, block_bytes)]
        )

    return F.arrow_udf(compute_batch, StructType.fromDDL(schema))


def iter_blocks(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``block_bytes``. Values are never split, so a block may be larger."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    for start, end in pairwise(run_offsets(offsets_of(sizes)[:-1] // block_bytes)):
        yield values[start:end]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*(values.to_pylist() for values in batch.columns))


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``keys``, independently of partitioning.

    A pre-filter keeps about twice that many rows, so the total task output does not grow with the
    number of tasks.
    """
    sample_hash = F.pmod(
        F.xxhash64(F.lit("sample"), *columns(keys)), F.lit(_SAMPLE_HASH_RANGE)
    )
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(sample_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` only if the input files are too small to use every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = input_bytes(df) < num_cores * _BYTES_PER_CORE
    return df.repartition(num_cores, column(key)) if is_small else df

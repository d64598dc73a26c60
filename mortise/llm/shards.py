"""Partition a corpus into bounded-size shards that exchange arrays through shuffles.

Exact deduplication emits about one record per dozen bytes of text. One Spark row per record would
take several times the corpus size, so all records from one shard to another are batched into one
row of arrays, a *message*. The texts are shuffled only once, and every pass reuses that shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from mortise.functions.columns import column, total
from mortise.functions.hashing import file_position_hash
from mortise.llm.arrays import to_list_array, flat_bytes, run_offsets
from mortise.llm.tasks import text_or_empty

SHARD_BYTES = 4 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32
# Above this many shards, each task processes multiple shards.
_MAX_TASKS = 100_000


class ShardedDocuments:
    """Documents sharded deterministically, so a recomputed shard contains the same rows.

    Rows are hash-partitioned by file position, which spreads even duplicate rows across shards, or
    by content when the file position is unavailable.
    """

    def __init__(
        self, documents: DataFrame, id_col: str, text_col: str, shard_bytes: int
    ) -> None:
        doc_id = column(id_col).cast("long")
        text = text_or_empty(text_col)
        total_bytes = documents.agg(
            total(F.octet_length(text) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        self.count = max(math.ceil(total_bytes / shard_bytes), parallelism)
        position_hash = file_position_hash(documents)
        row_hash = F.xxhash64(doc_id, text) if position_hash is None else position_hash
        shard = F.pmod(row_hash, F.lit(self.count)).cast("int")
        self._rows = documents.select(doc_id, text, shard).toDF(
            "doc_id", "text", "shard"
        )

    def apply(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Run ``func(shard, documents)`` on each shard."""

        def process_shard(key: tuple[pa.Scalar, ...], documents: pa.Table) -> pa.Table:
            return func(key[0].as_py(), _sort_by_doc_id(documents))

        return self._grouped(self._rows, "shard").applyInArrow(process_shard, schema)

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each shard with its messages and run ``func(shard, documents, received)``."""

        def process_shard(
            key: tuple[pa.Scalar, ...], documents: pa.Table, received: pa.Table
        ) -> pa.Table:
            return func(key[0].as_py(), _sort_by_doc_id(documents), received)

        cogrouped = self._grouped(self._rows, "shard").cogroup(
            self._grouped(messages, "receiver")
        )
        return cogrouped.applyInArrow(process_shard, schema)

    def gather(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run ``func(receiver, received)`` on each receiver's messages, without the documents."""

        def process_messages(
            key: tuple[pa.Scalar, ...], received: pa.Table
        ) -> pa.Table:
            return func(key[0].as_py(), received)

        return self._grouped(messages, "receiver").applyInArrow(
            process_messages, schema
        )

    def _grouped(self, df: DataFrame, key_col: str) -> GroupedData:
        return df.repartitionById(min(self.count, _MAX_TASKS), key_col).groupBy(key_col)


def message_schema(**element_types: str) -> str:
    """Return the Spark schema for messages with these fields.

    Binary values are concatenated and compressed rather than stored as arrays.
    """
    fields = [
        f"{name} {dtype if dtype == 'binary' else f'array<{dtype}>'}"
        for name, dtype in element_types.items()
    ]
    return ", ".join(["receiver int", "sender int", *fields])


def pack_messages(
    sender: int, receivers: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Table:
    """Build one message per receiver from parallel arrays with one element per record."""
    order = np.argsort(receivers, kind="stable")
    offsets = run_offsets(receivers[order])
    columns = {
        "receiver": pa.array(receivers[order[offsets[:-1]]], pa.int32()),
        "sender": pa.array(np.full(len(offsets) - 1, sender), pa.int32()),
    }
    for name, values in fields.items():
        lists = to_list_array(pc.take(values, order), offsets)
        is_binary = pa.types.is_binary(lists.type.value_type)
        columns[name] = (
            _compress_values(pc.binary_join(lists, b"")) if is_binary else lists
        )
    return pa.table(columns)


def unpack_messages(messages: pa.Table, *field_names: str) -> list[np.ndarray]:
    """Flatten messages into per-record arrays: the senders, followed by each named field."""
    lengths = pc.list_value_length(messages[field_names[0]]).to_numpy()
    senders = np.repeat(messages["sender"].to_numpy(), lengths)
    return [
        senders,
        *(pc.list_flatten(messages[name]).to_numpy() for name in field_names),
    ]


def unpack_bytes(messages: pa.Table, field_name: str) -> bytes:
    """Decompress a binary field and return the concatenated values of all records."""
    frames = pa.py_buffer(flat_bytes(messages[field_name].combine_chunks())[0])
    return pa.input_stream(frames, compression="zstd").read()


def _compress_values(values: pa.Array) -> pa.Array:
    """Compress each value with zstd.

    Spark's shuffle codec has no entropy coder, so it compresses short text fragments poorly.
    """
    codec = pa.Codec("zstd")
    frames = [codec.compress(value, asbytes=True) for value in values.to_pylist()]
    return pa.array(frames, pa.binary())


def _sort_by_doc_id(documents: pa.Table) -> pa.Table:
    """Sort by ID (nulls last), then text, so row positions in a shard are stable across passes."""
    return documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])

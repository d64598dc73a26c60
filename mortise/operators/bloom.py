"""Pre-filter a table before a join using a Bloom filter of the other side's keys.

The filter is an array of 64-bit words, and each key sets six bits in a single word. It is built by
an aggregation and passed to tasks as a scalar subquery, so rows are probed during the scan without
a shuffle. A filter too large for one task is split into shards, each requiring its own scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import all_not_null, as_column_list, columns
from mortise.functions.hashing import key_hash
from mortise.sinks.scratch import materialize

_BITS_PER_KEY = 6
# 128 MiB, which is enough for about 75 million keys.
_SHARD_WORDS = 16 * 1024 * 1024
# Words are packed into pages of this size in parallel, so the final task only concatenates pages.
_PAGE_WORDS = 4096


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``n_words`` words over the ``__hash`` column of ``hashes``."""

    hashes: DataFrame
    n_words: int

    @classmethod
    def of(
        cls,
        table: DataFrame,
        key: str | Sequence[str],
        bits_per_key: int = 14,
        n_keys: int | None = None,
    ) -> BloomFilter:
        """Build a filter from the table's keys. 14 bits per key gives about 0.6% false positives.

        If ``n_keys`` is omitted, the number of distinct keys is estimated first.
        """
        hashes = table.select(key_hash(table, as_column_list(key)).alias("__hash"))
        if n_keys is None:
            n_keys = hashes.agg(F.approx_count_distinct("__hash")).first()[0]
        return cls(hashes, max(1, math.ceil(n_keys * bits_per_key / 64)))

    def thin(self, table: DataFrame, key: str | Sequence[str]) -> DataFrame:
        """Return the rows whose key may be in the filter: all matches plus some false positives."""

        def filter_rows(df: DataFrame, might_contain: Column) -> DataFrame:
            return df.filter(might_contain).select(*columns(table.columns))

        return self.probe(
            table.filter(all_not_null(as_column_list(key))), key, filter_rows
        )

    def probe(
        self,
        table: DataFrame,
        key: str | Sequence[str],
        transform: Callable[[DataFrame, Column], DataFrame],
    ) -> DataFrame:
        """Call ``transform(shard_rows, might_contain)`` for each shard and union the results."""
        n_shards = math.ceil(self.n_words / _SHARD_WORDS)
        words_per_shard = math.ceil(self.n_words / n_shards)
        shard = F.pmod(F.xxhash64("__hash", F.lit("shard")), F.lit(n_shards))
        word_index = F.pmod(
            F.shiftright("__hash", 6 * _BITS_PER_KEY), F.lit(words_per_shard)
        ).cast("int")
        hashed_df = table.withColumn("__hash", key_hash(table, as_column_list(key)))

        def probe_shard(shard_id: int) -> DataFrame:
            word_masks = self.hashes.filter(shard == shard_id).select(
                word_index, _key_bit_mask()
            )
            word = F.get(
                _pack_bit_array(word_masks, words_per_shard).scalar(), word_index
            )
            return transform(
                hashed_df.filter(shard == shard_id),
                F.bitwise_not(word).bitwiseAND(_key_bit_mask()) == 0,
            )

        # Materialize all but one shard's results sequentially, so no task holds two filter shards.
        return reduce(
            DataFrame.union,
            map(materialize, map(probe_shard, range(1, n_shards))),
            probe_shard(0),
        )


def _key_bit_mask() -> Column:
    """Return the key's bit mask within its word. Each bit position comes from six hash bits."""
    bit_positions = (
        f"CAST(shiftright(__hash, {6 * n}) & 63 AS INT)" for n in range(_BITS_PER_KEY)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )


def _pack_bit_array(word_masks: DataFrame, n_words: int) -> DataFrame:
    """Aggregate (word index, bit mask) rows into a single row containing the array of words."""

    def collect_sorted(order_col: str, value_col: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]

    zeros = word_masks.sparkSession.range(n_words).selectExpr("id AS at", "0L AS word")
    return (
        zeros.union(word_masks)
        .groupBy("at")
        .agg(F.bit_or("word").alias("word"))
        .groupBy(F.floor(F.col("at") / _PAGE_WORDS).alias("page"))
        .agg(collect_sorted("at", "word").alias("words"))
        .agg(F.flatten(collect_sorted("page", "words")))
    )

"""Near-duplicate detection using SimHash fingerprints and the pigeonring principle.

The 64 bits are split into m segments arranged in a ring. If two fingerprints differ in at most
d bits, there is a start segment from which every chain of n consecutive segments has at most
n * d / m differing bits (Qin and Xiao, 2018). The longest chain with a threshold of zero is the
bucket key. Within a bucket, progressively longer chains prune candidate pairs before the full
Hamming distance is computed.

Fingerprints are deduplicated first, so exact duplicates add no search cost. Oversized buckets are
split by applying the same principle to the bits on which their members may still differ. Tasks
emit spanning trees rather than all pairs, and Spark merges these into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mortise.functions.columns import column
from mortise.llm.arrays import to_struct_array, offsets_to_sequence_ids, run_offsets
from mortise.llm.tasks import (
    Batches,
    make_block_udf,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from mortise.operators.components import (
    RootFinder,
    label_connected_components,
    make_root_finder,
)
from mortise.operators.lookups import lookup
from mortise.sinks.scratch import materialize

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
# ``free`` masks the bits in a bucket's ring, and its chains begin at segment ``start``. Members
# match on the first chain and on all bits outside the ring; ``still_free`` masks the other bits.
_BUCKET_SCHEMA = "bucket long, free long, start int, still_free long, fingerprint long"


def with_fingerprints(
    documents: DataFrame, shingle_words: int = 3, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column with the 64-bit SimHash of each text, as a signed integer.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, counting duplicates. A text shorter than a shingle
    is treated as one shingle. Null texts and texts without words have a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_block(texts: pa.Array) -> pa.StructArray:
        fingerprints = [
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return to_struct_array(fingerprint=np.concatenate(fingerprints))

    fingerprint_udf = make_block_udf(fingerprint_block, "fingerprint long")
    return with_struct_fields(documents, fingerprint_udf(text_or_empty(text_col)))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_size: int = 2048,
) -> DataFrame:
    """Group near-duplicate documents, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Buckets larger than
    ``bucket_size`` are split, which affects only performance.

    Returns one row per input row, including duplicates. A row with a null id can connect other
    rows but never supplies the component id. Null and empty texts have a fingerprint of zero and
    are matched like any other text. Long texts are not truncated, empty input gives an empty
    result, and other columns are ignored.
    """
    docs_df = documents.select(
        column(id_col).alias("doc_id"), column(text_col).alias("text")
    )
    docs_df = materialize(with_fingerprints(docs_df, shingle_words).drop("text"))
    distinct_df = materialize(
        docs_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    edges_df = build_fingerprint_edges(distinct_df, max_distance, bucket_size)
    labelled_df = distinct_df.join(
        label_connected_components(edges_df).toDF("fingerprint", "label"), "fingerprint"
    )
    labelled_df = materialize(labelled_df)
    min_ids_df = labelled_df.groupBy("label").agg(F.min("first_id").alias("least_id"))
    connected_df = lookup(labelled_df.drop("first_id"), min_ids_df, "label")
    components_df = distinct_df.join(connected_df, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least_id", "first_id").alias("component_id")
    )
    return lookup(docs_df, components_df, "fingerprint")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_near_duplicate_groups` component.

    All columns are preserved. Rows that share an id count as one document, and the row whose text
    sorts first is kept. Rows with a null id cannot be distinguished, so all of them are kept.
    """
    groups_df = find_near_duplicate_groups(
        documents, shingle_words, max_distance, id_col=id_col, text_col=text_col
    )
    canonical_id_col = temp_column_name()
    row_number_col = temp_column_name()
    canonical_ids_df = (
        groups_df.filter(F.col("doc_id") == F.col("component_id"))
        .select("doc_id")
        .toDF(canonical_id_col)
    )
    row_number = F.row_number().over(
        Window.partitionBy(column(id_col)).orderBy(column(text_col))
    )
    return (
        documents.join(
            canonical_ids_df, column(id_col) == F.col(canonical_id_col), "left_semi"
        )
        .withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
        .union(documents.filter(column(id_col).isNull()))
    )


def build_fingerprint_edges(
    distinct_df: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Build (``node``, ``other``) edges between distinct ``fingerprint`` values.

    The edges form the same connected components as the set of all pairs within ``max_distance``.
    """
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {_BITS // 2 - 1}")
    ring = PigeonringFilter(max_distance)
    pending_df = distinct_df.select(F.lit(-1).cast("long").alias("free"), "fingerprint")
    completed_dfs = []
    while True:
        members_df = pending_df.mapInArrow(
            partial(_assign_buckets, ring), _BUCKET_SCHEMA
        )
        members_df = materialize(
            members_df.withColumn("bucket", F.xxhash64("bucket", "free", "start"))
        )
        # A bucket with fewer free bits than segments has too few possible members to be split.
        sizes_df = (
            members_df.filter(F.bit_count("still_free") >= ring.segments)
            .groupBy("bucket")
            .count()
        )
        oversized_df = materialize(
            sizes_df.filter(F.col("count") > bucket_size).hint("rebalance")
        )
        if oversized_df.isEmpty():
            break
        completed_dfs.append(members_df.join(oversized_df, "bucket", "left_anti"))
        pending_df = members_df.join(oversized_df, "bucket", "left_semi")
        pending_df = pending_df.select(F.col("still_free").alias("free"), "fingerprint")

    buckets_df = reduce(DataFrame.unionByName, completed_dfs, members_df).drop(
        "still_free"
    )
    buckets_df = buckets_df.repartition("bucket").sortWithinPartitions("bucket")
    build_edges = partial(_build_spanning_edges, ring, make_root_finder())
    return buckets_df.mapInArrow(build_edges, "node long, other long")


@dataclass(frozen=True)
class PigeonringFilter:
    """Pigeonring filter for pairs with a Hamming distance of at most ``max_distance``."""

    max_distance: int

    @property
    def segments(self) -> int:
        """The minimum segment count for which a two-segment chain must match exactly."""
        return 2 * self.max_distance + 1

    def chains(self, free: int, start: int) -> list[np.uint64]:
        """Return the bitmask of the longest chain for each distance threshold, starting at zero."""
        bits = [1 << bit for bit in range(_BITS) if free >> bit & 1]
        boundaries = [len(bits) * n // self.segments for n in range(self.segments + 1)]
        segment_masks = [sum(bits[lo:hi]) for lo, hi in zip(boundaries, boundaries[1:])]
        mask_by_threshold = {
            length * self.max_distance // self.segments: np.uint64(chain_mask)
            for length, chain_mask in enumerate(
                accumulate(segment_masks[start:] + segment_masks[:start]), 1
            )
        }
        return list(mask_by_threshold.values())

    def close_pairs(
        self, fingerprints: np.ndarray, buckets: np.ndarray, free: int, start: int
    ) -> Iterator[np.ndarray]:
        """Yield same-bucket pairs that pass every chain filter. The last chain is the full ring."""
        chain_masks = self.chains(free, start)
        offsets = run_offsets(buckets)
        rows = np.arange(len(buckets))
        remaining_in_bucket = offsets[offsets_to_sequence_ids(offsets) + 1] - rows - 1
        for gap in range(1, remaining_in_bucket.max() + 1):
            rows = rows[remaining_in_bucket[rows] >= gap]
            candidates = rows
            diff_bits = fingerprints[rows] ^ fingerprints[rows + gap]
            for threshold, chain_mask in enumerate(chain_masks):
                within_threshold = np.bitwise_count(diff_bits & chain_mask) <= threshold
                candidates = candidates[within_threshold]
                diff_bits = diff_bits[within_threshold]
            yield fingerprints[np.stack([candidates, candidates + gap])]


def _compute_fingerprint(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    starts = range(min(shingle_words, len(words)))
    shingles = map(b" ".join, zip(*(islice(words, start, None) for start in starts)))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for batch_start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[batch_start : batch_start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)


def _assign_buckets(ring: PigeonringFilter, batches: Batches) -> Batches:
    """Assign each fingerprint to one bucket per possible start segment."""
    for batch in batches:
        free_masks, fingerprints = (col.to_numpy() for col in batch.columns)
        unique_masks, mask_indices = np.unique(free_masks, return_inverse=True)
        for start in range(ring.segments):
            key_masks = np.array(
                [ring.chains(free, start)[0] for free in unique_masks.tolist()]
            )
            still_free = free_masks ^ key_masks.view(np.int64)[mask_indices]
            starts = np.full(len(free_masks), start, np.int32)
            yield pa.record_batch(
                [
                    fingerprints & ~still_free,
                    free_masks,
                    starts,
                    still_free,
                    fingerprints,
                ],
                ["bucket", "free", "start", "still_free", "fingerprint"],
            )


def _build_spanning_edges(
    ring: PigeonringFilter, find_roots: RootFinder, batches: Batches
) -> Batches:
    for members in _rebatch_by_bucket(batches):
        buckets, free_masks, starts, fingerprints = (
            col.to_numpy() for col in members.columns
        )
        pairs = [np.empty((2, 0), np.uint64)]
        for layout in members.group_by(["free", "start"]).aggregate([]).to_pylist():
            in_layout = (free_masks == layout["free"]) & (starts == layout["start"])
            unsigned_fingerprints = fingerprints[in_layout].view(np.uint64)
            pairs += ring.close_pairs(
                unsigned_fingerprints, buckets[in_layout], **layout
            )
        nodes, endpoints = np.unique(
            np.hstack(pairs).view(np.int64).ravel(), return_inverse=True
        )
        roots = nodes[find_roots(len(nodes), *np.split(endpoints, 2))]
        yield pa.record_batch([nodes, roots], ["node", "other"]).filter(nodes != roots)


def _rebatch_by_bucket(batches: Batches) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no bucket spans a batch boundary."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        last_bucket_start = run_offsets(table["bucket"].to_numpy())[-2]
        buffered = table[last_bucket_start:].to_batches()
        yield table[:last_bucket_start]
    if buffered:
        yield pa.Table.from_batches(buffered)

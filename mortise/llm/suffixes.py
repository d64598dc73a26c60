"""Exact substring deduplication using longest previous factor (LPF) arrays.

Among the suffixes that start in earlier documents, the one with the longest common prefix (LCP)
with a given suffix is the nearest one before or after it in suffix order (Crochemore and Ilie,
2008). Each suffix's LPF therefore follows from the previous and next smaller positions in the
suffix array.

No global suffix array is built. Suffixes with a common prefix of the minimum length have the same
winnowed anchor (see :mod:`mortise.llm.winnowing`), so the array is built in independent partitions,
one per set of anchors, and suffixes are sorted only by a prefix of that length.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from mortise.llm.arrays import to_binary_array, full_window_mask, flat_bytes
from mortise.llm.shards import SHARD_BYTES, ShardedDocuments
from mortise.llm.winnowing import (
    HOT_ANCHOR_THRESHOLD,
    SPANS_TYPE,
    Coverage,
    Pieces,
    WindowSearch,
)


def remove_later_copies(
    documents: DataFrame,
    min_bytes: int = 50,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
    crowded_pieces: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (UTF-8 byte offsets, end
    exclusive) and the ``kept`` bytes, which are binary because a span may end inside a character.
    Matches never cross document boundaries. ``shard_bytes`` and ``crowded_pieces`` affect only
    performance.

    Returns one row per input row. Rows that share an id, including duplicate rows, are not
    deduplicated against each other, and null ids sort last. Null text is treated as empty, long
    texts are not truncated, empty input gives an empty result, and other columns are ignored.
    """
    search = WindowSearch(
        window=min_bytes,
        seed=max(1, min_bytes // 2),
        symbol_type=np.uint8,
        symbols_of=flat_bytes,
        judge=partial(_has_previous_factor, length=min_bytes),
        keeps_first=True,
        crowded_pieces=crowded_pieces,
    )
    schema = f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary"
    return search.run(
        ShardedDocuments(documents, id_col, text_col, shard_bytes),
        _remove_duplicate_substrings,
        schema,
    )


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes; return the order and LCPs.

    The LCP array holds the common prefix length, in bytes, of each suffix and the next in order.
    Ties are broken pseudo-randomly, which keeps the searches for smaller positions short.
    """
    permutation = np.random.default_rng(0).permutation(len(starts))
    prefixes = sliding_window_view(np.pad(data, (0, depth)), depth)[starts[permutation]]
    order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = np.ones((max(len(order) - 1, 0), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[:, :depth])
    return permutation[order], mismatches.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return each suffix's maximum LCP with any suffix at a smaller position, in suffix order.

    Factors shorter than ``min_length`` are reported as zero, so most searches exit immediately.
    """
    left_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    right_lcp = _lcp_with_previous_smaller(positions[::-1], lcp[::-1], min_length)[::-1]
    return np.maximum(left_lcp, right_lcp)


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Find previous smaller values by pointer jumping and return the minimum LCP on each path."""
    previous = np.arange(len(positions)) - 1
    min_lcp = np.concatenate([[0], lcp])[: len(positions)]
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active):
        active = active[positions[previous[active]] >= positions[active]]
        skipped = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        previous[active] = previous[skipped]
        active = active[min_lcp[active] >= min_length]
    return np.where(min_lcp >= min_length, min_lcp, 0)


def _has_previous_factor(pieces: Pieces, length: int) -> np.ndarray:
    starts = np.flatnonzero(full_window_mask(pieces.offsets, length))
    doc_ids = np.repeat(pieces.doc_ids, np.diff(pieces.offsets) - length + 1)
    order, lcp = build_suffix_array(pieces.symbols, starts, length)
    is_duplicate = np.zeros(len(pieces.symbols), bool)
    is_duplicate[starts[order]] = (
        longest_previous_factors(doc_ids[order], lcp, length) >= length
    )
    return is_duplicate


def _remove_duplicate_substrings(documents: pa.Table, coverage: Coverage) -> pa.Table:
    text_bytes = flat_bytes(documents["text"].combine_chunks())[0]
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_bytes": np.diff(coverage.offsets),
            "removed": coverage.spans(),
            "kept": to_binary_array(
                text_bytes[~coverage.covered], coverage.kept_offsets()
            ),
        }
    )

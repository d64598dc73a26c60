"""Benchmark contamination detection using size-partitioned MinHash containment search.

A short item inside a long document has high containment but near-zero Jaccard similarity, and
MinHash only estimates the latter. Documents are therefore partitioned by size, and each partition
uses a signature long enough for the minimum similarity that containment implies at that size
(based on Zhu et al., 2016). Signatures use one-permutation MinHash (the minimum hash in each of
2 ** n bins), which takes a single pass regardless of signature length. Items with fewer shingles
use more permutations.

A document is a candidate if its signature collides with an item's in enough bins. Candidates are
then verified by computing exact containment on the words rather than their hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import column, total
from mortise.llm.arrays import (
    to_struct_array,
    full_window_mask,
    ngram_hashes,
    mix_hash,
    offsets_of,
    offsets_to_sequence_ids,
    concat_ranges,
    run_offsets,
)
from mortise.llm.tasks import (
    make_block_udf,
    iter_blocks,
    temp_column_name,
    valid_utf8_text,
)
from mortise.llm.tokens import Tokens
from mortise.operators.lookups import lookup
from mortise.sinks.scratch import materialize, release

BENCHMARK_BLOCK_BYTES = 16 * 1024 * 1024

_FALSE_NEGATIVE_RATE = 1e-9
# Probability that a shingle is the minimum of its bin, given at least as many bins as shingles.
_BIN_MIN_PROBABILITY = 1 - 1 / math.e
_EMPTY_BIN = np.iinfo(np.uint64).max
_MATCHES_TYPE = "array<struct<item_id: long, containment: double>>"
_MATCH_TYPE = pa.struct({"item_id": pa.int64(), "containment": pa.float64()})


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    text_col: str = "text",
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add ``leaked_items``: the ``item_id`` and ``containment`` of each match, sorted by id.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Containment is the fraction of an
    item's distinct shingles that occur anywhere in the document, and must be at least
    ``threshold``. Words are lowercased runs of letters and digits. The false negative rate is below
    one in a billion. The benchmark is broadcast in blocks of about ``block_bytes``, with one corpus
    scan per block. Only matches are materialized between scans.

    Documents and items that are null or shorter than one shingle never match, and long texts are
    not truncated. Duplicate items count once, a null ``item_id`` is reported as null, and duplicate
    documents each keep their row. Either input may be empty. Other columns are preserved, except
    that an existing ``leaked_items`` column is overwritten.
    """
    match_cols = _iter_block_match_columns(
        benchmark, threshold, shingle_words, text_col, block_bytes
    )
    return _with_matches(documents, match_cols, text_col, "leaked_items")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    text_col: str = "text",
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving all columns unchanged."""
    match_cols = _iter_block_match_columns(
        benchmark, threshold, shingle_words, text_col, block_bytes
    )
    tmp_col = temp_column_name()
    return (
        _with_matches(documents, match_cols, text_col, tmp_col)
        .filter(F.size(tmp_col) == 0)
        .drop(tmp_col)
    )


class ContainmentIndex:
    """MinHash index over a block of benchmark items, searchable with documents of any size.

    Bins are defined by the leading bits of a hash, so a bin's minimum is still a minimum after the
    bin is split in half. A single sorted table therefore stores the signatures for all partitions.
    """

    def __init__(self, items: pa.Table, threshold: float, shingle_words: int) -> None:
        self._threshold = threshold
        self._shingle_words = shingle_words
        self._ids = items["item_id"].to_pylist()
        self._texts = items["text"].combine_chunks()
        shingles, item_idx = self._distinct_shingles()
        min_overlap = np.ceil(
            np.bincount(item_idx, minlength=len(self._ids)) * threshold - 1e-9
        )
        permutations = np.ceil(
            -math.log(_FALSE_NEGATIVE_RATE) / np.maximum(min_overlap, 1)
        )
        trials = permutations * min_overlap
        margin = np.sqrt(trials * -math.log(_FALSE_NEGATIVE_RATE) / 2)
        self._least_agreement = np.maximum(
            np.floor(trials * _BIN_MIN_PROBABILITY - margin), 1
        )
        self._permutations = int(permutations[item_idx].max(initial=1))

        entries = [
            _build_signature_entries(mix_hash(shingles[mask], seed), item_idx[mask])
            for seed in range(self._permutations)
            for mask in [permutations[item_idx] > seed]
        ]
        hashes, item_idx, diff_bits = map(np.concatenate, zip(*entries))
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owners = item_idx[order].astype(np.int32)
        self._distinctions = diff_bits[order]
        self._may_hold = np.zeros(1 << (8 * len(hashes)).bit_length(), bool)
        self._may_hold[self._filter_slots(hashes)] = True

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return the verified ``matches`` for each text."""
        tokens = Tokens(texts)
        matches = [[] for _ in range(len(texts))]
        for doc_idx, items in self.candidates(tokens):
            doc_set = self._shingle_set(tokens, doc_idx)
            item_tokens = Tokens(self._texts.take(items))
            for position, item in enumerate(items):
                item_set = self._shingle_set(item_tokens, position)
                if (
                    containment := len(item_set & doc_set) / len(item_set)
                ) >= self._threshold:
                    matches[doc_idx].append((self._ids[item], containment))
        return to_struct_array(matches=pa.array(matches, pa.list_(_MATCH_TYPE)))

    def candidates(self, tokens: Tokens) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(document index, item indices)`` for signatures that collide in enough bins."""
        shingles, doc_idx = self._shingles(tokens)
        sizes = np.bincount(doc_idx, minlength=len(tokens.offsets) - 1)
        # The union of a document and an item it contains has at most size / threshold shingles.
        partitions = np.ceil(np.log2(np.maximum(sizes / self._threshold, 2))).astype(
            np.int64
        )
        shifts = (64 - partitions).astype(np.uint64)
        bin_offsets = offsets_of(1 << partitions)

        hits = []
        for seed in range(self._permutations):
            hashes = mix_hash(shingles, seed)
            bins = bin_offsets[doc_idx] + (hashes >> shifts[doc_idx]).view(np.int64)
            signatures = np.full(bin_offsets[-1], _EMPTY_BIN, np.uint64)
            np.minimum.at(signatures, bins, hashes)
            hits.append(self._look_up(signatures))
        bins, entry_starts, counts = map(np.concatenate, zip(*hits))
        order = np.argsort(bins)
        hit_docs = np.searchsorted(bin_offsets, bins[order], side="right") - 1

        for start, end in pairwise(run_offsets(hit_docs)):
            entries = concat_ranges(
                entry_starts[order[start:end]], counts[order[start:end]]
            )
            entries = entries[
                self._distinctions[entries] >> shifts[hit_docs[start]] > 0
            ]
            items, collisions = np.unique(self._owners[entries], return_counts=True)
            if len(items := items[collisions >= self._least_agreement[items]]):
                yield hit_docs[start], items

    def _look_up(
        self, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bins whose hash is indexed, with the start and count of their entries."""
        may_match = self._may_hold[self._filter_slots(signatures)] & (
            signatures != _EMPTY_BIN
        )
        bins = np.flatnonzero(may_match)
        starts = np.searchsorted(self._hashes, signatures[bins])
        is_match = self._hashes.take(starts, mode="clip") == signatures[bins]
        bins, starts = bins[is_match], starts[is_match]
        return (
            bins,
            starts,
            np.searchsorted(self._hashes, signatures[bins], "right") - starts,
        )

    def _filter_slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self._may_hold) - 1

    def _shingles(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(full_window_mask(tokens.offsets, self._shingle_words))
        hashes = ngram_hashes(mix_hash(tokens.hashes()), self._shingle_words)
        return hashes[starts], offsets_to_sequence_ids(tokens.offsets)[starts]

    def _distinct_shingles(self) -> tuple[np.ndarray, np.ndarray]:
        chunks = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        item_offset = 0
        for texts in iter_blocks(self._texts):
            shingles, item_idx = self._shingles(Tokens(texts))
            unique_idx = np.unique(shingles + mix_hash(item_idx), return_index=True)[1]
            chunks.append((shingles[unique_idx], item_idx[unique_idx] + item_offset))
            item_offset += len(texts)
        return tuple(map(np.concatenate, zip(*chunks)))

    def _shingle_set(self, tokens: Tokens, text_idx: int) -> set[tuple[str, ...]]:
        words = tokens.strings(text_idx)
        return set(zip(*(words[start:] for start in range(self._shingle_words))))


def _build_signature_entries(
    hashes: np.ndarray, item_idx: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each hash, its item index, and its XOR with the same item's next smaller hash.

    A hash is the minimum of its bin in every partition that puts the two hashes in different bins.
    """
    order = np.lexsort((hashes, item_idx))
    hashes, item_idx = hashes[order], item_idx[order]
    diff_bits = hashes ^ np.roll(hashes, 1)
    diff_bits[run_offsets(item_idx)[:-1]] = np.iinfo(np.uint64).max
    return hashes, item_idx, diff_bits


def _with_matches(
    documents: DataFrame, match_cols: Iterator[Column], text_col: str, output_col: str
) -> DataFrame:
    """Add the combined matches from all benchmark blocks as ``output_col``.

    Each block has its own scan, so no task holds two indexes in memory. The first is evaluated
    lazily. Matches from the rest are materialized and joined back on the text's SHA-256 digest.
    """
    empty_array = F.array().cast(_MATCHES_TYPE)
    matches = next(match_cols, empty_array)
    join_key = temp_column_name()
    hits_col = temp_column_name()
    keyed_df = documents.withColumn(join_key, F.sha2(valid_utf8_text(text_col), 256))
    hit_dfs = [
        materialize(
            keyed_df.select(join_key, F.explode(match_col).alias(hits_col)).distinct()
        )
        for match_col in match_cols
    ]
    if hit_dfs:
        hits_agg = F.collect_list(hits_col).alias(hits_col)
        lookup_df = materialize(
            reduce(DataFrame.union, hit_dfs).groupBy(join_key).agg(hits_agg)
        )
        release(*hit_dfs)
        keyed_df = lookup(keyed_df, lookup_df, join_key)
        matches = F.concat(matches, F.coalesce(hits_col, empty_array))
    return keyed_df.withColumn(
        output_col, F.sort_array(F.array_distinct(matches))
    ).drop(join_key, hits_col)


def _iter_block_match_columns(
    benchmark: DataFrame,
    threshold: float,
    shingle_words: int,
    text_col: str,
    block_bytes: int,
) -> Iterator[Column]:
    """Yield one column expression per benchmark block, giving each text's matches in that block."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive"
        )
    item_id = column("item_id").cast("long").alias("item_id")
    items = benchmark.select(item_id, valid_utf8_text("text").alias("text"))
    num_blocks = math.ceil(
        items.agg(total(F.octet_length("text") + 8)).first()[0] / block_bytes
    )
    for block in range(num_blocks):
        block_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        index = ContainmentIndex(
            block_df.distinct().toArrow(), threshold, shingle_words
        )
        search_udf = make_block_udf(index.search, f"matches {_MATCHES_TYPE}")
        yield search_udf(valid_utf8_text(text_col))["matches"]

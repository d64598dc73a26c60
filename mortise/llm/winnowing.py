"""Find duplicate windows across a corpus without shuffling every window.

A text is a sequence of symbols (bytes or words), and a *window* is a fixed number of consecutive
symbols. The *anchor* of a window is the minimum hash of its shorter n-grams (*seeds*), as in
winnowing (Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor, and so do
most adjacent windows. A run of windows with the same anchor is a *piece*.

1. Each shard sends its distinct anchors to be counted and receives those that occur more than once.
2. It sends only the pieces with those anchors, so no other text is shuffled again. Pieces with the
   same anchor go to the same task, where the operator's callback marks windows.
3. The marks are returned to their source shards and merged into spans.

No task receives an unbounded group. Identical pieces are deduplicated within each shard, and the
pieces of a hot anchor are split into single windows, which are partitioned by content hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from mortise.llm.arrays import (
    to_list_array,
    to_struct_array,
    full_window_mask,
    ngram_hashes,
    is_in,
    mix_hash,
    offsets_of,
    concat_ranges,
    reduce_sequences,
    run_offsets,
    sliding_minimum,
    find_true_runs,
)
from mortise.llm.shards import (
    ShardedDocuments,
    pack_messages,
    message_schema,
    unpack_messages,
    unpack_bytes,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"
HOT_ANCHOR_THRESHOLD = 8192

# Symbols are hashed and evaluated in batches small enough to fit in the CPU cache.
_BATCH_SYMBOLS = 1 << 16
_UNCONDITIONAL = -1

_COUNTS_SCHEMA = message_schema(anchor="int", pieces="int")
_SHARED_ANCHORS_SCHEMA = message_schema(anchor="int", is_crowded="boolean")
# A mark covers ``windows`` windows from ``start``. Each inherits the mark of the corresponding
# window from offset ``like``, or is always marked if ``like`` is _UNCONDITIONAL.
_MARKS_SCHEMA = message_schema(start="int", windows="smallint", like="int")
_PIECES_AND_MARKS_SCHEMA = message_schema(
    start="int",
    windows="smallint",
    like="int",
    doc_id="long",
    lot="tinyint",
    symbols="binary",
)


class Pieces(NamedTuple):
    """Concatenated pieces with their offsets and document IDs."""

    symbols: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray


class Coverage(NamedTuple):
    """A mask of the symbols in a shard's documents that are covered by marked windows."""

    covered: np.ndarray
    offsets: np.ndarray

    def spans(self) -> pa.ListArray:
        """Return the maximal covered spans of each document."""
        starts, ends = find_true_runs(self.covered, self.offsets)
        span_offsets = np.searchsorted(starts, self.offsets)
        doc_starts = np.repeat(self.offsets[:-1], np.diff(span_offsets))
        return to_list_array(
            to_struct_array(start=starts - doc_starts, end=ends - doc_starts),
            span_offsets,
        )

    def kept_offsets(self) -> np.ndarray:
        """Return the document offsets after removing the covered symbols."""
        starts, ends = find_true_runs(self.covered, self.offsets)
        return (
            self.offsets
            - offsets_of(ends - starts)[np.searchsorted(starts, self.offsets)]
        )


@dataclass(frozen=True)
class WindowSearch:
    """Configuration for an operator's duplicate window search.

    ``symbols_of`` converts texts to a flat array of ``symbol_type`` symbols and their offsets.
    ``judge`` returns, for each position in a batch of pieces, whether to mark the window starting
    there. With ``keeps_first``, a window is marked only if an identical window occurs in a document
    with a smaller ID.
    """

    window: int
    seed: int
    symbol_type: type
    symbols_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    judge: Callable[[Pieces], np.ndarray]
    keeps_first: bool
    crowded_pieces: int = HOT_ANCHOR_THRESHOLD

    def __post_init__(self) -> None:
        if not 1 <= self.seed <= self.window < 2**15:
            raise ValueError("lengths must satisfy 1 <= seed <= window < 32768")

    def run(
        self,
        shards: ShardedDocuments,
        finalize: Callable[[pa.Table, Coverage], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Mark windows across the corpus, then call ``finalize`` on each shard's documents."""
        stages = _SearchStages(self, shards.count)
        counts = shards.apply(stages.count_anchors, _COUNTS_SCHEMA)
        shared_anchors = shards.gather(
            counts, stages.find_shared_anchors, _SHARED_ANCHORS_SCHEMA
        )
        pieces = shards.deliver(
            shared_anchors, stages.send_pieces, _PIECES_AND_MARKS_SCHEMA
        )
        marks = shards.gather(pieces, stages.judge_pieces, _MARKS_SCHEMA)

        def finalize_shard(
            shard: int, documents: pa.Table, shard_marks: pa.Table
        ) -> pa.Table:
            return finalize(documents, stages.coverage(documents, shard_marks))

        return shards.deliver(marks, finalize_shard, schema)


class _WindowRuns(NamedTuple):
    """Runs of windows in a shard. Each address packs the receiver ID above a 32-bit anchor hash."""

    starts: np.ndarray
    windows: np.ndarray
    addresses: np.ndarray

    def select(self, mask: np.ndarray) -> _WindowRuns:
        return _WindowRuns(*(field[mask] for field in self))

    def cut(self, max_windows: int) -> _WindowRuns:
        """Split each run into chunks of at most ``max_windows`` windows."""
        n_chunks = -(-self.windows // max_windows)
        chunk_offsets = concat_ranges(np.zeros_like(n_chunks), n_chunks) * max_windows
        starts, windows, addresses = (np.repeat(field, n_chunks) for field in self)
        return _WindowRuns(
            starts + chunk_offsets,
            np.minimum(windows - chunk_offsets, max_windows),
            addresses,
        )


@dataclass(frozen=True)
class _SearchStages:
    """The per-task functions for each stage of the search."""

    search: WindowSearch
    receivers: int

    def count_anchors(self, shard: int, documents: pa.Table) -> pa.Table:
        symbols, offsets = self._symbols(documents)
        runs = self._winnow(symbols, offsets)
        addresses = runs.addresses
        if not self.search.keeps_first:
            addresses = np.append(
                addresses, addresses[self._repeats_its_anchor(symbols, runs)]
            )
        addresses, counts = np.unique(addresses, return_counts=True)
        anchors = addresses.astype(np.int32)
        counts = counts.astype(np.int32)
        return pack_messages(shard, addresses >> 32, anchor=anchors, pieces=counts)

    def find_shared_anchors(self, receiver: int, messages: pa.Table) -> pa.Table:
        senders, anchors, counts = unpack_messages(messages, "anchor", "pieces")
        group_ids = np.unique(anchors, return_inverse=True)[1]
        totals = np.bincount(group_ids, counts)[group_ids]
        is_shared = totals > 1
        is_hot = totals[is_shared] > self.search.crowded_pieces
        return pack_messages(
            receiver, senders[is_shared], anchor=anchors[is_shared], is_crowded=is_hot
        )

    def send_pieces(
        self, shard: int, documents: pa.Table, messages: pa.Table
    ) -> pa.Table:
        symbols, offsets = self._symbols(documents)
        buffer = _MessageBuffer(
            self.search, shard, symbols, offsets, _ids_nulls_last(documents)
        )
        senders, anchors, is_hot_anchor = unpack_messages(
            messages, "anchor", "is_crowded"
        )
        shared_addresses = senders.astype(np.int64) << 32 | anchors.view(np.uint32)

        runs = self._winnow(symbols, offsets)
        runs = runs.select(is_in(runs.addresses, shared_addresses)).cut(
            self.search.window
        )
        runs, contents = buffer.without_copies(runs)
        is_hot_run = is_in(runs.addresses, shared_addresses[is_hot_anchor])
        buffer.send(runs.select(~is_hot_run), contents.filter(~is_hot_run))

        single_windows, contents = buffer.without_copies(runs.select(is_hot_run).cut(1))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, contents.to_pylist()), np.uint64
        )
        buffer.send(
            single_windows._replace(addresses=self._addresses(hashes)), contents
        )
        return pa.concat_tables(buffer.parcels, promote_options="default")

    def judge_pieces(self, receiver: int, messages: pa.Table) -> pa.Table:
        has_pieces = pc.is_valid(messages["symbols"])
        marks = self._judged(receiver, messages.filter(has_pieces))
        forwarded = messages.filter(pc.invert(has_pieces)).select(marks.column_names)
        return pa.concat_tables([marks, forwarded.cast(marks.schema)])

    def coverage(self, documents: pa.Table, marks: pa.Table) -> Coverage:
        offsets = self._symbols(documents)[1]
        _, starts, windows, source_starts = unpack_messages(
            marks, "start", "windows", "like"
        )
        marked = np.zeros(offsets[-1], bool)
        unconditional = source_starts == _UNCONDITIONAL
        marked[concat_ranges(starts[unconditional], windows[unconditional])] = True
        duplicates, originals = (
            concat_ranges(positions[~unconditional], windows[~unconditional])
            for positions in (starts, source_starts)
        )
        # Propagate twice because deduplication ran twice: on pieces, then on single windows of the
        # remaining pieces.
        for _ in range(2):
            marked[duplicates] |= marked[originals]
        unmarked = np.concatenate([np.ones(self.search.window - 1, bool), ~marked])
        return Coverage(~sliding_minimum(unmarked, self.search.window), offsets)

    def _symbols(self, documents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return self.search.symbols_of(documents["text"].combine_chunks())

    def _winnow(self, symbols: np.ndarray, offsets: np.ndarray) -> _WindowRuns:
        window = self.search.window
        seed = self.search.seed
        is_full_window = full_window_mask(offsets, window)
        batch_runs = []
        for batch_start in range(0, len(symbols) + 1, _BATCH_SYMBOLS):
            seed_hashes = ngram_hashes(
                symbols[batch_start : batch_start + _BATCH_SYMBOLS + window - 1], seed
            )
            # Anchors are forced odd, so zero is a sentinel for windows that overrun their document.
            anchors = sliding_minimum(seed_hashes, window - seed + 1) | np.uint64(1)
            anchors[~is_full_window[batch_start : batch_start + len(anchors)]] = 0
            boundaries = run_offsets(anchors)
            anchors = anchors[boundaries[:-1]]
            runs = _WindowRuns(
                batch_start + boundaries[:-1],
                np.diff(boundaries),
                self._addresses(anchors),
            )
            batch_runs.append(runs.select(anchors != 0))
        return _WindowRuns(*map(np.concatenate, zip(*batch_runs)))

    def _repeats_its_anchor(self, symbols: np.ndarray, runs: _WindowRuns) -> np.ndarray:
        """Return a mask of pieces that may contain the same window twice, as in periodic text."""
        lengths = runs.windows + self.search.window - self.search.seed
        offsets = offsets_of(lengths)
        seed_hashes = ngram_hashes(symbols, self.search.seed)[
            concat_ranges(runs.starts, lengths)
        ]
        is_min = seed_hashes == np.repeat(
            reduce_sequences(np.minimum, seed_hashes, offsets), lengths
        )
        return reduce_sequences(np.add, is_min.astype(np.int32), offsets) > 1

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        return (mix_hash(hashes) % np.uint64(self.receivers << 32)).view(np.int64)

    def _judged(self, receiver: int, messages: pa.Table) -> pa.Table:
        senders, starts, windows, doc_ids, batch_ids = unpack_messages(
            messages, "start", "windows", "doc_id", "lot"
        )
        symbols = np.frombuffer(
            unpack_bytes(messages, "symbols"), self.search.symbol_type
        )
        lengths = windows.astype(np.int64) + self.search.window - 1
        piece_offsets = offsets_of(lengths)
        n_batches = min(256, math.ceil((len(symbols) + 1) / _BATCH_SYMBOLS))
        batch_ids = batch_ids.view(np.uint8).astype(np.int16) % n_batches

        batch_marks = []
        for batch_id in range(n_batches):
            batch_indices = np.flatnonzero(batch_ids == batch_id)
            offsets = offsets_of(lengths[batch_indices])
            batch_symbols = symbols[
                concat_ranges(piece_offsets[batch_indices], lengths[batch_indices])
            ]
            is_marked = self.search.judge(
                Pieces(batch_symbols, offsets, doc_ids[batch_indices])
            )
            run_starts, run_ends = find_true_runs(is_marked, offsets)
            piece_idx = np.searchsorted(offsets, run_starts, side="right") - 1
            batch_marks.append(
                (
                    batch_indices[piece_idx],
                    run_starts - offsets[piece_idx],
                    run_ends - run_starts,
                )
            )
        piece_idx, mark_offsets, mark_lengths = map(np.concatenate, zip(*batch_marks))
        return _pack_marks(
            receiver,
            senders[piece_idx],
            starts[piece_idx] + mark_offsets,
            mark_lengths,
            _UNCONDITIONAL,
        )


class _MessageBuffer:
    """Buffer for a shard's outgoing pieces and the marks it addresses to itself."""

    def __init__(
        self,
        search: WindowSearch,
        shard: int,
        symbols: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
    ) -> None:
        self.parcels: list[pa.Table] = []
        self._search, self._shard = search, shard
        self._data = symbols.tobytes()
        self._width = symbols.itemsize
        self._offsets, self._doc_ids = offsets, doc_ids

    def without_copies(self, runs: _WindowRuns) -> tuple[_WindowRuns, pa.Array]:
        """Deduplicate pieces, returning the first occurrence of each and its contents.

        Marks for the duplicates are recorded here, so their contents need not be sent.
        """
        ends = runs.starts + runs.windows + self._search.window - 1
        byte_ranges = zip(
            (runs.starts * self._width).tolist(), (ends * self._width).tolist()
        )
        contents = pa.array(
            (self._data[start:end] for start, end in byte_ranges),
            pa.binary(),
            size=len(ends),
        )
        contents = contents.dictionary_encode()
        codes = contents.indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        unique_runs = runs.select(is_first)
        duplicates = runs.select(~is_first)
        original_starts = unique_runs.starts[codes[~is_first]]

        if self._search.keeps_first:
            in_later_doc = self._doc_at(duplicates.starts) > self._doc_at(
                original_starts
            )
            self._note(
                duplicates, np.where(in_later_doc, _UNCONDITIONAL, original_starts)
            )
        else:
            self._note(runs.select(np.bincount(codes)[codes] > 1), _UNCONDITIONAL)
        return unique_runs, contents.dictionary

    def send(self, runs: _WindowRuns, contents: pa.Array) -> None:
        self.parcels.append(
            pack_messages(
                self._shard,
                runs.addresses >> 32,
                start=runs.starts.astype(np.int32),
                windows=runs.windows.astype(np.int16),
                doc_id=self._doc_at(runs.starts),
                lot=runs.addresses.astype(np.int8),
                symbols=contents,
            )
        )

    def _note(self, runs: _WindowRuns, source_starts: np.ndarray | int) -> None:
        target_shards = np.full(len(runs.starts), self._shard)
        self.parcels.append(
            _pack_marks(
                self._shard, target_shards, runs.starts, runs.windows, source_starts
            )
        )

    def _doc_at(self, positions: np.ndarray) -> np.ndarray:
        return self._doc_ids[
            np.searchsorted(self._offsets, positions, side="right") - 1
        ]


def _pack_marks(
    sender: int,
    target_shards: np.ndarray,
    starts: np.ndarray,
    windows: np.ndarray,
    source_starts: np.ndarray | int,
) -> pa.Table:
    return pack_messages(
        sender,
        target_shards,
        start=starts.astype(np.int32),
        windows=windows.astype(np.int16),
        like=np.broadcast_to(source_starts, starts.shape).astype(np.int32),
    )


def _ids_nulls_last(documents: pa.Table) -> np.ndarray:
    return documents["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()

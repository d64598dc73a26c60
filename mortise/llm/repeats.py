"""Remove all occurrences of repeated passages using seed-and-extend matching.

Documents are joined on winnowed anchors (see :mod:`mortise.llm.winnowing`), which every repeat of
the minimum length is guaranteed to share. Each seed match is extended left and right. All
occurrences of a seed are extended together: each additional word splits them into groups that still
match. This gives the same result as pairwise extension without generating pairs. Matches that reach
the minimum length are merged into maximal repeats within each document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from mortise.llm.arrays import (
    to_list_array,
    full_window_mask,
    ngram_hashes,
    mix_hash,
    offsets_of,
    offsets_to_sequence_ids,
    reduce_sequences,
)
from mortise.llm.shards import SHARD_BYTES, ShardedDocuments
from mortise.llm.winnowing import (
    HOT_ANCHOR_THRESHOLD,
    SPANS_TYPE,
    Coverage,
    Pieces,
    WindowSearch,
)


def remove_repeats(
    documents: DataFrame,
    min_words: int = 35,
    *,
    seed_words: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
    crowded_pieces: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurs more than once.

    Returns ``doc_id``, ``n_words``, the ``removed`` spans (word offsets, end exclusive) and the
    ``kept`` words joined by single spaces. Words are split on ASCII whitespace and compared by
    64-bit hash, without normalisation. All copies are removed, including repeats within a single
    document, so no tie-breaking is needed. ``seed_words``, ``shard_bytes`` and ``crowded_pieces``
    affect only performance.

    Each input row produces one output row regardless of its ID, and duplicate rows count as
    repeats. Null texts are treated as empty, long texts are not truncated, empty input gives empty
    output, and other columns are ignored.
    """
    seed = min(seed_words, min_words)
    search = WindowSearch(
        window=min_words,
        seed=seed,
        symbol_type=np.uint64,
        symbols_of=_hash_words,
        judge=partial(extend_seeds, seed=seed, min_length=min_words),
        keeps_first=False,
        crowded_pieces=crowded_pieces,
    )
    schema = f"doc_id long, n_words long, removed {SPANS_TYPE}, kept string"
    return search.run(
        ShardedDocuments(documents, id_col, text_col, shard_bytes),
        _remove_repeated_passages,
        schema,
    )


def extend_seeds(pieces: Pieces, seed: int, min_length: int) -> np.ndarray:
    """Return a mask of the positions where a ``min_length``-symbol match around a seed starts."""
    symbols = pieces.symbols
    positions, seed_hashes, max_left, max_right = _locate_anchors(pieces, seed)
    extension = min_length - seed

    # Two occurrences have equal hashes in row n if and only if they still match after n steps.
    left, right = np.tile(seed_hashes, (2, extension + 1, 1))
    for step in range(1, extension + 1):
        left[step] = mix_hash(
            left[step - 1] ^ symbols.take(positions - step, mode="clip")
        )
        right[step] = mix_hash(
            right[step - 1] ^ symbols.take(positions + seed + step - 1, mode="clip"), 1
        )

    left_steps = np.arange(extension + 1)[:, None]
    in_bounds = (left_steps <= max_left) & (extension - left_steps <= max_right)
    window_hashes = (left + right[::-1])[in_bounds]
    _, group_ids, group_sizes = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    is_match_start = np.zeros(len(symbols), bool)
    is_match_start[(positions - left_steps)[in_bounds][group_sizes[group_ids] > 1]] = (
        True
    )
    return is_match_start


def _locate_anchors(pieces: Pieces, seed: int) -> tuple[np.ndarray, ...]:
    """Find every occurrence of the minimum-hash seed in each piece.

    Returns the positions, the seed hashes, and the number of symbols before and after each seed.
    """
    offsets = pieces.offsets
    starts = np.flatnonzero(full_window_mask(offsets, seed))
    hashes = ngram_hashes(pieces.symbols, seed)[starts]
    piece_ids = offsets_to_sequence_ids(offsets)[starts]
    is_min = (
        hashes
        == reduce_sequences(np.minimum, hashes, np.searchsorted(starts, offsets))[
            piece_ids
        ]
    )
    positions = starts[is_min]
    piece_ids = piece_ids[is_min]
    return (
        positions,
        hashes[is_min],
        positions - offsets[piece_ids],
        offsets[piece_ids + 1] - positions - seed,
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts into a flat array of words, and return it with each text's offset."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), offsets_of(is_word)[word_lists.offsets.to_numpy()]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = _words(texts)
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    return hashes[encoded.indices.to_numpy()], offsets


def _remove_repeated_passages(documents: pa.Table, coverage: Coverage) -> pa.Table:
    words = _words(documents["text"].combine_chunks())[0].cast(pa.string())
    kept_words = to_list_array(words.filter(~coverage.covered), coverage.kept_offsets())
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_words": np.diff(coverage.offsets),
            "removed": coverage.spans(),
            "kept": pc.binary_join(kept_words, " "),
        }
    )

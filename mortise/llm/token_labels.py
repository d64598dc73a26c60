"""Weakly supervised token labelling from document-level labels.

A word is a *cue* if it occurs in positive documents far more often than expected by chance, either
alone or pooled with the words that share its stem. A passage duplicated across positive documents
would make all its rare words look like cues, so positive counts include a word only once per
distinct context.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import total
from mortise.llm.arrays import (
    to_list_array,
    ngram_hashes,
    is_in,
    mix_hash,
    offsets_to_sequence_ids,
)
from mortise.llm.tasks import Batches, iter_blocks
from mortise.llm.tokens import RangeHasher, Tokens

STEM_LENGTHS = (3, 4, 5, 6)

_SEQUENCE_WORDS = 16
_MIN_STEM_WORDS = 3
_COUNT_BLOCK_BYTES = 2 * 1024 * 1024


def label_tokens(examples: DataFrame, max_cues: int = 5000) -> DataFrame:
    """Split documents with ``text`` and ``label`` into short sequences with one tag per word.

    Returns each sequence's ``text``, ``tags`` and ``has_cue`` flag. Cues are tagged only in
    documents labelled 1. The same words stay untagged in other documents, so a model can learn how
    reliable each cue is. ``examples`` is read twice, and at most ``max_cues`` cues are sent to the
    tasks.
    """
    cues = _select_top_cues(examples, max_cues)
    schema = "text string, tags array<boolean>, has_cue boolean"
    return examples.mapInArrow(partial(_map_blocks, partial(_sequences, cues)), schema)


def word_and_stem_hashes(tokens: Tokens) -> np.ndarray:
    """Return a row of word hashes, then a row of stem hashes for each of the ``STEM_LENGTHS``."""
    hasher = RangeHasher(tokens.points)
    stem_hashes = [
        hasher(tokens.starts, np.minimum(tokens.starts + length, tokens.ends))
        + np.uint64(length)
        for length in STEM_LENGTHS
    ]
    return np.stack([hasher(tokens.starts, tokens.ends), *stem_hashes]).view(np.int64)


def _select_top_cues(examples: DataFrame, max_cues: int) -> np.ndarray:
    """Return the hashes of the top cue words and stems, by descending log-likelihood ratio."""
    schema = "word long, stems array<long>, context long, label int, documents long"
    frequencies_df = examples.mapInArrow(
        partial(_map_blocks, _count_document_frequencies), schema
    )
    doc_counts = {
        label: total(F.when(F.col("label") == label, F.col("documents")))
        for label in (0, 1)
    }
    context_count = F.count_if(F.col("label") == 1)
    words_df = (
        frequencies_df.groupBy("word", "stems", "context", "label")
        .agg(F.sum("documents").alias("documents"))
        .groupBy("word", "stems")
        .agg(
            F.least(doc_counts[1], context_count).alias("positive"),
            doc_counts[0].alias("negative"),
        )
        .persist()
    )
    try:
        total_positive, total_negative, vocab_size = words_df.agg(
            total(F.col("positive")), total(F.col("negative")), F.count("*")
        ).first()
        # Exclude each stem's most frequent word so that one word alone cannot make the stem a cue.
        stems_df = (
            words_df.select(F.explode("stems").alias("word"), "positive", "negative")
            .groupBy("word")
            .agg(
                (F.sum("positive") - F.max("positive")).alias("rest"),
                F.sum("negative"),
                F.count_if(F.col("positive") > 0).alias("words"),
            )
            .filter(F.col("words") >= _MIN_STEM_WORDS)
        )
        llr = _log_likelihood_ratio(
            (total_positive + 1) / (total_positive + total_negative + 2)
        )
        top_cues_df = (
            words_df.drop("stems")
            .union(stems_df.drop("words"))
            .filter(llr > math.log(vocab_size + 1))
            .orderBy(llr.desc(), "word")
            .limit(max_cues)
        )
        return top_cues_df.toArrow()["word"].to_numpy()
    finally:
        words_df.unpersist()


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Compute the log-likelihood ratio of a cue's positive rate against ``base_rate``.

    The result is null if the rate is closer to ``base_rate`` than to 1.
    """
    positive = F.col("positive")
    negative = F.col("negative")
    rate = F.try_divide(positive, positive + negative)
    negative_term = F.coalesce(negative * F.log((1 - rate) / (1 - base_rate)), F.lit(0))
    return F.when(
        rate >= (1 + base_rate) / 2, positive * F.log(rate / base_rate) + negative_term
    )


def _map_blocks(
    step: Callable[[Tokens, np.ndarray], pa.RecordBatch], batches: Batches
) -> Batches:
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in iter_blocks(batch["text"], _COUNT_BLOCK_BYTES):
            yield step(Tokens(texts), labels[: len(texts)])
            labels = labels[len(texts) :]


def _count_document_frequencies(tokens: Tokens, labels: np.ndarray) -> pa.RecordBatch:
    """Count documents per word and label, grouping positives by the word's first context."""
    hashes = word_and_stem_hashes(tokens)
    doc_indices = offsets_to_sequence_ids(tokens.offsets)
    first_indices = np.unique(
        mix_hash(hashes[0]) + mix_hash(doc_indices, 1), return_index=True
    )[1]
    labels = labels[doc_indices[first_indices]]
    padded_hashes = np.insert(hashes[0], tokens.offsets, 0)
    contexts = (
        ngram_hashes(padded_hashes, 3)[first_indices + doc_indices[first_indices]].view(
            np.int64
        )
        * labels
    )
    group_keys = hashes[0, first_indices] + contexts
    _, unique_indices, counts = np.unique(
        group_keys, return_index=True, return_counts=True
    )
    words = hashes[0, first_indices[unique_indices]]
    stems = hashes[1:, first_indices[unique_indices]]
    stems = to_list_array(
        stems.T.ravel(), np.arange(len(unique_indices) + 1) * len(STEM_LENGTHS)
    )
    return pa.record_batch(
        [words, stems, contexts[unique_indices], labels[unique_indices], counts],
        ["word", "stems", "context", "label", "documents"],
    )


def _sequences(cues: np.ndarray, tokens: Tokens, labels: np.ndarray) -> pa.RecordBatch:
    doc_indices = offsets_to_sequence_ids(tokens.offsets)
    hashes = word_and_stem_hashes(tokens)
    is_cue = is_in(hashes.ravel(), cues).reshape(hashes.shape).any(axis=0)
    positions_in_doc = np.arange(len(tokens)) - tokens.offsets[doc_indices]
    sequence_starts = np.flatnonzero(positions_in_doc % _SEQUENCE_WORDS == 0)
    offsets = np.append(sequence_starts, len(tokens))
    block_text = str(tokens.points, "utf-32-le")
    bounds = zip(
        tokens.starts[sequence_starts].tolist(), tokens.ends[offsets[1:] - 1].tolist()
    )
    return pa.record_batch(
        {
            "text": pa.array(
                [block_text[start:end] for start, end in bounds], pa.string()
            ),
            "tags": to_list_array(
                pa.array(is_cue & (labels[doc_indices] == 1)), offsets
            ),
            "has_cue": np.logical_or.reduceat(is_cue, sequence_starts),
        }
    )

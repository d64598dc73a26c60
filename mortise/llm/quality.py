"""A quality classifier: logistic regression on hashed word n-grams.

Tokens are case-sensitive words and punctuation runs. A word that repeats the previous word is
replaced with a repeat marker, so repetition yields the same features for any word. Each document is
the unit vector of the square roots of its n-gram frequencies, scored with one sparse dot product.

Weights are learned online with FTRL-Proximal (McMahan et al., 2013). Each task trains on its own
partition of the examples, and the resulting weights are averaged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortise.llm.arrays import (
    to_struct_array,
    full_window_mask,
    ngram_hashes,
    hash_to_buckets,
    mix_hash,
    offsets_to_sequence_ids,
    reduce_sequences,
)
from mortise.llm.learning import sigmoid
from mortise.llm.tasks import (
    make_block_udf,
    iter_blocks,
    valid_utf8_text,
    with_struct_fields,
)
from mortise.llm.tokens import Tokens
from mortise.sinks.scratch import materialize

_EXAMPLES_PER_LEARNER = 2500
_REPEAT_MARKER = 1


class SparseRows(NamedTuple):
    """Sparse feature vectors in CSR layout, one row per text."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to ``longest`` tokens into ``2 ** bits`` buckets."""

    longest: int = 2
    bits: int = 20

    def __call__(self, texts: pa.Array) -> SparseRows:
        tokens = Tokens(texts, punctuation="runs", fold_case=False)
        hashes = mix_hash(tokens.hashes())
        text_ids = offsets_to_sequence_ids(tokens.offsets)
        word_indices = np.flatnonzero(tokens.is_word)
        prev, curr = word_indices[:-1], word_indices[1:]
        hashes[
            curr[(hashes[prev] == hashes[curr]) & (text_ids[prev] == text_ids[curr])]
        ] = _REPEAT_MARKER

        keys = []
        for length in range(1, self.longest + 1):
            starts = np.flatnonzero(full_window_mask(tokens.offsets, length))
            buckets = hash_to_buckets(
                ngram_hashes(hashes, length)[starts], self.bits, length
            )
            keys.append(text_ids[starts] << self.bits | buckets)
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = keys >> self.bits
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        values = np.sqrt(counts / reduce_sequences(np.add, counts, offsets)[rows])
        return SparseRows(keys - (rows << self.bits), values, offsets)


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-Proximal optimiser with L1 and L2 regularisation.

    The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. Training runs full
    epochs until it has made at least ``updates`` updates.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.001
    updates: int = 6000

    def fit(
        self,
        rows: list[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        num_features: int,
    ) -> np.ndarray:
        """Learn ``num_features`` weights from rows of distinct feature indices and their values."""
        z, grad_sq_sum = np.zeros((2, num_features))
        rng = np.random.default_rng(0)
        for _ in range(math.ceil(self.updates / len(rows))):
            for row in rng.permutation(len(rows)):
                indices, values = rows[row]
                row_z = z[indices]
                row_grad_sq_sum = grad_sq_sum[indices]
                weights = self._weights(row_z, row_grad_sq_sum)
                gradient = (sigmoid((weights * values).sum()) - labels[row]) * values
                grad_sq_sum[indices] = new_grad_sq_sum = row_grad_sq_sum + gradient**2
                sigma = (
                    np.sqrt(new_grad_sq_sum) - np.sqrt(row_grad_sq_sum)
                ) / self.alpha
                z[indices] = row_z + gradient - sigma * weights
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per bucket of ``hashing``, followed by the bias."""

    hashing: NgramHasher
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.StructArray:
        indices, values, offsets = self.hashing(texts)
        dot_products = reduce_sequences(np.add, self.weights[indices] * values, offsets)
        return to_struct_array(score=sigmoid(dot_products + self.weights[-1]))


def fit_quality(
    examples: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    optimiser: FtrlOptimiser = FtrlOptimiser(),
) -> QualityModel:
    """Train a quality model on the ``text`` and ``label`` columns of ``examples``.

    See :func:`mortise.llm.learning.sample_labelled_documents` for the input format. The result does
    not depend on row order. With no examples, every score is 0.5.
    """
    bias_index = 1 << hasher.bits

    def fit_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by([("text", "ascending"), ("label", "ascending")])
        rows = [
            (np.append(indices[start:end], bias_index), np.append(values[start:end], 1))
            for indices, values, offsets in map(
                hasher, iter_blocks(partition["text"].combine_chunks())
            )
            for start, end in pairwise(offsets)
        ]
        weights = optimiser.fit(rows, partition["label"].to_numpy(), bias_index + 1)
        return pa.table(
            {"slot": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    examples = materialize(examples.select("text", "label"))
    num_learners = max(1, math.ceil(examples.count() / _EXAMPLES_PER_LEARNER))
    avg_weights = (
        examples.withColumn(
            "learner", F.pmod(F.xxhash64("text"), F.lit(num_learners)).cast("int")
        )
        .repartitionById(num_learners, "learner")
        .groupBy("learner")
        .applyInArrow(fit_partition, "slot long, weight double")
        .groupBy("slot")
        .agg((F.sum("weight") / num_learners).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(bias_index + 1, np.float32)
    weights[avg_weights["slot"].to_numpy()] = avg_weights["weight"].to_numpy()
    return QualityModel(hasher, weights)


def score_quality(
    documents: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column from 0 to 1 with the model's predicted probability of label 1.

    The score depends only on the text, which is not truncated. Null or empty texts are scored from
    the bias alone. Rows are scored independently, so duplicates get the same score and empty input
    gives empty output. Other columns are preserved, but an existing ``score`` column is replaced.
    """
    return with_struct_fields(
        documents,
        make_block_udf(model.score, "score double")(valid_utf8_text(text_col)),
    )

"""Shared training utilities: sampling labelled examples and L-BFGS optimisation."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortise.functions.columns import column
from mortise.llm.arrays import (
    to_list_array,
    to_struct_array,
    ngram_hashes,
    mix_hash,
    reduce_sequences,
)
from mortise.llm.tasks import make_block_udf, bounded_sample, valid_utf8_text
from mortise.llm.tokens import Tokens

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

MAX_EXAMPLES = 20_000
_SKETCH_HASHES, _SKETCH_WORDS = 8, 3


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return distinct ``text`` and ``label`` (0 or 1) rows for up to ``max_examples`` labelled ids.

    Null ids and labels other than 0 and 1 are ignored, and an id with both labels counts as 1.
    The sampled ids are broadcast, so the corpus is scanned once and never shuffled.
    """
    label = column(label_col).cast("int")
    labels_df = labels.filter(column(id_col).isNotNull() & label.isin(0, 1))
    labels_df = labels_df.groupBy(column(id_col).alias("id")).agg(
        F.max(label).alias("label")
    )
    texts_df = documents.select(
        column(id_col).alias("id"), valid_utf8_text(text_col).alias("text")
    )
    sampled_df = F.broadcast(bounded_sample(labels_df, max_examples, "id"))
    return texts_df.join(sampled_df, "id").select("text", "label").distinct()


def deduplicate_examples(sample: DataFrame, max_rows: int = MAX_EXAMPLES) -> DataFrame:
    """Sample up to ``max_rows`` labelled texts and remove near-duplicates within each label.

    Without this, a heavily duplicated document would dominate training. A row is dropped if most of
    its MinHash values appear in earlier rows. The row limit makes it safe to compare the signatures
    on the driver.
    """

    def compute_minhash(texts: pa.Array) -> pa.StructArray:
        tokens = Tokens(texts)
        pad_idx = np.repeat(tokens.offsets, _SKETCH_WORDS - 1)
        ngrams = ngram_hashes(
            np.insert(mix_hash(tokens.hashes()), pad_idx, 0), _SKETCH_WORDS
        )
        offsets = tokens.offsets + np.arange(len(tokens.offsets)) * (_SKETCH_WORDS - 1)
        minima = [
            reduce_sequences(np.minimum, mix_hash(ngrams, seed), offsets)
            for seed in range(_SKETCH_HASHES)
        ]
        values = np.column_stack(minima).ravel().view(np.int64)
        return to_struct_array(
            values=to_list_array(values, np.arange(len(texts) + 1) * _SKETCH_HASHES)
        )

    key = F.xxhash64("text", "label")
    values = make_block_udf(compute_minhash, "values array<long>")(F.col("text"))[
        "values"
    ]
    minhash_df = sample.select(key, "label", values).toDF("key", "label", "values")
    table = bounded_sample(minhash_df, max_rows, "key").toArrow().sort_by("key")
    signatures = (
        table["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _SKETCH_HASHES)
    )
    unseen_counts = np.zeros(len(table), int)
    for hashes in signatures.T:
        unseen_counts[
            np.unique(hashes ^ table["label"].to_numpy(), return_index=True)[1]
        ] += 1
    deduped_keys = table.select(["key"]).filter(2 * unseen_counts >= _SKETCH_HASHES)
    deduped_keys = sample.sparkSession.createDataFrame(
        deduped_keys.combine_chunks(), "key long"
    )
    return sample.join(F.broadcast(deduped_keys), key == F.col("key"), "left_semi")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise_lbfgs(
    loss: Objective, prior: np.ndarray, l2: float, iterations: int = 60
) -> np.ndarray:
    """Return weights that minimise a convex loss plus an L2 penalty around ``prior``, by L-BFGS."""

    def regularised_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(weights)
        delta = weights - prior
        return value + l2 / 2 * _dot(delta, delta), gradient + l2 * delta

    weights, history = prior, deque(maxlen=8)
    value, gradient = regularised_loss(weights)
    for _ in range(iterations):
        step = -_apply_inverse_hessian(gradient, history)
        if -_dot(step, gradient) < 1e-5 * max(abs(value), 1):
            break
        for _ in range(40):
            next_value, next_gradient = regularised_loss(weights + step)
            if next_value <= value + 1e-4 * _dot(step, gradient):
                break
            step = step / 2
        else:
            break
        history.append((step, next_gradient - gradient))
        weights, value, gradient = weights + step, next_value, next_gradient
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / max(np.sqrt(_dot(gradient, gradient)), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - _dot(grad_diff, direction) / _dot(step, grad_diff)
        ) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product whose rounding does not depend on the number of threads."""
    return float(np.einsum("i,i", a.ravel(), b.ravel()))

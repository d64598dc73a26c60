"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each word using the word itself, its stems and the previous word as features.
Forward-backward gives each word's marginal probability of being toxic. Runs of high-probability
words form the toxic spans, and a logistic regression on the sum of squares, density and maximum of
the marginals gives the document score.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortise.llm.arrays import (
    to_list_array,
    to_struct_array,
    hash_to_buckets,
    offsets_of,
    reduce_sequences,
    find_true_runs,
)
from mortise.llm.chain_crf import ChainCrf
from mortise.llm.learning import (
    MAX_EXAMPLES,
    minimise_lbfgs,
    sigmoid,
    deduplicate_examples,
)
from mortise.llm.tasks import (
    make_block_udf,
    bounded_sample,
    valid_utf8_text,
    with_struct_fields,
)
from mortise.llm.token_labels import label_tokens, word_and_stem_hashes
from mortise.llm.tokens import Tokens
from mortise.sinks.scratch import materialize, release

MAX_SEQUENCES = 16_000

_FEATURE_BITS = 20
_SCHEMA = "score double, toxic_spans array<struct<start: long, end: long, probability: double>>"
# Prior weights for the intercept, maximum, sum of squares, density and length features.
_PRIOR_AGGREGATION = (-4.0, 4.0, 2.0, 0.0, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF word tagger and the weights that aggregate its marginals into a document score."""

    tagger: ChainCrf
    aggregation: tuple[float, ...] = _PRIOR_AGGREGATION

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``score`` and ``toxic_spans`` of each text."""
        tokens = Tokens(texts)
        marginals = self.tagger.marginals(_features(tokens), tokens.offsets)
        scores = sigmoid(
            (_pool_marginals(marginals, tokens.offsets) * self.aggregation).sum(axis=1)
        )

        is_toxic = marginals >= 0.5
        run_starts, run_ends = find_true_runs(is_toxic, tokens.offsets)
        span_offsets = np.searchsorted(run_starts, tokens.offsets)
        text_starts = np.repeat(tokens.origins[:-1], np.diff(span_offsets))
        spans = to_struct_array(
            start=tokens.starts[run_starts] - text_starts,
            end=tokens.ends[run_ends - 1] - text_starts,
            probability=reduce_sequences(
                np.maximum, marginals[is_toxic], offsets_of(run_ends - run_starts)
            ),
        )
        return to_struct_array(
            score=scores, toxic_spans=to_list_array(spans, span_offsets)
        )


def fit_toxic_tokens(
    sequences: DataFrame, max_sequences: int = MAX_SEQUENCES
) -> ToxicityModel:
    """Train the tagger on up to ``max_sequences`` short texts with word-level labels.

    ``tags`` holds one label per word of ``text``, where words are runs of letters and digits.
    Rows with a null in either column are dropped, and null elements of ``tags`` count as false.
    """
    valid_df = sequences.select("text", "tags").dropna()
    sample = bounded_sample(valid_df, max_sequences, "text", "tags").toArrow()
    tokens = Tokens(sample["text"].combine_chunks())
    if not np.array_equal(
        np.diff(tokens.offsets), pc.list_value_length(sample["tags"])
    ):
        raise ValueError("every sequence needs exactly one tag per word")
    tags = pc.list_flatten(sample["tags"]).fill_null(False).to_numpy()
    tagger = ChainCrf.fit(
        _features(tokens), tags, tokens.offsets, 1 << _FEATURE_BITS, l2=0.5
    )
    return ToxicityModel(tagger)


def fit_toxicity(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_sequences: int = MAX_SEQUENCES,
) -> ToxicityModel:
    """Train a toxicity model on up to ``max_examples`` labelled documents.

    ``examples`` is the output of :func:`mortise.llm.learning.sample_labelled_documents`. Word
    labels come from :func:`mortise.llm.token_labels.label_tokens`. Up to half of ``max_sequences``
    are sampled from sequences that contain a cue word. If there are no toxic examples, every score
    is close to zero.
    """
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    materialized_df = materialize(
        examples.select("text", "label").repartition(num_cores, "text", "label")
    )
    examples = deduplicate_examples(materialized_df, max_examples)
    sequences = materialize(label_tokens(examples))
    with_cue_df, without_cue_df = (
        bounded_sample(
            sequences.filter(condition), max_sequences // 2, "text", "tags"
        ).distinct()
        for condition in (F.col("has_cue"), ~F.col("has_cue"))
    )
    train_df = materialize(with_cue_df.union(without_cue_df))
    model = fit_toxic_tokens(train_df, max_sequences)
    model = replace(model, aggregation=_fit_aggregation(model.tagger, examples))
    release(materialized_df, sequences, train_df)
    return model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_spans`` (code point offsets, end exclusive) columns.

    Scoring uses only the text, without truncation. Null text is treated as empty and gets a low
    score and no spans. Rows are scored independently, so duplicates get the same score and empty
    input gives an empty result. Existing ``score`` and ``toxic_spans`` columns are replaced, and
    all others are preserved.
    """
    return with_struct_fields(documents, _toxicity_column(model, text_col))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose :func:`score_toxicity` score is below ``threshold``, preserving columns."""
    return documents.filter(_toxicity_column(model, text_col)["score"] < threshold)


def _toxicity_column(model: ToxicityModel, text_col: str) -> Column:
    return make_block_udf(model.assess, _SCHEMA)(valid_utf8_text(text_col))


def _features(tokens: Tokens) -> np.ndarray:
    hashes = word_and_stem_hashes(tokens)
    previous_word_hashes = np.append(0, hashes[0])
    previous_word_hashes[tokens.offsets] = 0
    feature_rows = [*hashes, previous_word_hashes[:-1]]
    return np.stack(
        [
            hash_to_buckets(row, _FEATURE_BITS, seed)
            for seed, row in enumerate(feature_rows)
        ]
    )


def _pool_marginals(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pool word marginals into one feature row per document.

    Marginals are squared so that many small probabilities in a long text do not inflate the sum.
    """
    word_counts = np.diff(offsets)
    sum_squares = reduce_sequences(np.add, marginals**2, offsets)
    max_marginal = reduce_sequences(np.maximum, marginals, offsets)
    density = 100 * sum_squares / np.maximum(word_counts, 1)
    return np.column_stack(
        [
            np.ones(len(word_counts)),
            max_marginal,
            *np.log1p([sum_squares, density, word_counts / 100]),
        ]
    )


def _fit_aggregation(tagger: ChainCrf, examples: DataFrame) -> tuple[float, ...]:
    num_features = len(_PRIOR_AGGREGATION)

    def extract_features(texts: pa.Array) -> pa.StructArray:
        tokens = Tokens(texts)
        pooled = _pool_marginals(
            tagger.marginals(_features(tokens), tokens.offsets), tokens.offsets
        )
        return to_struct_array(
            summary=to_list_array(
                pooled.ravel(), np.arange(len(pooled) + 1) * num_features
            )
        )

    features_col = make_block_udf(extract_features, "summary array<double>")(
        F.col("text")
    )["summary"]
    train_table = examples.select(
        F.array_append(features_col, F.col("label").cast("double"))
    ).toArrow()
    rows = pc.list_flatten(train_table[0]).to_numpy().reshape(-1, num_features + 1)
    rows = rows[np.lexsort(rows.T)]
    features, labels = rows[:, :-1], rows[:, -1]

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = (features * weights).sum(axis=1)
        loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
        return loss, (features.T * (sigmoid(log_odds) - labels)).sum(axis=1)

    return tuple(
        minimise_lbfgs(
            compute_loss_and_gradient, np.array(_PRIOR_AGGREGATION), l2=0.2
        ).tolist()
    )

"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

The score of a tag sequence is the sum of ``scores[t]`` over its positive tokens, plus
``transition`` for each pair of adjacent positive tokens; with two tags, any transition matrix can
be written that way. The forward and backward messages are then scalars (the odds of the positive
tag), each a linear fractional transformation of the previous one. These transformations compose, so
a parallel scan replaces the loop over tokens.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from mortise.llm.learning import minimise_lbfgs

_MAX_LOG_ODDS = 50.0
_PRIOR_BIAS = -6.0


class Posterior(NamedTuple):
    """Per-token marginals, the expected number of adjacent positive pairs, and log Z."""

    marginals: np.ndarray
    tagged_pairs: float
    log_partition: float


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with one weight per feature bucket, plus shared bias and transition weights."""

    weights: np.ndarray
    bias: float
    transition: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        num_buckets: int,
        l2: float,
    ) -> ChainCrf:
        """Maximise the likelihood of ``tags``. ``features`` has a column of buckets per token."""
        used_buckets, param_idx = np.unique(features, return_inverse=True)
        tagged_pairs = np.count_nonzero(
            tags[1:] & tags[:-1] & _continuation_mask(offsets)[1:-1]
        )

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            bias, transition = params[-2:]
            scores = params[param_idx].sum(axis=0) + bias
            posterior = forward_backward(scores, transition, offsets)
            residuals = posterior.marginals - tags
            gradient = sum(
                np.bincount(row, residuals, len(params)) for row in param_idx
            ).astype(float)
            gradient[-2:] = residuals.sum(), posterior.tagged_pairs - tagged_pairs
            gold_score = (
                np.minimum(scores[tags], _MAX_LOG_ODDS).sum()
                + transition * tagged_pairs
            )
            return posterior.log_partition - gold_score, gradient

        fitted_params = minimise_lbfgs(
            loss_and_gradient,
            np.append(np.zeros(len(used_buckets)), [_PRIOR_BIAS, 0]),
            l2,
        )
        weights = np.zeros(num_buckets, np.float32)
        weights[used_buckets] = fitted_params[:-2]
        return cls(weights, *fitted_params[-2:].tolist())

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's probability of the positive tag, given its whole sequence."""
        scores = self.weights[features].sum(axis=0, dtype=float) + self.bias
        return forward_backward(scores, self.transition, offsets).marginals


def forward_backward(
    scores: np.ndarray, transition: float, offsets: np.ndarray
) -> Posterior:
    """Compute the posterior of the sequences delimited by ``offsets``."""
    odds = np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    is_continuation = _continuation_mask(offsets)
    # A pairwise potential of 1 makes a token independent of the previous one at a sequence start.
    potentials = np.where(is_continuation, np.exp(transition), 1.0)
    forward = _scan_recurrence(odds * potentials[:-1], odds, np.ones(len(odds)))
    backward = _scan_recurrence(
        (odds * potentials[1:])[::-1], odds[::-1], np.ones(len(odds))
    )[::-1]

    posterior_odds = forward * backward / odds
    pair_weights = forward[:-1] * potentials[1:-1] * backward[1:]
    pair_marginals = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    return Posterior(
        posterior_odds / (1 + posterior_odds),
        pair_marginals[is_continuation[1:-1]].sum(),
        np.log1p(forward).sum(),
    )


def _continuation_mask(offsets: np.ndarray) -> np.ndarray:
    """Flag the tokens that continue the previous token's sequence, with a trailing False."""
    mask = np.ones(offsets[-1] + 1, bool)
    mask[offsets] = False
    return mask


def _scan_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)``, starting from zero."""
    if len(a) <= 1:
        return b
    (a1, b1, c1), (a2, b2, c2) = (
        [x[idx] for x in (a, b, c)] for idx in np.s_[:-1:2, 1::2]
    )
    scale = 1 / (c2 * b1 + 1)
    x = np.empty(len(a))
    x[1::2] = _scan_recurrence(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    x_prev = np.append(0, x[1:-1:2])
    x[::2] = (a[::2] * x_prev + b[::2]) / (c[::2] * x_prev + 1)
    return x

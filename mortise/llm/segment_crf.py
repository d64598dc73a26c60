"""A semi-Markov conditional random field for sparse entities (Sarawagi and Cohen, 2004).

A segmentation is a set of non-overlapping typed segments, and its score is the sum of the segment
scores. Tokens outside any segment score zero. Segments are scored from span-level features, so a
single dynamic programming pass predicts boundaries and types jointly.

Positions index the boundaries between tokens. Concatenated sequences must not share a position.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from mortise.llm.arrays import offsets_to_sequence_ids
from mortise.llm.learning import minimise_lbfgs

# Added to every segment score, so a span with only unseen features is not predicted as an entity.
_PRIOR_BIAS = -6.0
_MIN_FEATURE_COUNT = 3


class Segments(NamedTuple):
    """Candidate segments. Column ``i`` of ``features`` has the feature indices of segment ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class SegmentCrf:
    """A semi-Markov CRF with one weight per feature index and entity type."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        segments: Segments,
        labels: np.ndarray,
        offsets: np.ndarray,
        num_features: int,
        l2: float,
    ) -> SegmentCrf:
        """Maximise the likelihood of the gold segments marked in ``labels[type, segment]``."""
        # Rare features seen only in non-entities are not learned. They all map to one final row.
        is_used = (
            np.bincount(segments.features.ravel(), minlength=num_features)
            >= _MIN_FEATURE_COUNT
        )
        is_used[segments.features[:, labels.any(axis=0)]] = True
        num_used = np.count_nonzero(is_used)
        feature_ids = np.where(is_used, np.cumsum(is_used) - 1, num_used)[
            segments.features
        ]
        lattice = Lattice(segments.starts, segments.ends, offsets)

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            scores = _score_segments(weights, feature_ids)
            marginals, log_partition = lattice.posterior(scores)
            gradient = np.zeros_like(weights)
            for kind, errors in enumerate(marginals - labels):
                # Most candidates soon have near-zero probability and add nothing to the gradient.
                active = np.flatnonzero(np.abs(errors) > 1e-6)
                rows = feature_ids.take(active, axis=1).ravel()
                row_errors = np.tile(errors[active], len(feature_ids))
                gradient[:num_used, kind] = np.bincount(rows, row_errors, num_used + 1)[
                    :num_used
                ]
            return log_partition - scores[labels].sum(), gradient

        weights = np.zeros((num_features, len(labels)), np.float32)
        weights[is_used] = minimise_lbfgs(
            loss_and_gradient, np.zeros((num_used + 1, len(labels))), l2, iterations=30
        )[:-1]
        return cls(weights)

    def decode(
        self, batches: Iterable[Segments]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, ends and types of the best segmentation across all batches.

        Segments without a positive score are pruned, since they cannot improve the total.
        """
        candidates = []
        for segments in batches:
            scores = _score_segments(self.weights, segments.features)
            is_positive = scores.max(axis=0) > 0
            candidates.append(
                (
                    segments.starts[is_positive],
                    segments.ends[is_positive],
                    scores[:, is_positive],
                )
            )
        starts, ends, scores = map(np.hstack, zip(*candidates))
        selected = viterbi_decode(starts, ends, scores.max(axis=0))
        return starts[selected], ends[selected], scores[:, selected].argmax(axis=0)


class Lattice:
    """Forward-backward over segmentations, vectorised across sequences one position at a time."""

    def __init__(
        self, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._starts = starts
        self._ends = ends
        self._offsets = offsets
        sequence_ids = offsets_to_sequence_ids(offsets)
        self._sequences = sequence_ids[starts]
        timesteps = np.arange(offsets[-1]) - offsets[sequence_ids]
        self._steps = [
            (np.flatnonzero(timesteps == t), np.flatnonzero(timesteps[ends] == t))
            for t in range(1, timesteps.max(initial=0) + 1)
        ]

    def posterior(self, scores: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the marginals per type and segment, and log Z summed over all sequences."""
        starts, ends = self._starts, self._ends
        max_scores = scores.max(axis=0)
        exp_scores = np.exp(scores - max_scores)
        log_potentials = max_scores + np.log(exp_scores.sum(axis=0))

        forward, backward = np.zeros((2, self._offsets[-1]))
        for positions, incoming in self._steps:
            forward[positions] = forward[positions - 1]
            np.logaddexp.at(
                forward,
                ends[incoming],
                forward[starts[incoming]] + log_potentials[incoming],
            )
        backward[:] = -np.inf
        backward[self._offsets[1:] - 1] = 0
        for positions, incoming in reversed(self._steps):
            backward[positions - 1] = np.logaddexp(
                backward[positions - 1], backward[positions]
            )
            np.logaddexp.at(
                backward,
                starts[incoming],
                backward[ends[incoming]] + log_potentials[incoming],
            )

        log_partitions = forward[self._offsets[1:] - 1]
        log_outside = forward[starts] + backward[ends] - log_partitions[self._sequences]
        return exp_scores * np.exp(log_outside + max_scores), log_partitions.sum()


def viterbi_decode(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the indices of the non-overlapping segments with the highest total score, in order."""
    order = np.lexsort((starts, ends))
    predecessors = np.searchsorted(ends[order], starts[order], side="right").tolist()
    best_scores = [0.0]
    for predecessor, score in zip(predecessors, scores[order].tolist()):
        best_scores.append(max(best_scores[-1], best_scores[predecessor] + score))

    selected, remaining = [], len(order)
    while remaining:
        if best_scores[remaining] > best_scores[remaining - 1]:
            selected.append(remaining - 1)
            remaining = predecessors[remaining - 1]
        else:
            remaining -= 1
    return order[selected[::-1]]


def _score_segments(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    scores = sum(weights.take(indices, axis=0) for indices in features)
    return np.ascontiguousarray(scores.T) + _PRIOR_BIAS

"""Candidate generation and span-level feature extraction for PII detection."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa

from mortise.llm.arrays import (
    hash_to_buckets,
    mix_hash,
    offsets_of,
    offsets_to_sequence_ids,
    concat_ranges,
)
from mortise.llm.segment_crf import Segments
from mortise.llm.tokens import RangeHasher, Tokens

FEATURE_BITS = 18
MAX_ENTITY_TOKENS = 16
# Prefilter: a text that does not match this pattern has no candidates.
CANDIDATE_PATTERN = r"(?i)[0-9@]|dot|[\[(]\s*at"

_MIN_DIGITS = 4
_START_BATCH_SIZE = 8192
# Type of separator between a token and the previous one. Entities never cross a break.
_TOUCHING, _SPACE, _BREAK = range(3)
# Punctuation uses its code point as its shape ID. Other shape IDs start above the Unicode range.
_NUMBER, _WORD, _AT, _DOT, _NOTHING = range(0x110000, 0x110005)


class CandidateSpans:
    """Candidate PII spans in a batch of texts.

    A candidate has at most ``MAX_ENTITY_TOKENS`` tokens on one line. It contains at least four
    digits, an at sign, or a spelled-out "at" or "dot" as used in obfuscated addresses.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.tokens = tokens = Tokens(texts, punctuation="characters")
        self.owners = offsets_to_sequence_ids(tokens.offsets)
        self._lengths = tokens.ends - tokens.starts
        self._initials = tokens.points[tokens.starts].astype(np.int64)
        self._words = tokens.hashes()
        self._read_digits()
        self._read_shapes()

    def segments(self) -> Iterator[Segments]:
        """Yield batches of candidates as token ranges with their features."""
        can_start = self.tokens.is_word | np.isin(self._initials, [ord("+"), ord("(")])
        start_tokens = np.flatnonzero(can_start)
        breaks = np.flatnonzero(self._gaps == _BREAK)
        next_break = breaks[np.searchsorted(breaks, start_tokens, side="right")]
        max_ends = np.minimum(next_break, start_tokens + MAX_ENTITY_TOKENS)
        has_indicator = self._has_sign(start_tokens, max_ends)
        start_tokens = start_tokens[has_indicator]
        max_ends = max_ends[has_indicator]
        for batch_start in range(0, len(start_tokens) + 1, _START_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _START_BATCH_SIZE)
            counts = max_ends[batch] - start_tokens[batch]
            starts = np.repeat(start_tokens[batch], counts)
            ends = concat_ranges(start_tokens[batch] + 1, counts)
            is_candidate = self.tokens.is_word[ends - 1] & self._has_sign(starts, ends)
            starts = starts[is_candidate]
            ends = ends[is_candidate]
            yield Segments(starts, ends, self._features(starts, ends))

    def _read_digits(self) -> None:
        """Compute prefix sums for any span's digit count, Luhn checksum and large-number count."""
        tokens = self.tokens
        values = tokens.points - np.uint32(ord("0"))
        digit_indices = np.flatnonzero(values < 10)
        digit_counts = np.searchsorted(digit_indices, tokens.ends) - np.searchsorted(
            digit_indices, tokens.starts
        )
        self._is_number = digit_counts == self._lengths
        self._digits = offsets_of(digit_counts * self._is_number)

        digits = values[
            concat_ranges(tokens.starts[self._is_number], digit_counts[self._is_number])
        ]
        doubled = 2 * digits % 10 + digits // 5
        parity = np.arange(len(digits)) % 2
        self._luhn = np.stack(
            [offsets_of(np.where(parity == n, doubled, digits)) for n in (0, 1)]
        )
        leading = sum(
            10 ** (2 - n) * values.take(tokens.starts + n, mode="clip")
            for n in range(3)
        )
        is_large = (self._lengths > 3) | ((self._lengths == 3) & (leading > 255))
        self._large_numbers = offsets_of(self._is_number & is_large)

    def _read_shapes(self) -> None:
        tokens = self.tokens
        at_hash, dot_hash = Tokens(pa.array(["at dot"])).hashes()
        self._shapes = np.select(
            [
                self._is_number,
                self._words == at_hash,
                self._words == dot_hash,
                tokens.is_word,
            ],
            [_NUMBER, _AT, _DOT, _WORD],
            self._initials,
        ).astype(np.int64)
        self._sized = self._shapes + (
            np.minimum(self._lengths, 20) * self._is_number << 24
        )

        distances = tokens.starts[1:] - tokens.ends[:-1]
        is_space = (distances == 1) & (tokens.points[tokens.ends[:-1]] == ord(" "))
        self._gaps = np.full(len(tokens) + 1, _BREAK)
        self._gaps[1:-1] = np.select(
            [distances == 0, is_space], [_TOUCHING, _SPACE], _BREAK
        )
        self._gaps[tokens.offsets] = _BREAK
        self._patterns = [
            RangeHasher(mix_hash(row))
            for row in (self._shapes, self._sized, self._gaps)
        ]

        is_bracketed = np.isin(np.roll(self._shapes, 1), [ord("["), ord("(")])
        is_at = np.isin(self._shapes, [_AT, ord("@")])
        is_dot = np.isin(self._shapes, [_DOT, ord(".")])
        is_indicator = np.isin(self._shapes, [_DOT, ord("@")]) | (is_at & is_bracketed)
        self._signs, self._ats, self._dots = map(
            offsets_of, (is_indicator, is_at, is_dot)
        )
        self._plain_words = offsets_of(self._shapes == _WORD)

    def _has_sign(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        has_digits = self._digits[ends] - self._digits[starts] >= _MIN_DIGITS
        return has_digits | (self._signs[ends] > self._signs[starts])

    def _neighbours(
        self, boundary_tokens: np.ndarray, direction: int
    ) -> tuple[np.ndarray, ...]:
        """Return the context in ``direction``: next shape, next two shapes and nearest word."""
        shapes, words, is_reachable = [], [], True
        for distance in (1, 2):
            indices = boundary_tokens + distance * direction
            gaps = self._gaps.take(indices + (direction < 0), mode="clip")
            is_reachable = is_reachable & (gaps != _BREAK)
            shape = self._shapes.take(indices, mode="clip") * 4 + gaps
            shapes.append(np.where(is_reachable, shape, _NOTHING))
            is_word = is_reachable & self.tokens.is_word.take(indices, mode="clip")
            words.append(self._words.take(indices, mode="clip") * is_word)
        return shapes[0], _combine_hashes(*shapes), np.where(words[0], *words)

    def _features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        def count_in_span(prefix_sums: np.ndarray, max_count: int) -> np.ndarray:
            return np.minimum(prefix_sums[ends] - prefix_sums[starts], max_count)

        hash_shapes, hash_sizes, hash_gaps = self._patterns
        span_shape = _combine_hashes(
            hash_shapes(starts, ends), hash_gaps(starts + 1, ends)
        )
        num_digits = count_in_span(self._digits, 24)
        num_words = count_in_span(self._plain_words, 6)
        parity = self._digits[ends] % 2
        checksum = (
            self._luhn[parity, self._digits[ends]]
            - self._luhn[parity, self._digits[starts]]
        )
        passes_luhn = (checksum % 10 == 0) & (num_digits >= 12)
        left_shape, left_bigram, left_word = self._neighbours(starts, -1)
        right_shape, right_bigram, _ = self._neighbours(ends - 1, 1)
        features = [
            span_shape,
            _combine_hashes(span_shape, hash_sizes(starts, ends)),
            _combine_hashes(
                span_shape,
                hash_sizes(starts, ends),
                passes_luhn,
                self._initials[starts] == ord("0"),
            ),
            _combine_hashes(span_shape, count_in_span(self._large_numbers, 1)),
            _combine_hashes(num_digits, num_words > 0),
            _combine_hashes(num_digits, num_words > 0, passes_luhn),
            _combine_hashes(
                count_in_span(self._ats, 2), count_in_span(self._dots, 4), num_words
            ),
            _combine_hashes(self._shapes[starts], left_shape),
            _combine_hashes(self._shapes[ends - 1], right_shape),
            left_bigram,
            right_bigram,
            left_word,
            np.where(self._is_number[ends - 1], 0, self._words[ends - 1]),
        ]
        return np.stack(
            [
                hash_to_buckets(feature, FEATURE_BITS, i)
                for i, feature in enumerate(features)
            ]
        )


def _combine_hashes(*values: np.ndarray) -> np.ndarray:
    """Combine the arrays element-wise into a single array of hashes."""
    return reduce(lambda acc, value: mix_hash(acc) + value.astype(np.uint64), values)

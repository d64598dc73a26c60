"""Vectorized word and punctuation tokenization that avoids creating a Python object per token."""

from __future__ import annotations

import unicodedata
from typing import Literal

import numpy as np
import pyarrow as pa

from mortise.llm.arrays import to_code_points

_SPACE, _WORD, _MARK = range(3)
# Any odd number works as the polynomial hash base, since it is invertible modulo 2**64.
_HASH_BASE = 0xD1342543DE82EF95


class Tokens:
    """Tokens for a block of texts, stored in flat arrays.

    A word is a run of letters, digits and combining marks. Other non-whitespace characters are
    dropped, emitted as one token per run, or emitted individually, depending on ``punctuation``.

    ``starts`` and ``ends`` index into ``points``, the code points of the concatenated texts.
    Text ``i`` starts at code point ``origins[i]`` and at token ``offsets[i]``.
    """

    def __init__(
        self,
        texts: pa.Array,
        *,
        punctuation: Literal["none", "runs", "characters"] = "none",
        fold_case: bool = True,
    ) -> None:
        code_points, self.origins = to_code_points(texts)
        code_points = code_points.astype(np.intp)
        char_classes, lowercase_table = _build_character_tables(code_points)
        char_classes = char_classes[code_points]
        self.points = (
            lowercase_table[code_points] if fold_case else code_points.astype(np.uint32)
        )

        in_token = (
            char_classes == _WORD if punctuation == "none" else char_classes != _SPACE
        )
        is_continuation = np.zeros(len(code_points) + 1, bool)
        is_continuation[1:-1] = char_classes[1:] == char_classes[:-1]
        if punctuation == "characters":
            is_continuation[:-1] &= char_classes != _MARK
        is_continuation[self.origins] = False
        self.starts = np.flatnonzero(in_token & ~is_continuation[:-1])
        self.ends = np.flatnonzero(in_token & ~is_continuation[1:]) + 1
        self.is_word = char_classes[self.starts] == _WORD
        self.offsets = np.searchsorted(self.starts, self.origins)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return RangeHasher(self.points)(self.starts, self.ends)

    def strings(self, text_index: int) -> list[str]:
        """Return the tokens of the text at ``text_index`` as strings."""
        text_start = self.origins[text_index]
        token_slice = slice(*self.offsets[text_index : text_index + 2])
        text = str(self.points[text_start : self.origins[text_index + 1]], "utf-32-le")
        starts, ends = (
            (positions[token_slice] - text_start).tolist()
            for positions in (self.starts, self.ends)
        )
        return [text[start:end] for start, end in zip(starts, ends)]


class RangeHasher:
    """Polynomial hash of any array range in constant time. Equal contents have equal hashes."""

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, self._powers[:-1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._rewind = np.uint64(pow(_HASH_BASE, -len(values), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            (self._sums[ends] - self._sums[starts])
            * self._powers[-1 - starts]
            * self._rewind
        )


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase lookup tables for the given code points."""
    counts = np.bincount(code_points)
    class_table = np.zeros(len(counts), np.int8)
    lowercase_table = np.zeros(len(counts), np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        character = chr(code_point)
        if not character.isspace():
            class_table[code_point] = (
                _WORD if unicodedata.category(character)[0] in "LMN" else _MARK
            )
        lowercase_table[code_point] = ord(character.lower()[0])
    return class_table, lowercase_table

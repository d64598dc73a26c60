"""Batch tokenization with a character offset mapping for every token."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders, pre_tokenizers

from mortise.llm.arrays import flat_bytes, offsets_of, reduce_sequences
from mortise.llm.bpe import BytePairCodec, UnsupportedTokenizerError


class TokensWithOffsets(NamedTuple):
    """Tokens for a block of texts, in flat arrays. Text ``i`` starts at token ``offsets[i]``.

    ``starts`` and ``ends`` are code point offsets into the concatenated texts.
    """

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def make_offset_encoder(
    tokenizer: Tokenizer,
) -> Callable[[pa.Array], TokensWithOffsets]:
    """Create a function that encodes non-null Arrow strings to token ids and offsets.

    Byte-level BPE is lossless, so offsets are cumulative sums of token lengths and a whole block
    can be encoded at once. Other tokenizers fall back to their own offset tracking, one text at a
    time.
    """
    if _is_lossless_byte_level(tokenizer):
        try:
            return _ByteLevelOffsetEncoder(BytePairCodec(tokenizer))
        except UnsupportedTokenizerError:
            pass
    return partial(_encode_with_tokenizer_offsets, tokenizer)


def text_start_offsets(texts: pa.Array) -> np.ndarray:
    """Return the code point offset at which each text starts in the concatenated texts."""
    return offsets_of(pc.utf8_length(texts).to_numpy())[:-1]


class _ByteLevelOffsetEncoder:
    def __init__(self, codec: BytePairCodec) -> None:
        self._codec = codec
        token_bytes, offsets = flat_bytes(codec.spellings.fill_null(b"?"))
        is_char_start = token_bytes & 0xC0 != 0x80
        self._begun = reduce_sequences(np.add, is_char_start.astype(np.int32), offsets)
        # A token that starts with a UTF-8 continuation byte shares a character with the previous one.
        self._touched = self._begun + ~is_char_start[offsets[:-1]]

    def __call__(self, texts: pa.Array) -> TokensWithOffsets:
        ids, offsets = self._codec.encode(texts)
        ends = np.cumsum(self._begun.take(ids), dtype=np.int64)
        return TokensWithOffsets(ids, ends - self._touched.take(ids), ends, offsets)


def _encode_with_tokenizer_offsets(
    tokenizer: Tokenizer, texts: pa.Array
) -> TokensWithOffsets:
    encodings = [
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    ]
    token_counts = np.fromiter(map(len, encodings), np.int64)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
    )
    spans = np.fromiter(
        chain.from_iterable(encoding.offsets for encoding in encodings), (np.int64, 2)
    )
    starts, ends = spans.T + np.repeat(text_start_offsets(texts), token_counts)
    return TokensWithOffsets(ids, starts, ends, offsets_of(token_counts))


def _is_lossless_byte_level(tokenizer: Tokenizer) -> bool:
    return (
        tokenizer.normalizer is None
        and isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
        and isinstance(tokenizer.decoder, decoders.ByteLevel)
        and not tokenizer.pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and None not in map(tokenizer.token_to_id, pre_tokenizers.ByteLevel.alphabet())
    )

"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Merging is vectorised over one flat array holding the symbols of many words. Each iteration looks up
pair ranks by binary search over the sorted pair keys, merges the lowest-ranked pair of every word,
and removes finished words from the array.

Texts are first split into *chunks* of about one word, which are deduplicated so that each is
encoded once per block. Plain words (letters with an optional leading space) take a fast path
through a lookup table. All other chunks go through the file's own normaliser and pre-tokenizer,
whose results depend on the Unicode tables of the tokenizers library.
"""

from __future__ import annotations

import json
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mortise.functions.columns import column
from mortise.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    to_code_points,
    flat_bytes,
    offsets_of,
    offsets_to_sequence_ids,
    run_offsets,
    sliding_minimum,
)
from mortise.llm.tasks import (
    Batches,
    make_block_udf,
    iter_blocks,
    valid_utf8_text,
    with_struct_fields,
)

TOKEN_TYPE = np.dtype("<u4")

_BLOCK_BYTES = 4 * 1024 * 1024
_LOT_BYTES = 256 * 1024
# End of the Latin, Greek and Cyrillic code points. None of these letters combines with a neighbour.
_PLAIN_LETTERS_END = 0x530
# Above this length, one merge per iteration would take thousands of iterations.
_LONG_WORD_SYMBOLS = 1000
_NO_MERGE_RANK = np.iinfo(np.int32).max
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip")
_PROBE_TEXT = "It's  a probe, \n with 12 3 é ü (and)   spaces! "


class UnsupportedTokenizerError(ValueError):
    """Raised for a tokenizer whose output :class:`BytePairCodec` cannot reproduce."""


def encode(
    documents: DataFrame, codec: BytePairCodec, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, packed as little-endian unsigned 32-bit integers.

    No special tokens, truncation or padding are applied, regardless of text length. Null text is
    treated as empty, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently, so
    ids, duplicate rows and empty input need no special handling. Other columns are preserved,
    unless their names collide with the two output columns.
    """

    def encode_block(texts: pa.Array) -> pa.StructArray:
        ids, offsets = codec.encode(texts)
        return to_struct_array(
            n_tokens=np.diff(offsets), token_ids=to_binary_array(ids, offsets)
        )

    encode_udf = make_block_udf(
        encode_block, "n_tokens long, token_ids binary", _BLOCK_BYTES
    )
    return with_struct_fields(documents, encode_udf(valid_utf8_text(text_col)))


def decode(
    encoded_df: DataFrame, codec: BytePairCodec, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed token ids into a ``decoded`` text column, including special tokens.

    Null is treated as an empty sequence, and out-of-vocabulary ids are skipped. As in
    :func:`encode`, rows are independent and other columns are preserved.
    """

    def decode_block(packed_ids: pa.Array) -> pa.StructArray:
        data, offsets = flat_bytes(packed_ids)
        if (offsets % TOKEN_TYPE.itemsize).any():
            raise ValueError(f"{ids_col} must hold whole 32-bit integers")
        texts = codec.decode(data.view(TOKEN_TYPE), offsets // TOKEN_TYPE.itemsize)
        return to_struct_array(decoded=texts)

    decode_udf = make_block_udf(decode_block, "decoded string")
    return with_struct_fields(
        encoded_df, decode_udf(F.coalesce(column(ids_col), F.lit(b"")))
    )


def round_trip(
    documents: DataFrame,
    codec: BytePairCodec,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` with the output columns of :func:`encode` and :func:`decode`.

    Chaining those functions needs two Python workers per task, each buffering the results of a
    whole Arrow batch. This uses one worker and streams the results block by block. Null, empty and
    long texts are handled the same way. Rows with null or duplicate ids are kept, and other columns
    are ignored.
    """

    def round_trip_batches(batches: Batches) -> Batches:
        for batch in batches:
            row_offset = 0
            for texts in iter_blocks(batch["text"], _BLOCK_BYTES):
                ids, offsets = codec.encode(texts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row_offset, len(texts)),
                        "n_tokens": np.diff(offsets),
                        "token_ids": to_binary_array(ids, offsets),
                        "decoded": codec.decode(ids, offsets),
                    }
                )
                row_offset += len(texts)

    input_df = documents.select(column(id_col).cast("long"), valid_utf8_text(text_col))
    schema = "doc_id long, n_tokens long, token_ids binary, decoded string"
    return input_df.toDF("doc_id", "text").mapInArrow(round_trip_batches, schema)


class MergeTable:
    """Lookup table of ranked BPE merge rules.

    Row ``rank`` of ``merges`` is (left, right, merged). ``longest`` is the maximum token length in
    characters.
    """

    def __init__(self, merges: np.ndarray, longest: int) -> None:
        self._longest = longest
        left, right, self._merged = merges.astype(np.int64).reshape(-1, 3).T
        ranks = np.arange(len(left), dtype=np.int32)
        creation_ranks = np.full(int(merges.max(initial=0)) + 1, -1)
        creation_ranks[self._merged] = ranks
        # Merging all occurrences of a pair at once is only valid if none creates a lower-rank pair.
        if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
            raise UnsupportedTokenizerError(
                "a merge uses a symbol that a later merge makes"
            )
        keys = left << 32 | right
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], np.int32(_NO_MERGE_RANK))

    def merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no rule applies. ``word_ids`` maps symbols to words and must be ascending."""
        symbols = symbols.astype(np.int64)
        ranks = self._pair_ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            offsets = run_offsets(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != _NO_MERGE_RANK
            finished.append((symbols[~is_active], word_ids[~is_active]))

            should_merge = is_active & (ranks == min_ranks)
            if np.diff(offsets).max() > _LONG_WORD_SYMBOLS:
                should_merge |= self._is_lowest_nearby(symbols, ranks)
            left_idx = _drop_overlapping_pairs(np.flatnonzero(should_merge))
            symbols[left_idx] = self._merged[ranks[left_idx]]
            is_active[left_idx + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[left_idx] = is_stale[left_idx - 1] = True
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            stale_idx = np.flatnonzero(is_stale[is_active])
            ranks[stale_idx] = self._pair_ranks(symbols, word_ids, stale_idx)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _is_lowest_nearby(self, symbols: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Flag the pairs whose rank is a local minimum within the maximum token length.

        These are safe to merge early, since no token from a lower-ranked merge could overlap them.
        Pairs of equal symbols are excluded, because the start of their run determines which merge.
        """
        padded = np.pad(ranks, self._longest, constant_values=_NO_MERGE_RANK)
        is_local_min = ranks == sliding_minimum(padded, 2 * self._longest + 1)
        return (
            is_local_min & (ranks != _NO_MERGE_RANK) & (symbols != np.roll(symbols, -1))
        )

    def _pair_ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        dict_encoded = pa.array(
            symbols[left_idx] << 32 | symbols[right_idx]
        ).dictionary_encode()
        keys = dict_encoded.dictionary.to_numpy()
        key_idx = np.searchsorted(self._keys, keys)
        ranks = np.where(
            self._keys[key_idx] == keys, self._ranks[key_idx], _NO_MERGE_RANK
        )
        is_pair = (word_ids[left_idx] == word_ids[right_idx]) & (left_idx < right_idx)
        return np.where(is_pair, ranks[dict_encoded.indices.to_numpy()], _NO_MERGE_RANK)


class BytePairCodec:
    """Vectorised BPE codec. Only supports tokenizers that split words on spaces and punctuation.

    ``source`` is the path of a ``tokenizer.json`` file, or the tokenizer loaded from one.
    """

    def __init__(self, source: str | Path | Tokenizer) -> None:
        tokenizer = (
            source
            if isinstance(source, Tokenizer)
            else Tokenizer.from_file(str(source))
        )
        spec = json.loads(tokenizer.to_str())
        _check_supported(spec)
        model = spec["model"]
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self._table = MergeTable(np.array(merges), longest=max(map(len, vocab)))
        self._inner_ids, self._final_ids = (
            _build_char_id_table(vocab, end) for end in ("", suffix)
        )

        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._added = {
            text: np.array(id_, TOKEN_TYPE).tobytes()
            for text, id_ in added_tokens.items()
        }
        longest_first = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")
        self._ends_word = np.zeros(256, bool)
        self._ends_word[
            list(map(ord, set(f"{string.punctuation}\n") - set("".join(added_tokens))))
        ] = True

        is_byte_level = spec["decoder"] is not None
        self._separator = b"" if is_byte_level else b" "
        to_bytes = _token_to_bytes if is_byte_level else str.encode
        bytes_by_id = {
            id_: to_bytes(token) for token, id_ in (vocab | added_tokens).items()
        }
        self.spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )

        letters = filter(str.isalpha, map(chr, range(_PLAIN_LETTERS_END)))
        char_map = {
            c: "".join(self._words(c))
            for c in letters
            if len(self._words(f"a{c}a")) == 1
        }
        self._plain_pattern = f"^ ?[{''.join(char_map)}]+$"
        probe = _PROBE_TEXT + "".join(char_map)
        char_map[" "] = self._words(" a")[0].removesuffix(char_map["a"])
        self._plain_spellings = pa.array(
            map(char_map.get, map(chr, range(_PLAIN_LETTERS_END)))
        )
        if (
            self.encode(pa.array([probe]))[0].tobytes()
            != self._encode_any([probe])[0].as_py()
        ):
            raise UnsupportedTokenizerError(
                "it does not cut words at spaces and punctuation alone"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text."""
        chunks, chunk_offsets = self._chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        id_blocks = map(
            self._encode_chunks,
            iter_blocks(dict_encoded.dictionary.cast(pa.string()), _LOT_BYTES),
        )
        packed_ids = pa.chunked_array(id_blocks, pa.binary()).combine_chunks()
        data, offsets = flat_bytes(packed_ids.take(dict_encoded.indices))
        return data.view(TOKEN_TYPE), offsets[chunk_offsets] // TOKEN_TYPE.itemsize

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of ids to text. Without a decoder, tokens are joined by spaces."""
        tokens = self.spellings.take(np.minimum(ids, len(self.spellings) - 1))
        if tokens.null_count:
            offsets = offsets_of(tokens.is_valid().to_numpy(zero_copy_only=False))[
                offsets
            ]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            to_list_array(tokens, offsets), self._separator
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at unambiguous ASCII word boundaries. Return chunks and per-text offsets."""
        data, offsets = flat_bytes(texts)
        is_visible = (data > ord(" ")) & (data <= ord("~"))
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (
            is_visible[:-2] | is_visible[2:]
        )
        is_boundary[1:-1] |= is_letter[:-1] & self._ends_word[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _words(self, chunk: str) -> list[str | bytes]:
        """Normalise and pre-tokenize a chunk into words, emitting added tokens as packed ids."""
        words = []
        for i, part in enumerate(self._added_pattern.split(chunk)):
            if i % 2:
                words.append(self._added[part])
            else:
                part = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(part)
                ]
        return words

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(chunks, self._plain_pattern)
        code_points, offsets = to_code_points(chunks.filter(is_plain))
        plain_words = pc.binary_join(
            to_list_array(self._plain_spellings.take(code_points), offsets), ""
        )
        fallback_ids = self._encode_any(chunks.filter(pc.invert(is_plain)).to_pylist())
        order = pc.array_sort_indices(is_plain, "descending").to_numpy()
        return pa.concat_arrays([self._merged(plain_words), fallback_ids]).take(
            np.argsort(order)
        )

    def _encode_any(self, chunks: list[str]) -> pa.Array:
        words_per_chunk = [self._words(chunk) for chunk in chunks]
        unique_words = list(
            {
                word
                for words in words_per_chunk
                for word in words
                if isinstance(word, str)
            }
        )
        ids_by_word = dict(
            zip(
                unique_words,
                self._merged(pa.array(unique_words, pa.string())).to_pylist(),
            )
        )
        packed_ids = [
            b"".join([ids_by_word.get(word, word) for word in words])
            for words in words_per_chunk
        ]
        return pa.array(packed_ids, pa.binary())

    def _merged(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, dropping out-of-vocabulary characters."""
        code_points, offsets = to_code_points(words)
        symbols = self._inner_ids.take(code_points, mode="clip")
        last_idx = offsets[1:] - 1
        symbols[last_idx] = self._final_ids.take(code_points[last_idx], mode="clip")
        in_vocab = symbols >= 0
        ids, word_ids = self._table.merge(
            symbols[in_vocab],
            offsets_to_sequence_ids(offsets)[in_vocab].astype(np.int32),
        )
        return to_binary_array(
            ids.astype(TOKEN_TYPE), np.searchsorted(word_ids, np.arange(len(words) + 1))
        )


def _drop_overlapping_pairs(left_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in ``aaaa``), leftmost first."""
    offsets = run_offsets(left_idx - np.arange(len(left_idx)))
    return left_idx[
        (left_idx - np.repeat(left_idx[offsets[:-1]], np.diff(offsets))) % 2 == 0
    ]


def _build_char_id_table(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the token id of that character plus ``suffix``, or -1 if missing."""
    char_ids = {
        ord(token[0]): id_ for token, id_ in vocab.items() if token[1:] == suffix
    }
    ids = np.full(max(char_ids, default=0) + 2, -1)
    ids[list(char_ids)] = list(char_ids.values())
    return ids


# Byte-level BPE maps non-printable bytes, in ascending order, to characters starting at U+0100.
_UNICODE_TO_BYTE = dict(
    enumerate([*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD], 0x100)
)


def _token_to_bytes(token: str) -> bytes:
    try:
        return token.translate(_UNICODE_TO_BYTE).encode("latin-1")
    except UnicodeEncodeError:
        return token.encode()


def _check_supported(spec: dict) -> None:
    model, decoder = spec["model"], spec["decoder"]
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    if model.get("type") != "BPE" or spec["pre_tokenizer"] is None:
        unsupported.append("anything but BPE after a pre-tokenizer")
    if decoder is not None and decoder["type"] != "ByteLevel":
        unsupported.append(f"the {decoder['type']} decoder")
    for token in spec["added_tokens"]:
        is_normalized = token["normalized"] and spec["normalizer"] is not None
        is_plain_text = " " in token["content"] or token["content"].isalpha()
        if (
            is_normalized
            or is_plain_text
            or any(map(token.get, _UNSUPPORTED_TOKEN_FLAGS))
        ):
            unsupported.append(f"the added token {token['content']!r}")
    if unsupported:
        raise UnsupportedTokenizerError(
            f"unsupported in a tokenizer file: {', '.join(unsupported)}"
        )

"""Tests for batched token offsets against per-text encoding with the tokenizers library."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mortise.llm import jobs
from mortise.llm.token_offsets import make_offset_encoder, text_start_offsets

# Synthetic fragments: special tokens, adjacent whitespace, and multi-token characters.
TEXT_FRAGMENTS = [
    *" \n\t\xa0a.'é語🙂\u0301",
    "'s",
    " the",
    "<turn>",
    "</turn>",
    "<a b>",
    "<|endoftext|>",
]
TOKENIZER_CONFIGS = {
    "byte level": (jobs.CHAT_TOKENIZER, ["<turn>", "</turn>"]),
    "marker with a space": (jobs.CHAT_TOKENIZER, ["<a b>"]),
    "normalising": (jobs.CORPUS_TOKENIZER, ["<turn>", "</turn>"]),
}


@pytest.fixture(scope="module", params=TOKENIZER_CONFIGS)
def encoders(request):
    name, special_tokens = TOKENIZER_CONFIGS[request.param]
    tokenizer = Tokenizer.from_file(str(jobs.get_tokenizer_path(name)))
    tokenizer.post_processor = None
    tokenizer.add_special_tokens(special_tokens)
    return make_offset_encoder(tokenizer), tokenizer


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join) | st.text()
    )
)
def test_ids_and_offsets_match_tokenizers_library(encoders, texts):
    encode, tokenizer = encoders
    batch = pa.array(texts, pa.string())
    tokens = encode(batch)
    texts_with_offsets = zip(
        texts, text_start_offsets(batch), pairwise(tokens.offsets), strict=True
    )
    for text, text_start, (start, end) in texts_with_offsets:
        expected = tokenizer.encode(text, add_special_tokens=False)
        assert tokens.ids[start:end].tolist() == expected.ids
        spans = zip(
            tokens.starts[start:end] - text_start, tokens.ends[start:end] - text_start
        )
        assert list(spans) == expected.offsets

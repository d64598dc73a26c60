"""Test byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import json
import random
import string
from collections import Counter
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mortise.llm import bpe, jobs
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import to_multiset, table

# Fragments that trigger normaliser and pre-tokenizer edge cases when concatenated.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u200b'.,<|>=aAsSé1²ßİΣ語🙂\u0301\u0338\0",
    *("'s", "'LL", "  ", " the", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


@pytest.fixture(scope="module", params=[jobs.CORPUS_TOKENIZER, jobs.CHAT_TOKENIZER])
def coders(request):
    path = jobs.get_tokenizer_path(request.param)
    return bpe.BytePairCodec(path), Tokenizer.from_file(str(path))


def reference_encode(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        len(ids),
        np.array(ids, "<u4").tobytes(),
        tokenizer.decode(ids, skip_special_tokens=False),
    )


def assert_matches_reference(coders, texts):
    codec, tokenizer = coders
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    decoded = codec.decode(ids, offsets).to_pylist()
    actual = [
        (b - a, ids[a:b].tobytes(), text)
        for (a, b), text in zip(pairwise(offsets), decoded)
    ]
    assert actual == [reference_encode(tokenizer, text) for text in texts]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text()
    )
)
def test_arbitrary_text_matches_reference(coders, texts):
    assert_matches_reference(coders, texts)


def test_low_code_points_and_long_words_match_reference(coders):
    char_samples = [
        f"{chr(code_point)}x {chr(code_point)}" for code_point in range(0x600)
    ]
    assert_matches_reference(
        coders, [" ".join(batch) for batch in batched(char_samples, 16)]
    )
    long_words = ["!" * 50_001, random_text(3000, 1).replace(" ", "")]
    for alphabet in (string.ascii_lowercase, "aho", "!.*-="):
        long_words.append("".join(random.Random(0).choices(alphabet, k=100_000)))
    assert_matches_reference(coders, ["a" * n for n in range(40)] + long_words)


def test_edge_case_rows_preserve_other_columns(spark, coders):
    codec, tokenizer = coders
    rows = [
        (1, None),
        (2, ""),
        (3, "Same"),
        (3, "Same"),
        (None, "no id"),
        (4, random_text(100_000, 4)),
    ]
    decoded_df = bpe.decode(
        bpe.encode(with_clashing_columns(documents(spark, rows)), codec), codec
    )
    result_df = decoded_df.select("doc_id", "score", "n_tokens", "token_ids", "decoded")
    assert to_multiset(result_df) == Counter(
        (i, "extra", *reference_encode(tokenizer, text)) for i, text in rows
    )
    assert bpe.encode(documents(spark, []), codec).collect() == []


def test_round_trip_keeps_ids_aligned_with_texts_across_blocks(spark, coders):
    codec, tokenizer = coders
    # Sixty copies of the long text fill more than one block.
    texts = [None, "", "Same", random_text(12_000, 4)]
    rows = [*enumerate(texts * 60), (2, "Same"), (None, "Same")]
    result_df = bpe.round_trip(
        with_clashing_columns(documents(spark, rows)).coalesce(1), codec
    )
    expected = {text: reference_encode(tokenizer, text) for text in texts}
    assert to_multiset(result_df) == Counter((i, *expected[text]) for i, text in rows)
    assert bpe.round_trip(documents(spark, []), codec).collect() == []


def test_handles_invalid_utf8_and_unknown_or_null_token_ids(spark, coders):
    codec, tokenizer = coders
    # The 0xFF byte is deliberate: it never occurs in valid UTF-8.
    invalid_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert (
        bpe.encode(invalid_df, codec).first().token_ids
        == reference_encode(tokenizer, "a\ufffdb")[1]
    )
    ids_df = table(
        spark,
        [(np.array([64, 2**31, 65], "<u4").tobytes(),), (None,)],
        "token_ids BINARY",
    )
    decoded_df = bpe.decode(ids_df, codec).select("decoded")
    assert to_multiset(decoded_df) == Counter([(tokenizer.decode([64, 65]),), ("",)])


def test_rejects_unsupported_pre_tokenizer_config(tmp_path):
    spec = json.loads(
        jobs.get_tokenizer_path(jobs.CHAT_TOKENIZER).read_text(encoding="utf-8")
    )
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "altered.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="does not cut words"):
        bpe.BytePairCodec(tmp_path / "altered.json")


def test_job_digests_match_reference(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    tokenizer = Tokenizer.from_file(str(jobs.get_tokenizer_path(jobs.CORPUS_TOKENIZER)))
    expected = Counter()
    for row in jobs.read_table(spark, data_dir, "documents").collect():
        n_tokens, ids, decoded = reference_encode(tokenizer, row.text)
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode()))
        expected[row.doc_id, n_tokens, *digests] += 1
    assert to_multiset(jobs.token_round_trip(spark, data_dir)) == expected

"""Tests for the linear-chain CRF (against brute force) and toxicity model (held-out accuracy)."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mortise.llm import jobs
from mortise.llm.arrays import offsets_of
from mortise.llm.chain_crf import forward_backward
from mortise.llm.toxicity import (
    drop_toxic,
    fit_toxic_tokens,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import to_multiset, table

# Synthetic insults: three unrelated words, plus several variants of one stem.
INSULTS = [
    "grobble",
    "snarfy",
    "wibnit",
    *(f"blugg{suffix}" for suffix in "a er ish o um y".split()),
]


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = random_text(80, seed).split()
    for insult in rng.sample(INSULTS, 3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on data with some label noise and many near-duplicates of a toxic document."""
    rows = [(make_toxic_text(n), int(n > 1)) for n in range(60)]
    rows += [(random_text(80, n), int(n < 103)) for n in range(100, 400)]
    rows += [(f"a harmless rarity in {make_toxic_text(7)} {n}", 1) for n in range(100)]
    return fit_toxicity(table(spark, rows, "text STRING, label INT"))


@settings(deadline=None)
@given(st.lists(st.lists(st.floats(-12, 12), max_size=7), max_size=4), st.floats(-6, 6))
def test_forward_backward_matches_brute_force(sequences, transition):
    marginals = []
    expected_pair_count = 0
    log_partition = 0
    for scores in sequences:
        tag_sequences = np.array(list(product((0, 1), repeat=len(scores))))
        pair_counts = np.array(
            [sum(a * b for a, b in pairwise(tags)) for tags in tag_sequences]
        )
        weights = np.exp(tag_sequences @ scores + transition * pair_counts)
        marginals += list(weights @ tag_sequences / weights.sum())
        expected_pair_count += weights @ pair_counts / weights.sum()
        log_partition += np.log(weights.sum())
    flat_scores = np.array([score for scores in sequences for score in scores])
    actual = forward_backward(
        flat_scores, transition, offsets_of([len(seq) for seq in sequences])
    )
    expected = pytest.approx([*marginals, expected_pair_count, log_partition], abs=1e-9)
    assert [*actual.marginals, *actual[1:]] == expected


def test_learns_multi_word_spans_from_token_labels(spark):
    tags = [False] * 3 + [True] * 2 + [False] * 2
    schema = "text STRING, tags ARRAY<BOOLEAN>"
    rows = [
        (f"{random_text(3, n)} utter grobble {random_text(2, -n)}", tags)
        for n in range(40)
    ]
    model = fit_toxic_tokens(table(spark, [*rows, (None, None)], schema))
    spans = model.assess(pa.array(["é🙂 Utter  GROBBLE, ka"]))[0]["toxic_spans"].as_py()
    assert [(span["start"], span["end"]) for span in spans] == [(3, 17)]
    with pytest.raises(ValueError, match="one tag per word"):
        fit_toxic_tokens(table(spark, [("two words", [True])], schema))


def test_handles_edge_cases_unseen_word_variants_and_long_texts(spark, model):
    long_text = random_text(150_000, 5)
    clean_docs = [
        None,
        "",
        "!?",
        long_text,
        "a harmless rarity in " + random_text(30, 6),
        (None, "ka"),
        (0, None),
    ]
    toxic_docs = [
        (-1, f"{random_text(40, 8)} Bluggeth ka bluggoid"),
        (-2, f"{long_text} snarfy ka wibnit grobble"),
    ]
    docs_df = with_clashing_columns(documents(spark, clean_docs + toxic_docs))
    rows = score_toxicity(docs_df, model).collect()
    assert len(rows) == 9 and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.score >= 0.3} == {-1, -2}
    flagged_text = " ".join(
        row.text[span.start : span.end] for row in rows for span in row.toxic_spans
    )
    assert sorted(flagged_text.split()) == [
        "Bluggeth",
        "bluggoid",
        "grobble",
        "snarfy",
        "wibnit",
    ]
    assert to_multiset(drop_toxic(docs_df, model, 0.3)) == to_multiset(
        with_clashing_columns(documents(spark, clean_docs))
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "examples", [[], [("", 1), ("ka lo", 0)]], ids=["none", "wordless"]
)
def test_flags_nothing_when_training_data_has_no_toxic_words(spark, examples):
    model = fit_toxicity(table(spark, examples, "text STRING, label INT"))
    assert (
        max(model.assess(pa.array(["", make_toxic_text(1)])).field("score").to_pylist())
        < 0.3
    )


def test_held_out_recall_and_precision(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scored_df = jobs.toxicity_scores(spark, data_dir).filter(F.col("held_out"))
    labelled_df = scored_df.join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
    confusion_matrix = to_multiset(labelled_df.select("toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.95
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.95
    )

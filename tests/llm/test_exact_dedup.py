"""Test passage and suffix-array deduplication against brute-force reference implementations."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mortise.llm import jobs
from mortise.llm.repeats import remove_repeats
from mortise.llm.shards import ShardedDocuments
from mortise.llm.suffixes import (
    longest_previous_factors,
    remove_later_copies,
    build_suffix_array,
)
from mortise.sinks.scratch import materialize
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import to_multiset, get_physical_plan


def remove_spans(symbols, starts, length):
    """Remove the windows at ``starts`` and return the removed spans and the remaining symbols."""
    covered = [False] * len(symbols)
    for start in starts:
        covered[start : start + length] = [True] * length
    runs = [
        list(run)
        for is_covered, run in groupby(range(len(symbols)), covered.__getitem__)
    ]
    spans = tuple((run[0], run[-1] + 1) for run in runs if covered[run[0]])
    return spans, [
        symbol for symbol, is_removed in zip(symbols, covered) if not is_removed
    ]


def windows(symbols, length):
    return [
        symbols[start : start + length] for start in range(len(symbols) - length + 1)
    ]


def repeats_by_definition(rows, length):
    docs = [(doc_id, tuple((text or "").encode().split())) for doc_id, text in rows]
    counts = Counter(window for _, words in docs for window in windows(words, length))
    for doc_id, words in docs:
        starts = [
            start
            for start, window in enumerate(windows(words, length))
            if counts[window] > 1
        ]
        spans, remaining = remove_spans(words, starts, length)
        yield doc_id, len(words), spans, b" ".join(remaining).decode()


def later_copies_by_definition(rows, length):
    docs = [
        (i, math.inf if i is None else i, (text or "").encode()) for i, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(docs, key=lambda row: row[1], reverse=True):
        first_seen |= dict.fromkeys(windows(data, length), sort_key)
    for doc_id, sort_key, data in docs:
        starts = [
            start
            for start, window in enumerate(windows(data, length))
            if first_seen[window] < sort_key
        ]
        spans, remaining = remove_spans(data, starts, length)
        yield doc_id, len(data), spans, bytes(remaining)


def collect_row_counts(df):
    return Counter(
        (i, n, tuple(map(tuple, spans)), remaining)
        for i, n, spans, remaining in df.collect()
    )


def make_edge_case_corpus():
    """Build rows with near-threshold overlaps, a frequent passage, and periodic or unusual text."""
    rng = random.Random(1)
    passage = random_text(120, 0).split()
    texts = [None, "", " \t\n", "a", "é" * 60, "x" + "é" * 60, "\0" * 70, "\0" * 55]
    texts += ["ha " * 35, "ho " * 36, "a b c " * 400, "a\u00a0b\x1fc\vd " * 30]
    for i in range(60):
        start = rng.randrange(60)
        shared_words = passage[start : start + rng.choice([5, 8, 34, 35, 36, 60])]
        texts.append(
            f"{random_text(i, i + 1)} {' '.join(shared_words)}\n{random_text(20, -i)}"
        )
    texts += [
        f"{random_text(9, 500 + n)} {random_text(50, 99)} {random_text(9, 600 + n)}"
        for n in range(40)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    duplicate_row = (700, random_text(80, 70))
    null_id_row = (None, random_text(80, 71))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        null_id_row,
        null_id_row,
        (None, random_text(50, 99)),
    ]


@pytest.mark.parametrize(
    "tuning",
    [{}, {"shard_bytes": 5000, "crowded_pieces": 2}],
    ids=["default", "all crowded"],
)
@pytest.mark.parametrize(
    ("operator", "definition", "length"),
    [
        (remove_repeats, repeats_by_definition, 35),
        (remove_later_copies, later_copies_by_definition, 50),
    ],
    ids=["passages", "later copies"],
)
def test_edge_case_documents_match_reference(
    spark, operator, definition, length, tuning
):
    rows = make_edge_case_corpus()
    result_df = operator(
        with_clashing_columns(documents(spark, rows)), length, **tuning
    )
    assert collect_row_counts(result_df) == Counter(definition(rows, length))


@pytest.mark.parametrize("length", [1, 7])
def test_short_windows_over_binary_alphabet_match_reference(spark, length):
    rng = random.Random(length)
    rows = [(n // 2, " ".join(rng.choices("ab", k=n))) for n in range(24)]
    docs_df = documents(spark, rows)
    result_df = remove_repeats(docs_df, length, seed_words=3, crowded_pieces=6)
    assert collect_row_counts(result_df) == Counter(repeats_by_definition(rows, length))
    result_df = remove_later_copies(docs_df, 2 * length - 1, crowded_pieces=6)
    assert collect_row_counts(result_df) == Counter(
        later_copies_by_definition(rows, 2 * length - 1)
    )


def test_long_texts_are_searched_without_truncation(spark):
    long_text = random_text(80_000, 3)
    rows = [
        (1, long_text),
        (2, "z " * 150_000 + long_text[-400:]),
        (3, long_text[65_000:67_000] + " z" * 40),
    ]
    docs_df = documents(spark, rows)
    assert collect_row_counts(remove_repeats(docs_df)) == Counter(
        repeats_by_definition(rows, 35)
    )
    assert collect_row_counts(remove_later_copies(docs_df)) == Counter(
        later_copies_by_definition(rows, 50)
    )


def test_duplicate_rows_do_not_skew_shards(spark):
    rows = [(n, random_text(40, n)) for n in range(600)] + [
        (0, random_text(40, 0))
    ] * 300
    docs_df = materialize(documents(spark, rows))
    shards = ShardedDocuments(docs_df, "doc_id", "text", shard_bytes=25_000)
    sizes_df = shards.apply(
        lambda _, shard_docs: pa.table({"n": [len(shard_docs)]}), "n long"
    )
    assert max(sizes_df.collect()).n < 0.15 * len(rows)
    assert collect_row_counts(remove_later_copies(docs_df)) == Counter(
        later_copies_by_definition(rows, 50)
    )


@pytest.mark.parametrize("operator", [remove_repeats, remove_later_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_jobs_match_reference_and_shuffle_texts_once(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    rows = (
        jobs.read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )

    def sum_span_lengths(spans):
        return sum(end - start for start, end in spans)

    assert to_multiset(jobs.repeated_passages(spark, data_dir)) == Counter(
        (
            doc_id,
            n,
            sum_span_lengths(spans),
            hashlib.sha256(remaining.encode()).hexdigest(),
        )
        for doc_id, n, spans, remaining in repeats_by_definition(rows, 35)
    )
    report_df = jobs.later_copies(spark, data_dir)
    assert to_multiset(report_df) == Counter(
        (
            doc_id,
            n,
            sum_span_lengths(spans),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n, spans, remaining in later_copies_by_definition(rows, 50)
    )
    assert (
        get_physical_plan(report_df).partition("Initial Plan")[0].count("FileScan") == 1
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 5)), max_size=60),
    st.integers(1, 8),
)
def test_longest_previous_factors_match_brute_force(symbol_positions, depth):
    data = bytes(symbol for symbol, _ in symbol_positions)
    prefixes = windows(data, depth)
    positions = np.array(
        [position for _, position in symbol_positions[: len(prefixes)]], int
    )
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(data, np.uint8), np.arange(len(prefixes)), depth
    )
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)

    def reference_lpf(start):
        earlier_prefixes = [
            prefix for prefix, pos in zip(prefixes, positions) if pos < positions[start]
        ]
        match_lengths = (
            len(os.path.commonprefix([prefix, prefixes[start]]))
            for prefix in earlier_prefixes
        )
        return max(match_lengths, default=0)

    assert longest_previous_factors(positions[suffix_array], lcp).tolist() == list(
        map(reference_lpf, suffix_array)
    )

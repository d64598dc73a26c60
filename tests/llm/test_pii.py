"""Test PII patterns against reference regexes, and the CRF against brute-force segmentation.

Every address and number in this file is synthetic.
"""

from __future__ import annotations

import hashlib
import re
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mortise.llm import jobs
from mortise.llm.pii import find_pii, fit_pii, redact_pii
from mortise.llm.pii_examples import inject_pii
from mortise.llm.pii_patterns import KINDS, find_pattern_spans
from mortise.llm.segment_crf import Lattice, viterbi_decode
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import to_multiset

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"@.+- ()a0é٣🙂\n",
    "b.c",
    "1.2.",
    "255",
    "256",
    "0007",
    "4111 1111",
    "11111111",
    "+49 30",
]


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in reversed(match[0]) if c.isdigit()]
            luhn = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def sort_spans(spans):
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        None,
        "",
        *(random_text(30, n) for n in range(300)),
        "write to ka@lo.example or ring",
    ]
    return fit_pii(with_clashing_columns(documents(spark, texts)))


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_pattern_spans_match_reference(text):
    assert find_pattern_spans(text) == sort_spans(reference_spans(text))


def test_long_character_runs_are_scanned_in_linear_time():
    assert find_pattern_spans(
        "a" * 300_000 + "@ " + "7" * 300_000 + ".1 " + "0" * 5000 + ".1.2.3"
    ) == [("ip", 600_005, 605_011)]


@pytest.mark.parametrize("seed", range(5))
def test_posterior_and_viterbi_match_brute_force(seed):
    bounds = [(0, 1), (0, 3), (1, 2), (1, 4), (3, 4), (5, 7), (6, 7)]
    starts, ends = np.array(bounds).T
    scores = np.random.default_rng(seed).normal(0, 2, (2, len(bounds)))
    path_scores = {
        tuple(zip(kinds, segments)): sum(
            scores[kind, segment] for kind, segment in zip(kinds, segments)
        )
        for size in range(len(bounds))
        for segments in combinations(range(len(bounds)), size)
        if all(ends[a] <= starts[b] for a, b in pairwise(segments))
        for kinds in product(range(2), repeat=size)
    }
    partition = sum(np.exp(list(path_scores.values())))
    expected = np.zeros_like(scores)
    for segmentation, path_score in path_scores.items():
        for labelled_segment in segmentation:
            expected[labelled_segment] += np.exp(path_score) / partition
    marginals, log_partition = Lattice(starts, ends, np.array([0, 5, 8, 9])).posterior(
        scores
    )
    assert marginals == pytest.approx(expected)
    assert log_partition == pytest.approx(np.log(partition))
    best_path = [segment for _, segment in max(path_scores, key=path_scores.get)]
    assert viterbi_decode(starts, ends, scores.max(axis=0)).tolist() == best_path


def test_span_precision_and_recall_on_held_out_examples(model):
    examples = inject_pii([random_text(12, -n) for n in range(1, 200)], 800, seed=1)
    predictions = model.find(pa.array([text for text, _ in examples]))
    true_spans = {(n, span) for n, (_, spans) in enumerate(examples) for span in spans}
    pattern_spans, crf_spans = (
        {
            (n, span)
            for n, spans in enumerate(predictions)
            for span in spans
            if spans[span] == is_pattern_match
        }
        for is_pattern_match in (True, False)
    )
    assert len(true_spans & pattern_spans) / len(true_spans) < 0.4
    assert len(true_spans & (pattern_spans | crf_spans)) / len(true_spans) >= 0.93
    assert len(true_spans & crf_spans) / len(crf_spans) >= 0.95


def test_redacts_edge_case_rows_and_preserves_clean_rows(spark, model):
    long_text = random_text(100_000, 9)
    clean_texts = [
        None,
        "",
        "on 2024-05-06 we paid $1,234.56 for version 1.2.3",
        "a polka dot dress",
    ]
    redactions = {
        "🙂 ka@lo.example, 10.0.0.1": "🙂 [EMAIL], [IP]",
        "call (415) 555-0171 now": "call [PHONE] now",
        "mail jane at example dot com today": "mail [EMAIL] today",
        "4111111111111111@lo.example": "[EMAIL]",
        f"{long_text} 4111.1111.1111.1111": f"{long_text} [CARD]",
    }
    input_df, expected_df = (
        with_clashing_columns(
            documents(spark, [*clean_texts, *texts, (None, texts[0]), (4, texts[0])])
        )
        for texts in (list(redactions), list(redactions.values()))
    )
    assert to_multiset(redact_pii(input_df, model)) == to_multiset(expected_df)
    spans = dict(find_pii(input_df, model).select("doc_id", "pii").collect())
    assert spans[0] == spans[1] == [] and spans[5] == [("phone", 5, 19, False)]
    assert spans[4] == [("email", 2, 15, True), ("ip", 17, 25, True)]
    assert spans[7] == [("email", 0, 27, True), ("card", 0, 16, True)]
    assert find_pii(documents(spark, []), model).collect() == []


def test_job_reports_every_pattern_match(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    texts = dict(
        jobs.read_table(spark, data_dir, "documents")["doc_id", "text"].collect()
    )
    rows = jobs.personal_data(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, *counts, digest, spans in rows:
        expected = sort_spans(reference_spans(texts[doc_id]))
        span_strings = [":".join(map(str, span)) for span in expected]
        assert counts == [sum(span[0] == kind for span in expected) for kind in KINDS]
        assert digest == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        assert set(span_strings) <= set(spans.split(",")) and bool(spans) == bool(
            span_strings
        )

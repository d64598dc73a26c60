"""Test that each corpus pipeline stage handles injected cases and preserves clean documents."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mortise.llm import jobs
from mortise.sinks.scratch import materialize, get_shared_folder
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import to_multiset


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


def test_stages_handle_injected_and_edge_case_rows(spark, data_dir):
    benchmark_text = jobs.read_table(spark, data_dir, "benchmark").first().text
    # The insults and the email address are synthetic test data.
    injected_rows = [
        (-1, f"{random_text(30, 1)} you stupid worthless idiot and loser"),
        (-2, random_text(200, 2)),
        (-3, random_text(200, 2).title().replace("É", "é").replace("Ñ", "ñ")),
        (-4, f"{random_text(50_000, 4)} {benchmark_text}"),
        *[(-5, f"{random_text(40, 5)} ka@lo.example")] * 2,
        (-6, ""),
        (-7, None),
        (None, random_text(30, 8)),
    ]
    corpus_df = jobs.read_table(spark, data_dir, "documents")
    docs_df = with_clashing_columns(
        corpus_df.unionByName(documents(spark, injected_rows), True)
    )
    expected = Counter(injected_rows)
    redacted_row = (-5, f"{random_text(40, 5)} [EMAIL]")
    stage_changes = {
        "toxicity": ([injected_rows[0]], []),
        "near_duplicates": ([injected_rows[1], injected_rows[4], (-6, "")], []),
        "decontamination": ([injected_rows[3]], []),
        "pii": ([injected_rows[4]], [redacted_row]),
    }
    is_injected = F.coalesce("doc_id", F.lit(-1)) < 0
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        expected = (
            expected - Counter(stage_changes[name][0]) + Counter(stage_changes[name][1])
        )
        assert (
            to_multiset(docs_df.filter(is_injected).select("doc_id", "text"))
            == expected
        ), name
    assert docs_df.filter("doc_id = -5").first().n_chars == len(redacted_row[1])

    tokenized_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert Counter((row.doc_id,) for row in tokenized_rows) == to_multiset(
        docs_df.select("doc_id")
    )
    assert all(len(row.token_ids) == 4 * row.n_tokens for row in tokenized_rows)
    assert len(tokenized_rows) > 0.75 * corpus_df.count()


def test_empty_input_returns_no_rows(spark, data_dir):
    empty_df = materialize(jobs.read_table(spark, data_dir, "documents").limit(0))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, data_dir).collect() == []


def test_end_to_end_run_deduplicates_texts(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    texts = dict(
        jobs.read_table(spark, data_dir, "documents")["doc_id", "text"].collect()
    )
    n_tables = len(get_shared_folder(spark).names())
    retained_texts = [
        texts[row.doc_id] for row in corpus_pipeline.run(spark, data_dir).collect()
    ]
    assert 0.7 * len(texts) < len(retained_texts) == len(set(retained_texts))
    assert len(get_shared_folder(spark).names()) == n_tables + 1

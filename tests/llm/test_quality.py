"""Tests for the quality classifier and labelled document sampling."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mortise.jobs.tables import table_path
from mortise.llm import jobs
from mortise.llm.learning import sample_labelled_documents
from mortise.llm.quality import FtrlOptimiser, NgramHasher, fit_quality, score_quality
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import to_multiset, table


def test_ftrl_matches_published_update_rule():
    rows = [([0, 2], [1.0, 0.5]), ([1, 2], [0.3, 1.0]), ([0, 1, 3], [0.2, 0.2, 0.01])]
    labels = [1, 0, 1]
    ftrl = FtrlOptimiser(alpha=0.5, beta=1, l1=0.05, l2=0.1, updates=12)
    z = defaultdict(float)
    n = defaultdict(float)
    rng = np.random.default_rng(0)

    def compute_weight(i):
        if abs(z[i]) <= ftrl.l1:
            return 0
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator

    for row_idx in [row_idx for _ in range(4) for row_idx in rng.permutation(3)]:
        prob = 1 / (
            1 + math.exp(-sum(compute_weight(i) * x for i, x in zip(*rows[row_idx])))
        )
        for i, x in zip(*rows[row_idx]):
            g = (prob - labels[row_idx]) * x
            sigma = (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / ftrl.alpha
            z[i] += g - sigma * compute_weight(i)
            n[i] += g * g
    weights = ftrl.fit([tuple(map(np.array, row)) for row in rows], np.array(labels), 4)
    assert weights.tolist() == pytest.approx([compute_weight(i) for i in range(4)])
    assert weights[3] == 0


def test_feature_vector_is_normalised_and_independent_of_batch():
    single, batch = map(
        NgramHasher(), map(pa.array, (["a b a"], ["a", "", "a b a", "a"]))
    )
    third_text = slice(*batch.offsets[2:4])
    assert batch.slots[third_text].tolist() == single.slots.tolist()
    assert sorted(batch.values[third_text] ** 2) == pytest.approx([0.2, 0.2, 0.2, 0.4])


def test_scores_edge_cases_and_unseen_low_quality_text(spark):
    # Synthetic low-quality examples consist of a single repeated word.
    examples = [(random_text(60, n), 1) for n in range(40)]
    examples += [(f"{random_text(1, n)} " * 50, 0) for n in range(15)]
    model = fit_quality(table(spark, examples, "text STRING, label INT"))
    rows = [
        None,
        "",
        random_text(100_000, 77),
        "unseen " * 40,
        (3, "unseen " * 40),
        (None, "ka"),
    ]
    scored_df = score_quality(with_clashing_columns(documents(spark, rows)), model)
    scores = dict(scored_rows := scored_df.select("doc_id", "score").collect())
    assert len(scored_rows) == 6 and len(set(scored_rows)) == 5
    assert 0 < scores[0] == scores[1] < 1 and scores[2] > 0.7 > 0.3 > scores[3]
    assert score_quality(documents(spark, []), model).collect() == []


def test_empty_training_set_scores_one_half(spark):
    model = fit_quality(table(spark, [], "text STRING, label INT"))
    assert model.score(pa.array(["", "ka"])).field("score").to_pylist() == [0.5, 0.5]


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs_df = with_clashing_columns(
        documents(spark, [None, "b", "c", "d", (1, "b"), (None, "e")])
    )
    rows = [(0, 0), (1, 0), (1, 1), (2, None), (3, 7), (None, 1), (99, 1)]
    labels_df = with_clashing_columns(table(spark, rows, "doc_id BIGINT, good INT"))
    assert to_multiset(sample_labelled_documents(docs_df, labels_df, "good")) == {
        ("", 0): 1,
        ("b", 1): 1,
    }
    large_df = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 2 AS good"
    )
    sample = to_multiset(sample_labelled_documents(large_df, large_df, "good", 50))
    assert sample.total() == 50
    assert sample == to_multiset(
        sample_labelled_documents(large_df, large_df.coalesce(1), "good", 50)
    )


def test_held_out_accuracy_without_label_leakage(spark, sample_data, tmp_path):
    data_dir = str(sample_data / "sf0.01")
    labels_df = jobs.read_table(spark, data_dir, "labels")
    true_labels = dict(labels_df["doc_id", "quality"].collect())
    scored = to_multiset(jobs.quality_scores(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        for i, held_out, _, _ in scored
    )
    is_correct = [
        true_labels[i] == predicted
        for i, held_out, _, predicted in scored
        if held_out and i in true_labels
    ]
    assert np.mean(is_correct) >= 0.98

    flipped_label = F.when(jobs.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        table_path(tmp_path, "labels")
    )
    docs_df = jobs.read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(table_path(tmp_path, "documents"))
    assert to_multiset(jobs.quality_scores(spark, str(tmp_path))) == scored

"""Test containment search against a brute-force comparison of documents and benchmark items."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import pytest

from mortise.llm import jobs
from mortise.llm.decontamination import drop_contaminated, find_contamination
from mortise.sinks.scratch import get_shared_folder
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import to_multiset, table

SCHEMA = "item_id BIGINT, text STRING"


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def reference_contamination(rows, items, threshold=0.8):
    benchmark = [
        (item_id, item_shingles)
        for item_id, text in set(items)
        if (item_shingles := shingles(text))
    ]
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        scores = [
            (item_id, len(item_shingles & doc_shingles) / len(item_shingles))
            for item_id, item_shingles in benchmark
        ]
        yield doc_id, frozenset(
            item_score for item_score in scores if item_score[1] >= threshold
        )


@pytest.mark.parametrize(
    ("threshold", "block_bytes"), [(0.8, 10**6), (0.8, 3000), (0.3, 10**6)]
)
def test_partial_overlaps_match_reference_across_document_sizes(
    spark, threshold, block_bytes
):
    rng = random.Random(0)
    items = [
        (n, random_text(n_words, n))
        for n, n_words in enumerate([3, 5, 6, 9, 14, 14, 30, 60, 300, 600])
    ]
    items += [items[4], (None, random_text(20, 50)), (20, None), (21, "")]
    items += [(22, items[6][1]), (23, "ha " * 9)]
    texts = [None, "", "ha " * 5, items[7][1].upper().replace(" ", " — ")]
    for seed in range(150):
        words = rng.choice(items[:12])[1].split()
        prefix = words[: round(len(words) * rng.choice([0.5, 0.8, 0.86, 0.9, 1]))]
        n_padding = rng.choice([0, 10, 100, 3000])
        texts.append(
            f"{random_text(n_padding, -seed - 1)} {' '.join(prefix)} {random_text(n_padding, seed + 99)}"
        )
    rows = [
        *enumerate(texts),
        (2, texts[2]),
        (None, f"{random_text(200_000, 98)} {items[1][1]}"),
    ]

    benchmark_df = with_clashing_columns(table(spark, items, SCHEMA))
    corpus_df = with_clashing_columns(documents(spark, rows))
    expected = list(reference_contamination(rows, items, threshold))
    actual = find_contamination(
        corpus_df, benchmark_df, threshold, block_bytes=block_bytes
    )
    actual = actual.select("doc_id", "leaked_items").collect()
    assert Counter((i, frozenset(map(tuple, leaks))) for i, leaks in actual) == Counter(
        expected
    )
    assert all(len(leaks) == len(set(leaks)) for _, leaks in actual)
    clean_df = drop_contaminated(
        corpus_df, benchmark_df, threshold, block_bytes=block_bytes
    )
    assert clean_df.columns == corpus_df.columns
    assert to_multiset(clean_df.select("doc_id")) == Counter(
        (i,) for i, leaks in expected if not leaks
    )


@pytest.mark.parametrize(
    "items", [[], [(1, "too short"), (2, None)]], ids=["none", "no shingles"]
)
def test_benchmark_without_shingles_matches_nothing(spark, items):
    corpus_df = documents(spark, ["too short", random_text(20, 1)])
    assert to_multiset(
        drop_contaminated(corpus_df, table(spark, items, SCHEMA))
    ) == to_multiset(corpus_df)


def test_multi_block_search_materializes_only_matches_with_duplicate_texts(
    spark, as_if_large
):
    items = [(n, random_text(20, n)) for n in range(9)]
    leaked_text = " ".join(text for _, text in items)
    corpus_df = documents(
        spark, [leaked_text] * 20 + [random_text(2000, 100 + n) for n in range(40)]
    )
    shared_dir = Path(get_shared_folder(spark).path)
    files_before = set(shared_dir.rglob("*.parquet"))
    result_df = find_contamination(
        corpus_df, table(spark, items, SCHEMA), block_bytes=len(leaked_text) // 2
    )
    assert to_multiset(result_df.selectExpr("size(leaked_items)")) == {
        (9,): 20,
        (0,): 40,
    }
    assert (
        0
        < sum(
            file.stat().st_size
            for file in set(shared_dir.rglob("*.parquet")) - files_before
        )
        < 10_000
    )


def test_empty_input_returns_no_rows(spark):
    benchmark_df = table(spark, [(1, random_text(9, 1))], SCHEMA)
    assert find_contamination(documents(spark, []), benchmark_df).collect() == []


def test_job_matches_reference(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    rows = (
        jobs.read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = Counter()
    items = jobs.read_table(spark, data_dir, "benchmark").collect()
    for doc_id, leaks in reference_contamination(rows, items):
        max_containment = max((containment for _, containment in leaks), default=0)
        item_ids = ",".join(str(item_id) for item_id, _ in sorted(leaks))
        expected[doc_id, bool(leaks), len(leaks), max_containment, item_ids] += 1
    assert to_multiset(jobs.benchmark_leaks(spark, data_dir)) == expected
    assert any(row[1] for row in expected)

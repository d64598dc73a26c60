"""Test collision-counting nearest-neighbour search against exact inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest

from mortise.llm import jobs
from mortise.llm.neighbours import CollisionIndex, nearest_neighbours
from tests.llm.support import with_clashing_columns
from tests.support import table

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def recall(result_df, vectors, query_ids, k):
    """Validate the ranks, ordering and scores, then return recall@k."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows, hits = sorted(result_df.collect()), 0
    for query_id in query_ids:
        neighbours = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        for row in neighbours:
            exact_score = np.dot(vectors[query_id], vectors[row.vec_id])
            assert row.score == pytest.approx(exact_score, abs=1e-12)
        ranked_ids = ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))]
        hits += len(
            {row.vec_id for row in neighbours}
            & set(ranked_ids[ranked_ids != query_id][:k].tolist())
        )
    return hits / (k * len(query_ids))


def test_job_has_high_recall(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    vectors = dict(
        jobs.read_table(spark, data_dir, "embeddings")["vec_id", "embedding"].collect()
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        recall(jobs.similar_embeddings(spark, data_dir), vectors, query_ids, 20) >= 0.98
    )


def test_recall_with_varying_norms_and_duplicates_across_blocks(spark):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((900, 12)) * rng.lognormal(0, 1, (900, 1))
    matrix[::3] = 4 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, list(vectors.items()), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = nearest_neighbours(
        vectors_df, queries_df, 10, block_vectors=250, block_queries=20
    )
    assert recall(result_df, vectors, range(0, 900, 20), 10) >= 0.98


def test_collision_counting_prunes_most_candidates():
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((8000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(len(matrix)), matrix, miss_rate=0.02)
    for query_id, search in enumerate(index.search(np.arange(30), matrix[:30], 20)):
        assert search.is_unverified.mean() > 0.8
        assert (
            np.isin(np.argsort(-matrix @ matrix[query_id])[1:21], search.ids).mean()
            >= 0.9
        )


@pytest.mark.parametrize("schema", [SCHEMA, SCHEMA.replace("DOUBLE", "FLOAT")])
def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark, schema):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    invalid_vectors += [[math.inf, 1.0]]
    valid_rows = [
        (-20, [1.0, 0.0]),
        (9, [2.0, 0.0]),
        *[(8, [2.0, 0.0])] * 2,
        (7, [-1.0, 5.0]),
    ]
    unmatched_rows = [(None, [9.0, 9.0]), (10, [1.0, 1.0, 1.0])]
    vectors_df = with_clashing_columns(
        table(
            spark, [*enumerate(invalid_vectors), *valid_rows, *unmatched_rows], schema
        )
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 7 OR vec_id = 10")
    )
    assert sorted(result_df.collect()) == [
        (-20, 1, 8, 2.0),
        (-20, 2, 9, 2.0),
        (-20, 3, 7, -1.0),
    ]


def test_single_precision_vectors_are_scored_in_double_precision(spark):
    matrix = np.random.default_rng(2).standard_normal((30, 8)).astype(np.float32)
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, list(vectors.items()), SCHEMA.replace("DOUBLE", "FLOAT"))
    for queries_df in (
        vectors_df.filter("vec_id = 0"),
        table(spark, [(0, vectors[0])], SCHEMA),
    ):
        assert (
            recall(nearest_neighbours(vectors_df, queries_df, 29), vectors, [0], 29)
            == 1
        )


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], SCHEMA)
    assert nearest_neighbours(empty_df, empty_df).collect() == []

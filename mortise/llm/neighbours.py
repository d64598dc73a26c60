"""Approximate maximum inner product search using collision counting LSH with virtual rehashing.

Each hash function is a single projection, stored as a sorted array. A vector *collides* with a
query if its projection falls in a window centred on the query's. Vectors with enough collisions
are scored exactly. The search radius and the windows grow until k verified vectors lie within the
radius, without recomputing any hashes (Huang et al., 2015). Each window is a bitset, so collisions
are counted for 64 vectors at a time.

An extra coordinate maps all vectors onto a sphere, where the nearest neighbour has the largest
inner product. Spark partitions vectors and queries into blocks, searches each pair of blocks (a
cell) in one task and merges the top-k results. Equal block sizes minimise the number of vectors
shuffled per pair searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mortise.functions.columns import column
from mortise.plans.sizing import shuffle_partitions

# Bit width of the collision counters, and a query batch size that keeps them in the CPU cache.
_COUNT_DIGITS, _QUERIES_AT_ONCE = 8, 48
_PROJECTIONS, _PAGES = 2**_COUNT_DIGITS - 1, 256
_HALF_WINDOW = 1.5
_RADIUS_GROWTH, _LEAST_RADIUS = 1.25, 0.02
_STANDARD_NORMAL = NormalDist()
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    miss_rate: float = 0.02,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_vectors: int = 8192,
    block_queries: int = 8192,
) -> DataFrame:
    """Return the top ``k`` neighbours of each query by inner product.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Scores are exact and in
    double precision, and ties are broken by the smaller id. ``miss_rate`` is the probability of
    missing a vector at the k-th neighbour's distance; closer vectors are missed less often. Each
    query is searched against all vectors of the same dimension, excluding the one with its own id.
    If there are fewer than ``k``, all of them are returned.

    Rows are skipped if the id or vector is null, or if the vector is empty, all zeros, or has a
    null or non-finite component. Duplicate ids keep the lexicographically smallest vector. An empty
    input gives an empty result, and other columns are ignored.
    """
    if k < 1 or not 0 < miss_rate < 1:
        raise ValueError("k must be positive, and miss_rate between 0 and 1")
    vector_blocks = max(1, math.ceil(vectors.count() / block_vectors))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    query_blocks = max(
        math.ceil(queries.count() / block_queries), math.ceil(cores / vector_blocks)
    )

    def assign_cells(
        df: DataFrame, is_query: bool, n_blocks: int, n_replicas: int
    ) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(n_blocks))
        partner_block = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1))
        )
        replicated_df = _prepare_vectors(df, id_col, vector_col).withColumn(
            "partner", partner_block
        )
        cell = (
            block * n_replicas + F.col("partner")
            if is_query
            else F.col("partner") * n_blocks + block
        )
        return replicated_df.select(
            cell.alias("cell"), F.lit(is_query).alias("is_query"), "id", "vector"
        )

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, k, miss_rate)

    cells_df = assign_cells(vectors, False, vector_blocks, query_blocks).union(
        assign_cells(queries, True, query_blocks, vector_blocks)
    )
    max_tasks = max(shuffle_partitions(vectors.sparkSession), cores)
    n_tasks = min(vector_blocks * query_blocks, max_tasks)
    scored_df = (
        cells_df.withColumn("task", (F.col("cell") % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "cell", F.size("vector"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass
class QuerySearchState:
    """Search state for one query in one block, with its current top-k ``ids`` and ``scores``."""

    query: np.ndarray
    length: float
    centres: np.ndarray
    radius: float
    is_unverified: np.ndarray
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    is_finished: bool = False


class CollisionIndex:
    """LSH index of sorted random projections for one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, miss_rate: float) -> None:
        self.ids, self.vectors = ids, vectors
        self._longest = _max_norm(vectors)
        scaled = vectors / self._longest
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        points = np.column_stack([scaled, extra_coord])
        self._directions = _directions(points.shape[1])
        self._pilot = points[:: math.ceil(len(ids) / _PAGES)]

        # Offset the projections into disjoint ranges so a single binary search covers them all.
        self._reach = math.sqrt(points.shape[1]) + 1
        self._shifts = np.arange(_PROJECTIONS) * 2 * self._reach
        page_of_rank = np.arange(len(ids)) * _PAGES // len(ids)
        page_ends = (
            np.searchsorted(page_of_rank, np.arange(_PAGES - 1), side="right") - 1
        )
        # Per projection and page, a prefix bitset of the vectors in all earlier pages.
        # A window is the difference of two prefixes.
        self._before = []
        self._fences = np.empty((_PROJECTIONS, _PAGES - 1))
        for projection, values in enumerate(self._directions @ points.T):
            order = np.argsort(values)
            pages = np.zeros((_PAGES + 1, math.ceil(len(ids) / 64)), np.uint64)
            word_idx = (page_of_rank + 1) * pages.shape[1] + (order >> 6)
            np.add.at(pages.ravel(), word_idx, 1 << (order & 63).astype(np.uint64))
            self._before.append(np.bitwise_or.accumulate(pages))
            self._fences[projection] = (
                values[order[page_ends]] + self._shifts[projection]
            )

        p_collision = 2 * _STANDARD_NORMAL.cdf(_HALF_WINDOW) - 1
        std = math.sqrt(_PROJECTIONS * p_collision * (1 - p_collision))
        self.threshold = int(
            _PROJECTIONS * p_collision + _STANDARD_NORMAL.inv_cdf(miss_rate) * std
        )

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[QuerySearchState]:
        """Widen each query's windows until ``k`` verified vectors lie within its radius."""
        states = [self._begin(*query, k) for query in zip(ids, queries)]
        pending = states
        while pending:
            for start in range(0, len(pending), _QUERIES_AT_ONCE):
                batch = pending[start : start + _QUERIES_AT_ONCE]
                for state, is_candidate in zip(batch, self._frequent(batch)):
                    self._verify(state, is_candidate, k)
            pending = [state for state in pending if not state.is_finished]
        return states

    def _begin(self, query_id: int, query: np.ndarray, k: int) -> QuerySearchState:
        norm = _max_norm(query[None])
        point = np.append(query / norm, 0)
        radius = self._first_radius(point, k)
        return QuerySearchState(
            query, norm, self._directions @ point, radius, self.ids != query_id
        )

    def _frequent(self, states: list[QuerySearchState]) -> np.ndarray:
        """Return a query-by-vector mask of the pairs whose collision count meets the threshold."""
        mask = ~np.uint64(0)
        for bit, plane in enumerate(_count_bits(self._windows(states), _COUNT_DIGITS)):
            mask = mask & plane if self.threshold >> bit & 1 else mask | plane
        mask_bytes = mask.astype("<u8").view(np.uint8)
        return np.unpackbits(
            mask_bytes, axis=1, count=len(self.ids), bitorder="little"
        ).view(bool)

    def _windows(self, states: list[QuerySearchState]) -> Iterator[np.ndarray]:
        """For each projection, yield per-query bitsets of vectors in pages the window overlaps."""
        centres = np.column_stack([state.centres for state in states])
        half_width = _HALF_WINDOW * np.array([state.radius for state in states])
        bounds = np.clip(
            [centres - half_width, centres + half_width], -self._reach, self._reach
        )
        pages = np.searchsorted(self._fences.ravel(), bounds + self._shifts[:, None])
        pages -= np.arange(_PROJECTIONS)[:, None] * (_PAGES - 1)
        for prefixes, start, end in zip(self._before, pages[0], pages[1] + 1):
            yield prefixes.take(start, axis=0) ^ prefixes.take(end, axis=0)

    def _verify(
        self, state: QuerySearchState, is_candidate: np.ndarray, k: int
    ) -> None:
        """Score the new candidates, then update the top-k, the finished flag and the radius."""
        new_idx = np.flatnonzero(is_candidate & state.is_unverified)
        state.is_unverified[new_idx] = False
        # Unlike matmul, einsum rounds identical vectors identically, which preserves ties.
        scores = np.append(
            state.scores, np.einsum("ij,j->i", self.vectors[new_idx], state.query)
        )
        ids = np.append(state.ids, self.ids[new_idx])
        kth_score = np.partition(scores, -k)[-k] if len(scores) >= k else -math.inf
        shortlist = np.flatnonzero(scores >= kth_score)
        top_k = shortlist[np.lexsort((ids[shortlist], -scores[shortlist]))[:k]]
        state.ids, state.scores = ids[top_k], scores[top_k]

        kth_distance = math.sqrt(
            max(2 - 2 * kth_score / state.length / self._longest, 0)
        )
        state.is_finished = (
            kth_distance <= state.radius or not state.is_unverified.any()
        )
        state.radius = min(state.radius * _RADIUS_GROWTH, kth_distance)

    def _first_radius(self, point: np.ndarray, k: int) -> float:
        """Estimate the k-th neighbour's distance, assuming normally distributed inner products."""
        products = self._pilot @ point
        top_fraction = min(k / len(self.ids), 0.5)
        estimate = (
            products.mean()
            + _STANDARD_NORMAL.inv_cdf(1 - top_fraction) * products.std()
        )
        return math.sqrt(max(2 - 2 * estimate, _LEAST_RADIUS**2))


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return one valid ``vector`` per ``id``. Float32 vectors are not upcast until the search."""
    vector = column(vector_col)
    if df.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    # Spark sorts NaN above infinity, and array_contains returns null if the value is absent and
    # the array contains nulls.
    is_finite = (max_value < math.inf) & ~F.array_contains(vector, -math.inf)
    is_valid = is_finite & ((min_value != 0) | (max_value != 0))
    valid_df = df.filter(column(id_col).isNotNull() & is_valid)
    return valid_df.groupBy(column(id_col).cast("long").alias("id")).agg(
        F.min(vector).alias("vector")
    )


def _search_cell(cell: pa.Table, k: int, miss_rate: float) -> pa.Table:
    cell = cell.sort_by("id")
    ids = cell["id"].to_numpy()
    is_query = cell["is_query"].to_numpy()
    vectors = (
        pc.list_flatten(cell["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(ids), -1)
    )
    if is_query.all() or not is_query.any():
        return _RESULT_SCHEMA.empty_table()
    index = CollisionIndex(ids[~is_query], vectors[~is_query], miss_rate)
    states = index.search(ids[is_query], vectors[is_query], k)
    vec_ids, scores = zip(*((state.ids, state.scores) for state in states))
    query_ids = np.repeat(ids[is_query], list(map(len, vec_ids)))
    return pa.table(
        [query_ids, np.concatenate(vec_ids), np.concatenate(scores)],
        schema=_RESULT_SCHEMA,
    )


def _count_bits(bitsets: Iterator[np.ndarray], n_bits: int) -> list[np.ndarray]:
    """Sum the next ``2 ** n_bits - 1`` bitsets per position, returning bit planes, lowest first."""
    carry, planes = next(bitsets), []
    if n_bits > 1:
        for a, b in zip(
            _count_bits(bitsets, n_bits - 1), _count_bits(bitsets, n_bits - 1)
        ):
            half_sum = a ^ b
            planes.append(half_sum ^ carry)
            carry = a & b | half_sum & carry
    return [*planes, carry]


def _max_norm(vectors: np.ndarray) -> float:
    """Return the largest L2 norm, rescaling first to avoid overflow and underflow."""
    scale = np.abs(vectors).max()
    return scale * np.sqrt(((vectors / scale) ** 2).sum(axis=1).max())


def _directions(dimensions: int) -> np.ndarray:
    """Generate unit-variance random directions in orthogonal sets to stabilise collision counts."""
    rng = np.random.default_rng(0)
    basis_size = min(dimensions, _PROJECTIONS)
    bases = [
        np.linalg.qr(rng.standard_normal((dimensions, basis_size))).Q.T
        for _ in range(math.ceil(_PROJECTIONS / basis_size))
    ]
    return np.vstack(bases)[:_PROJECTIONS] * math.sqrt(dimensions)

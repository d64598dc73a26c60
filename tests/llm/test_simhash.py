"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from mortise.llm import jobs
from mortise.llm.simhash import (
    PigeonringFilter,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import to_multiset, table


def fingerprint(text):
    lowercased = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = lowercased.encode().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_groups(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_components(
        distinct_fingerprints, close_pairs(distinct_fingerprints, 2)
    )
    for doc_id, doc_fp in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, fp in doc_fingerprints
            if fp in components[doc_fp] and other_id is not None
        ]
        yield doc_id, doc_fp, min(member_ids, default=None)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_edge_case_documents_match_reference(spark):
    base_words = random_text(400, 1).split()
    texts = [None, "", " \n", "One", "ONE", "one two", "É b c", "é b c", "a\u00a0b c"]
    texts += [
        " ".join([*base_words[:n], "changed", *base_words[n + 1 :]])
        for n in range(0, 400, 10)
    ]
    rows = [*enumerate(texts), (3, "One"), (None, "one two"), (None, "alone")]
    rows.append((-4, random_text(70_000, 2)))
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, rows))
    )
    expected = [
        (i, to_signed_int64(fp), group_id) for i, fp, group_id in reference_groups(rows)
    ]
    assert to_multiset(groups_df) == Counter(expected)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(2, 2048), (2, 40), (3, 100), (0, 40)]
)
def test_edges_give_same_components_as_all_pairs_comparison(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    centre, fingerprints = rng.getrandbits(64), set()
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(2, 4))
        fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    # Add a second cluster that differs from the first only in the bits used to split the first.
    fingerprints |= {fp ^ 0xFFF for fp in fingerprints}
    random_walk = rng.getrandbits(64)
    for _ in range(200):
        random_walk ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.add(random_walk)
    fingerprints_df = table(
        spark, [(to_signed_int64(fp),) for fp in fingerprints], "fingerprint BIGINT"
    )
    signed_edges = to_multiset(
        build_fingerprint_edges(fingerprints_df, distance, bucket_size)
    )
    edges = [(a % 2**64, b % 2**64) for a, b in signed_edges]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, close_pairs(fingerprints, distance)
    )


def test_pigeonring_accepts_all_two_bit_differences_and_longer_chains_prune():
    pigeonring = PigeonringFilter(2)
    rotations = [pigeonring.chains(-1, start) for start in range(pigeonring.segments)]

    def passes_filter(bits, chains):
        difference = np.uint64(sum(1 << bit for bit in bits))
        return all(
            np.bitwise_count(difference & chain) <= n for n, chain in enumerate(chains)
        )

    assert all(
        any(passes_filter(bits, rotation) for rotation in rotations)
        for bits in combinations(range(64), 2)
    )
    assert passes_filter((30, 40), rotations[0][:1]) and not passes_filter(
        (30, 40), rotations[0][:2]
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (5, "a b c"),
        (2, "A B C"),
        (2, "A B C"),
        (7, None),
        (9, ""),
        (None, "a b c"),
        (1, "d"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    expected = [(2, "A B C"), (7, None), (None, "a b c"), (1, "d")]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == Counter(expected)


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicates_job_matches_reference(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    rows = (
        jobs.read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (i, f"{fp:016x}", group_id) for i, fp, group_id in reference_groups(rows)
    ]
    assert to_multiset(jobs.near_duplicates(spark, data_dir)) == Counter(expected)

"""Tests for cross-polytope LSH near-duplicate search against brute-force cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from boxtally.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from boxtally.llm.embedding_dedup import cluster_by_cosine
from tests.llm.corpora import collect_row_counts, brute_force_clusters

SCHEMA = "vec_id long, embedding array<double>, kept string, block string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "clash", None) for row in rows], SCHEMA)


def rotate_to_cosine(rng, vectors, cosine):
    """Return random unit vectors with the given cosine similarity to the input vectors."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)) == pytest.approx(np.array(signs) / 4)


@pytest.mark.parametrize("n_vectors", [10**3, 10**9])
def test_tuning_maintains_recall_across_dataset_sizes(n_vectors):
    rng = np.random.default_rng(7)
    hash_family = CrossPolytopeHash.tuned(64, n_vectors, 0.95, 0.99, probes=4, seed=0)
    vectors = rng.standard_normal((1000, 50))
    a = hash_family.buckets(vectors)
    b = hash_family.buckets(rotate_to_cosine(rng, vectors, 0.95))
    assert ((a == b[:, :, :1]) | (b == a[:, :, :1])).any(axis=(1, 2)).mean() > 0.97


def test_match_counts_and_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((120, 64))
    dense_cluster = rotate_to_cosine(
        rng, np.repeat(base_vectors[:1], 150, axis=0), 0.985
    )
    chain = [base_vectors[1:2]]
    for _ in range(20):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.965))
    above_threshold = rotate_to_cosine(rng, base_vectors[2:60], 0.9501)
    below_threshold = rotate_to_cosine(rng, base_vectors[60:], 0.9499)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                dense_cluster,
                dense_cluster[:9],
                *chain,
                5 * above_threshold,
                below_threshold,
            ]
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    ids = range(len(vectors))
    expected = brute_force_clusters(ids, lambda a, b: similarities[a, b] >= 0.95)
    result = cluster_by_cosine(table(spark, enumerate(vectors.tolist())), block_size=16)
    assert collect_row_counts(result) == Counter(
        (n, degree, min_id, n == min_id) for n, (min_id, degree) in zip(ids, expected)
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e200, 2e200]),
    ]
    rows += [
        (None, [1e-200, 2e-200]),
        (22, [1.0, 2.0, 0.0]),
        (23, [-1.0, -2.0]),
        (24, [3.0]),
    ]
    rows += [(25, [1.0] * 300), (26, [2.0] * 300)]
    assert collect_row_counts(cluster_by_cosine(table(spark, rows))) == Counter(
        [(n, 0, n, True) for n in (*range(12), 22, 23, 24)]
        + [(20, 3, 20, True)] * 2
        + [
            (21, 3, 20, False),
            (None, 3, 20, False),
            (25, 1, 25, True),
            (26, 1, 25, False),
        ]
    )


def test_empty_input(spark):
    assert cluster_by_cosine(table(spark, [])).collect() == []

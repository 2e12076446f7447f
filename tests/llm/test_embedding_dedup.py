"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from loanrisk.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from loanrisk.llm.embedding_dedup import near_duplicate_vectors
from tests.llm.corpus import collect_by_id, smallest_linked, with_conflicting_columns


def groups(spark, rows):
    embeddings_df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    )
    return collect_by_id(
        near_duplicate_vectors(with_conflicting_columns(embeddings_df))
    )


def make_pairs_with_cosine(rng, count, dimension, cosine):
    bases, _ = np.linalg.qr(rng.normal(size=(count, dimension, 2)))
    return bases[:, :, 0], bases @ [cosine, math.sqrt(1 - cosine**2)]


def test_fast_transform_matches_hadamard_matrix():
    hadamard_2x2 = np.array([[1.0, 1], [1, -1]])
    assert np.array_equal(
        hadamard_transform(np.eye(8)),
        np.kron(hadamard_2x2, np.kron(hadamard_2x2, hadamard_2x2)),
    )


@pytest.mark.parametrize("count, dimension", [(500, 64), (50_000, 10), (10**9, 100)])
def test_tuned_lsh_reaches_target_recall_at_threshold(count, dimension):
    lsh = CrossPolytopeHash.tuned(count, dimension, cosine=0.9, recall=0.99)
    left, right = make_pairs_with_cosine(np.random.default_rng(1), 400, dimension, 0.9)
    collisions = [
        (lsh.buckets(left, table) == lsh.buckets(right, table)[:, :1]).any(axis=1)
        for table in range(lsh.tables)
    ]
    assert np.any(collisions, axis=0).mean() >= 0.96


def test_dense_clusters_duplicates_and_threshold_pairs_match_brute_force(spark):
    rng = np.random.default_rng(2)
    clustered = rng.normal(size=64) + rng.normal(0, 0.05, (700, 64))
    # This cluster is too spread out to treat as a clique: pairwise cosine similarity is about 0.97.
    clustered = np.vstack([clustered, np.eye(64)[0] + rng.normal(0, 0.022, (900, 64))])
    above_threshold = make_pairs_with_cosine(rng, 60, 64, 0.97)
    below_threshold = make_pairs_with_cosine(rng, 60, 64, 0.8999)
    vectors = rng.permutation(
        np.vstack(
            [
                clustered,
                clustered[:20],
                clustered[:5] * 3,
                *above_threshold,
                *below_threshold,
            ]
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = smallest_linked(range(len(vectors)), np.argwhere(adjacency).tolist())
    assert groups(spark, enumerate(vectors.tolist())) == {
        vec_id: (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    }


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, start=10),
        (1, [1e200, 1e200]),
        (2, [1e-200, 1.1e-200]),
        (2, [-1.0, 0.0]),
        (3, [1.0, 1.0, 0.0]),
        (3, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    singletons = {vec_id: (vec_id, 0, vec_id, True) for vec_id in (3, *range(10, 22))}
    assert groups(spark, rows) == {
        1: (1, 1, 1, True),
        2: (2, 1, 1, False),
        **singletons,
    }


def test_handles_empty_input(spark):
    assert groups(spark, []) == {}

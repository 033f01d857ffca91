"""Test embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np

from quayside.llm.embedding_dedup import StableHashing, similar_vectors
from tests.llm.corpus import find_connected_components
from tests.support.building import create_df
from tests.support.compare import assert_rows_equal

SCHEMA = "vec_id bigint, embedding array<double>, vector string"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_neighbor_counts_and_components_match_brute_force(spark, nothing_is_small):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 24))
    loose_clusters = np.repeat(centroids, 5, axis=0) + rng.normal(0, 0.22, (300, 24))
    dense_cluster = centroids[0] + rng.normal(0, 0.03, (700, 24))
    vectors = np.vstack(
        [
            loose_clusters * rng.uniform(0.1, 9, (300, 1)),
            dense_cluster,
            loose_clusters[:40],
            loose_clusters[[7] * 200],
        ]
    )
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    df = create_df(
        spark,
        SCHEMA,
        [(vec_id, vector, "clash") for vec_id, vector in enumerate(vectors.tolist())],
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), root_id, vec_id == root_id)
        for vec_id, root_id in components.items()
    ]
    assert_rows_equal(similar_vectors(df, recall=0.99999), expected)


def test_lsh_meets_recall_at_threshold_and_random_pairs_rarely_collide():
    rng = np.random.default_rng(2)
    anchors = normalize_vectors(rng.normal(size=(2000, 64)))
    unrelated = normalize_vectors(rng.normal(size=(2000, 64)))
    orthogonal = normalize_vectors(
        unrelated - anchors * (anchors * unrelated).sum(axis=1, keepdims=True)
    )
    lsh = StableHashing.sized_for(10_000, threshold=0.95, recall=0.99, seed=0)

    def compute_collision_rate(candidates: np.ndarray) -> float:
        return (lsh.buckets(anchors) == lsh.buckets(candidates)).any(axis=1).mean()

    assert (
        compute_collision_rate(0.95 * anchors + math.sqrt(1 - 0.95**2) * orthogonal)
        > 0.98
    )
    assert compute_collision_rate(unrelated) < 0.005


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [(None, [2.0, 2.0]), (30, [1.0, -1.0]), (30, [1.0, -1.0])]
    assert_rows_equal(
        similar_vectors(create_df(spark, SCHEMA, [(*row, None) for row in rows])),
        [(vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22]]
        + [
            (20, 2, 20, True),
            (21, 2, 20, False),
            (None, 2, 20, False),
            (30, 1, 30, True),
            (30, 1, 30, True),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert similar_vectors(create_df(spark, SCHEMA, [])).isEmpty()

import math

import numpy as np
import pytest

from saltwing.llm import jobs
from saltwing.llm.vector_dedup import LshConfig, find_near_duplicate_vectors
from tests.llm.corpus import find_connected_components, embeddings
from tests.support.settings import cluster_like


def brute_force_dedup(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    component_ids = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    return sorted(
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(1))
    )


def rotate_vectors(rng, vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each input vector."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


@pytest.mark.parametrize("large", [False, True])
def test_chains_dense_clusters_and_exact_duplicates_match_brute_force(spark, large):
    rng = np.random.default_rng(1)
    steps = [rng.standard_normal((40, 32))]
    for cosine in (0.951, 0.96, 0.949, 0.99):
        steps.append(3 * rotate_vectors(rng, steps[-1], cosine))
    dense_cluster = np.vstack(
        [
            rotate_vectors(rng, np.tile(steps[0][0], (150, 1)), cosine)
            for cosine in (0.997, 0.985)
        ]
    )
    vectors = (
        np.vstack(
            [*steps, dense_cluster, np.tile(dense_cluster[0], (200, 1)), steps[1][:5]]
        )
        .astype(np.float32)
        .astype(float)
    )
    ids = (rng.permutation(len(vectors)) - 50).tolist()
    with cluster_like(spark, large):
        actual = find_near_duplicate_vectors(
            embeddings(spark, zip(ids, vectors.tolist())), tile_rows=48
        ).collect()
    assert sorted(actual) == brute_force_dedup(ids, vectors)


def test_edge_case_vectors_are_kept_as_singletons(spark):
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2 + [[1.0, 1.0, 0.0]]
    duplicates = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    actual = find_near_duplicate_vectors(
        embeddings(
            spark, [*enumerate(edge_cases), *duplicates, (None, [1.0, 1.0])], "double"
        )
    ).collect()
    singletons = {
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(edge_cases)), None]
    }
    assert len(actual) == len(singletons) + 3
    assert set(map(tuple, actual)) == singletons | {
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
    }


@pytest.mark.parametrize("corpus_size", [1000, 10**9])
def test_lsh_recall_at_threshold_is_high_across_corpus_sizes(corpus_size):
    rng = np.random.default_rng(2)
    lsh_config = LshConfig.fitting(corpus_size)
    vectors = rng.standard_normal((5000, 64))
    differing_bits = lsh_config.sketches(vectors) ^ lsh_config.sketches(
        rotate_vectors(rng, vectors, 0.95)
    )
    collisions = ~(differing_bits[:, None] & lsh_config.masks).any(axis=2)
    within_distance = (
        np.bitwise_count(differing_bits.view(np.uint64)).sum(axis=1)
        <= lsh_config.max_differing
    )
    assert (collisions.any(axis=1) & within_distance).mean() > 0.999


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).count() == 0


def test_near_duplicate_embeddings_job_matches_brute_force(spark, sample):
    ids, vectors = zip(
        *jobs.read_table(spark, sample, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    result_df = jobs.near_duplicate_embeddings(spark, sample)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert sorted(result_df.collect()) == brute_force_dedup(ids, np.array(vectors))

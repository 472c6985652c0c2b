"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from stormkin.llm.embedding_dedup import find_cosine_components
from tests.support import assert_rows_equal

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_embedding_dedup(vectors, labels, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & np.equal.outer(
        labels, labels
    )
    components = np.arange(len(vectors))
    while (
        (propagated := np.where(adjacency, components, len(components)).min(axis=1))
        != components
    ).any():
        components = propagated
    return [
        (i, int(adjacency[i].sum()) - 1, root, root == i)
        for i, root in enumerate(components.tolist())
    ]


@pytest.mark.parametrize(("dimensions", "block_vectors"), [(5, 40), (48, 2048)])
def test_components_match_brute_force(corpus, dimensions, block_vectors):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(60, dimensions))
    vectors = centroids[rng.zipf(1.5, 700) % 60] + 0.27 * rng.normal(
        size=(700, dimensions)
    )
    vectors[::9] = vectors[1]
    labels = rng.zipf(2.0, 700) % 50
    rows = list(zip(range(700), vectors.tolist(), labels.tolist()))
    result_df = find_cosine_components(
        corpus(rows, VECTORS_SCHEMA), label_col="label", block_vectors=block_vectors
    )
    assert_rows_equal(result_df, reference_embedding_dedup(vectors, labels, 0.93))


def test_edge_case_vectors(corpus):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 100)]
    rows += [
        (20, [3.0, 4.0], None),
        (21, [3.0, 4.0], None),
        (22, [3.0, 4.0, 0.0], 1),
        (None, [3.0, 4.0], 1),
    ]
    rows += [
        (1, [3.0, 4.0], 1),
        (1, [3.0, 4.0], 1),
        (1, [-3.0, 0.0], 1),
        (2, [3 * 2.0**900, 2.0**902], 1),
    ]
    # This vector's cosine similarity to vectors 1 and 2 is exactly the threshold.
    rows += [(3, [0.0, 1.0], 1)]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (20, 21, 22, *range(100, 112))
    ]
    result_df = find_cosine_components(
        corpus(rows, VECTORS_SCHEMA), threshold=0.8, label_col="label"
    )
    assert_rows_equal(
        result_df, [*singletons, (1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    )


def test_empty_table(corpus):
    assert_rows_equal(find_cosine_components(corpus([], VECTORS_SCHEMA)), [])

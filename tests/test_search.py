"""Test that nearest-neighbor search matches brute force while comparing far fewer pairs."""

from unittest import mock

import numpy as np
import pytest
from pyspark import SparkContext

from stormkin.operators import search, tiles
from stormkin.operators.search import (
    find_approximate_nearest_series,
    find_nearest_series,
)
from tests import by_hand
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def points_of(table, monkeypatch):
    """Force small search blocks and return a factory that converts row vectors to a points DataFrame."""
    monkeypatch.setattr(
        tiles, "TILE_SIZE", tiles.TileSize(least_entities=2, most_entities=40)
    )

    def build_points(vectors):
        nonzero_rows = [
            (int(entity), int(hour), vectors[entity, hour])
            for entity, hour in zip(*vectors.nonzero())
        ]
        placeholder_rows = [
            (entity, None, None)
            for entity in np.flatnonzero(~vectors.any(axis=1)).tolist()
        ]
        return table(
            "entity BIGINT, hour INT, value DOUBLE", nonzero_rows + placeholder_rows
        )

    return build_points


def brute_force_nearest(vectors, k):
    for entity, vector in enumerate(vectors):
        distances = np.sqrt(
            np.floor(np.square(vectors - vector) + 1e-9).sum(axis=1)
        ).tolist()
        has_distance = (vector.any() | vectors.any(axis=1)) & (
            np.arange(len(vectors)) != entity
        )
        candidates = np.flatnonzero(has_distance).tolist()
        for rank, neighbor in enumerate(
            sorted(candidates, key=distances.__getitem__)[:k], 1
        ):
            yield entity, rank, neighbor, distances[neighbor]


def test_search_prunes_pairs_with_dissimilar_norms(points_of):
    rng = np.random.default_rng(1)
    vectors = rng.uniform(0.5, 1, (800, 6)) * rng.lognormal(4, 2, (800, 1))
    result = find_nearest_series(points_of(vectors), 3)
    assert_rows_equal(result.rows, brute_force_nearest(vectors, 3))
    assert result.pairs_compared < 0.4 * 800 * 799 / 2


def test_search_handles_truncation_ties_and_empty_series(points_of):
    rng = np.random.default_rng(2)
    vectors = rng.choice([0.5, 0.9, 1.4], (200, 30)) * (
        rng.random((200, 30)) < rng.random((200, 1))
    )
    vectors[::4] = 0
    assert_rows_equal(
        find_nearest_series(points_of(vectors), 3).rows, brute_force_nearest(vectors, 3)
    )


def test_shuffle_volume_scales_linearly_when_no_pairs_can_be_pruned(
    points_of, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    rng = np.random.default_rng(4)
    shuffled_per_entity = []
    for num_entities in (480, 1440):
        vectors = rng.choice([-3.0, 3.0], (num_entities, 16))
        with mock.patch.object(
            search._NeighborSearch,
            "meet",
            autospec=True,
            side_effect=search._NeighborSearch.meet,
        ) as spy:
            assert_rows_equal(
                find_nearest_series(points_of(vectors), 3).rows,
                brute_force_nearest(vectors, 3),
            )
        shuffled_per_entity.append(
            sum(call.args[1].count() for call in spy.call_args_list) / num_entities
        )
    assert shuffled_per_entity[1] < 1.2 * shuffled_per_entity[0]


def test_lsh_search_meets_recall_target_with_exact_distances(points_of):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(150, 24)), 8, axis=0) + 0.15 * rng.normal(
        size=(1200, 24)
    )
    exact_matrix = by_hand.euclidean_matrix(vectors)
    result = find_approximate_nearest_series(points_of(vectors), 5, audited=60)
    rows = collect_rows(result.rows)
    assert (
        len(
            {
                (entity, neighbor)
                for entity, _, neighbor, _ in rows
                if entity != neighbor
            }
        )
        == len(rows)
        == 5 * 1200
    )
    assert all(
        distance == pytest.approx(exact_matrix[entity, neighbor])
        for entity, _, neighbor, distance in rows
    )
    kth_distances = np.sort(exact_matrix)[:, 5]
    assert (
        np.mean(
            [
                exact_matrix[entity, neighbor] <= kth_distances[entity]
                for entity, _, neighbor, _ in rows
            ]
        )
        >= 0.9
    )
    assert result.pairs_compared < 0.6 * 1200 * 1199 / 2

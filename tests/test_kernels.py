"""Randomised tests for the executor-side kernels, run without Spark."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from stormkin.kernels import measures
from stormkin.kernels.graphs import lightest_forest, stars
from stormkin.kernels.linkage import merge_partition_clusters
from tests import by_hand

LINKS_SCHEMA = pa.schema(
    {
        "airport_a": pa.string(),
        "airport_b": pa.string(),
        "total": "double",
        "pairs": "double",
    }
)
GROUPS_SCHEMA = pa.schema(
    {"airport": pa.string(), "rival_gap": "double", "rival": pa.string()}
)
SHAPES = list(itertools.product([0.2, 0.6, 1.0], [1, 3, 1000]))


def make_arrow_table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_slab(values: np.ndarray) -> measures.SeriesChunk:
    return measures.SeriesChunk(values, values != 0)


@pytest.mark.parametrize(
    ("entities", "density", "outlier"),
    [(30, 0.1, 0), (420, 0.1, 0), (420, 0.9, 0), (420, 0.05, 1e11)],
)
def test_squared_difference_sums_match_numpy(entities, density, outlier):
    rng = np.random.default_rng(0)
    values = (
        rng.integers(-9, 99, (20, entities))
        / 3
        * (rng.random((20, entities)) < density)
    )
    values[0] = outlier
    values[:, 1] = values[:, 0]
    squared_diffs = np.square(values[:, :, None] - values[:, None, :])
    assert (
        measures.whole_terms(make_slab(values), make_slab(values))
        == np.floor(squared_diffs + 1e-9).sum(axis=0)
    ).all()
    np.testing.assert_allclose(
        measures.squared_gaps(make_slab(values), make_slab(values)),
        squared_diffs.sum(axis=0),
        1e-9,
    )


@pytest.mark.parametrize(("density", "levels"), SHAPES)
def test_minimum_spanning_forest_and_components_match_kruskal(density, levels):
    for seed in range(10):
        graph = by_hand.random_graph(seed, 25, density / 3, levels)
        src, dst, distances = zip(*by_hand.graph_rows(graph))
        column_names = ["airport_a", "airport_b", "distance", "node_a", "node_b"]
        edges = pa.table([src, dst, distances, src, dst], column_names)
        expected_forest, expected_labels = by_hand.kruskal(graph)
        assert [
            tuple(row.values())[:3] for row in lightest_forest(edges).to_pylist()
        ] == expected_forest
        actual_labels = {
            row["node_b"]: row["node_a"] for row in stars(edges).to_pylist()
        }
        assert actual_labels == {
            code: label for code, label in expected_labels.items() if code != label
        }


def merge_in_random_partitions(
    graph: by_hand.Graph, threshold: float, rng: random.Random
) -> dict[str, str]:
    labels = {code: code for code in by_hand.graph_codes(graph)}
    while True:
        links = {}
        for pair, distance in graph.items():
            if len(clusters := tuple(sorted({labels[code] for code in pair}))) == 2:
                links.setdefault(clusters, []).append(round(distance * 1e6))
        candidates = [
            (np.mean(distances), *pair)
            for pair, distances in links.items()
            if np.mean(distances) <= threshold
        ]
        if not candidates:
            return labels
        directed_edges = candidates + [
            (mean_distance, dst, src) for mean_distance, src, dst in candidates
        ]
        partition_by_label = {
            label: rng.random() < 0.75 for label in sorted(set(labels.values()))
        }
        merged_labels = {}
        for partition in set(partition_by_label.values()):
            local_labels = {
                label
                for label in partition_by_label
                if partition_by_label[label] == partition
            }
            nearest_external = {
                src: (mean_distance, dst)
                for mean_distance, src, dst in sorted(directed_edges)[::-1]
                if dst not in local_labels
            }
            clusters = [
                (label, *nearest_external.get(label, (None, None)))
                for label in local_labels
            ]
            local_links = [
                (*pair, sum(distances), len(distances))
                for pair, distances in links.items()
                if local_labels >= set(pair)
            ]
            result = merge_partition_clusters(
                make_arrow_table(GROUPS_SCHEMA, clusters),
                make_arrow_table(LINKS_SCHEMA, local_links),
                threshold,
                min(candidates)[:2],
            )
            merged_labels |= {
                row["airport"]: row["label"] for row in result.to_pylist()
            }
        labels = {code: merged_labels[label] for code, label in labels.items()}


@pytest.mark.parametrize(("density", "levels"), SHAPES)
def test_partitioned_merging_matches_sequential_average_linkage(density, levels):
    for seed in range(25):
        graph = by_hand.random_graph(seed, 16, density, levels)
        expected = {
            code: label for code, label, _ in by_hand.average_linkage(graph, 4500)
        }
        assert (
            merge_in_random_partitions(graph, 4500e6, random.Random(seed)) == expected
        )

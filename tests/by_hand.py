"""Naive reference implementations of the algorithms, operating on plain Python values.

A *graph* maps each stored pair ``(a, b)``, with ``a < b``, to its distance.
"""

import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import numpy as np

Graph = dict[tuple[str, str], float]


def random_graph(seed: int, size: int, density: float, levels: int) -> Graph:
    """Generate a random distance graph with edge-case codes; fewer distance ``levels`` give more ties."""
    rng = random.Random(seed)
    codes = sorted(
        ["", " A", "a", "Å", "A-1"] + [f"N{number:03d}" for number in range(size - 5)]
    )
    pairs = [
        pair for pair in itertools.combinations(codes, 2) if rng.random() < density
    ]
    return {pair: rng.randrange(levels + 1) * 10_000 / levels for pair in pairs}


def graph_rows(graph: Graph) -> list[tuple]:
    return [(*pair, distance) for pair, distance in graph.items()]


def graph_codes(graph: Graph) -> list[str]:
    return sorted({code for pair in graph for code in pair})


def gap(graph: Graph, code_a: str, code_b: str) -> float:
    return graph.get((min(code_a, code_b), max(code_a, code_b)), 0.0)


def square_matrix(graph: Graph, codes: list[str]) -> np.ndarray:
    return np.array(
        [[gap(graph, code_a, code_b) for code_b in codes] for code_a in codes]
    )


def cost(graph: Graph, airports: list[str], medoids: list[str]) -> float:
    return sum(
        min(gap(graph, airport, medoid) for medoid in medoids) for airport in airports
    )


def nearest(graph: Graph, airport: str, medoids: list[str]) -> str:
    """Return the airport itself if it is a medoid, else its nearest medoid, breaking ties by list order."""
    return min(
        medoids, key=lambda medoid: (medoid != airport, gap(graph, airport, medoid))
    )


def kmedoids(
    graph: Graph, airports: list[str], medoids: list[str]
) -> tuple[list[str], int]:
    """Run k-medoids and return the final medoids and the number of iterations."""
    for iteration in range(1, 21):
        clusters = defaultdict(list)
        for airport in airports:
            clusters[nearest(graph, airport, medoids[::-1])].append(airport)
        new_medoids = [
            min(
                (
                    sum(round(gap(graph, a, b) * 1e6) for b in clusters[medoid]),
                    a != medoid,
                    a,
                )
                for a in clusters[medoid]
            )[-1]
            for medoid in medoids
        ]
        if new_medoids == medoids:
            return medoids, iteration
        medoids = new_medoids
    return medoids, 20


def greedy_medoids(graph: Graph, airports: list[str], num_medoids: int) -> list[tuple]:
    scaled_graph = {pair: round(distance * 1e6) for pair, distance in graph.items()}
    medoids, rows = [], []
    for step in range(1, min(num_medoids, len(airports)) + 1):
        total, medoid = min(
            (cost(scaled_graph, airports, [*medoids, a]), a)
            for a in airports
            if a not in medoids
        )
        medoids.append(medoid)
        rows.append((step, medoid, total / 1e6))
    return rows


def kruskal(graph: Graph) -> tuple[list[tuple], dict[str, str]]:
    """Return the sorted minimum spanning forest edges and the smallest code in each code's component."""
    labels, forest = {code: code for code in graph_codes(graph)}, []
    for distance, code_a, code_b in sorted(
        (distance, *pair) for pair, distance in graph.items()
    ):
        target, source = sorted((labels[code_a], labels[code_b]))
        if target != source:
            forest.append((code_a, code_b, distance))
            labels = {
                code: target if label == source else label
                for code, label in labels.items()
            }
    return forest, labels


def average_linkage(graph: Graph, radius: float) -> list[tuple]:
    labels = {code: code for code in graph_codes(graph)}
    links = {pair: (round(distance * 1e6), 1) for pair, distance in graph.items()}
    while candidates := [
        (Fraction(*s), *pair)
        for pair, s in links.items()
        if s[0] <= radius * 1e6 * s[1]
    ]:
        _, target, source = min(candidates)
        labels = {
            code: target if label == source else label for code, label in labels.items()
        }
        for pair in [pair for pair in links if source in pair]:
            total, count = links.pop(pair)
            merged_pair = tuple(
                sorted(target if code == source else code for code in pair)
            )
            if target not in pair:
                previous = links.get(merged_pair, (0, 0))
                links[merged_pair] = (previous[0] + total, previous[1] + count)
    sizes = Counter(labels.values())
    return [(code, label, sizes[label]) for code, label in labels.items()]


def dense_average_linkage(distances: np.ndarray, radius: float) -> np.ndarray:
    """Label each row with the smallest row index in its cluster, given a dense integer-valued matrix."""
    totals = distances.copy()
    sizes = np.ones(len(distances))
    labels = np.arange(len(distances))
    np.fill_diagonal(totals, np.inf)
    means = totals.copy()
    while means.flat[min_index := means.argmin()] <= radius:
        target, source = divmod(min_index, len(means))
        labels[labels == source] = target
        sizes[target] += sizes[source]
        totals[target] = totals[:, target] = totals[target] + totals[source]
        totals[source] = totals[:, source] = means[source] = means[:, source] = np.inf
        means[target] = means[:, target] = totals[target] / (sizes[target] * sizes)
    return labels


def propagate_labels(
    graph: Graph, cluster_lines: dict[str, int], radius: float
) -> list[tuple]:
    members = {line: set(line.replace('"', "").split(",")) for line in cluster_lines}
    unlabeled = set(graph_codes(graph)).difference(*members.values())
    neighbors = defaultdict(set)
    for (code_a, code_b), distance in graph.items():
        if distance <= radius:
            neighbors[code_a].add(code_b)
            neighbors[code_b].add(code_a)
    rows = []
    for round_no in itertools.count(1):
        votes = {
            a: min((-len(neighbors[a] & members[line]), line) for line in cluster_lines)
            for a in unlabeled
        }
        assigned = {airport: vote for airport, vote in votes.items() if vote[0]}
        if not assigned:
            return rows + [(airport, None, None, None) for airport in unlabeled]
        for airport, (negated_count, line) in assigned.items():
            rows.append((airport, cluster_lines[line], round_no, -negated_count))
            members[line].add(airport)
            unlabeled.remove(airport)


def warped_distance(series_a: list[float], series_b: list[float], band: int) -> float:
    @cache
    def min_cost(i: int, j: int) -> float:
        if min(i, j) < 0 or abs(i - j) > band:
            return 0.0 if i == j else math.inf
        return (series_a[i] - series_b[j]) ** 2 + min(
            min_cost(i - 1, j), min_cost(i, j - 1), min_cost(i - 1, j - 1)
        )

    return math.sqrt(min_cost(len(series_a) - 1, len(series_b) - 1))


def euclidean_matrix(vectors: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(vectors - vector, axis=1) for vector in vectors])


def build_dense_vectors(rows: list[tuple]) -> tuple[list[str], np.ndarray]:
    """Return the sorted codes and their dense vectors, built from ``(code, hour, value)`` rows."""
    codes = sorted({code for code, _, _ in rows})
    hour_index = {
        hour: column for column, hour in enumerate({hour for _, hour, _ in rows})
    }
    code_index = {code: row for row, code in enumerate(codes)}
    vectors = np.zeros((len(codes), len(hour_index)))
    for code, hour, value in rows:
        vectors[code_index[code], hour_index[hour]] = value
    return codes, vectors

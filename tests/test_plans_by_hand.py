"""The queries that SQL cannot state, held to brute force or to their stated accuracy."""

import inspect
import itertools
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from stormkin.operators.clustering.samples import sampled_kmedoids
from stormkin.operators.estimates import build_series_sketches
from stormkin.plans import (
    classification,
    distances,
    flights,
    learning,
    medoids,
    neighbors,
    quality,
    structure,
)
from stormkin.plans.__main__ import QUERIES
from stormkin.plans.inputs import (
    ARCHIVED_SERIES_SQL,
    GIVEN_CLUSTERS_SQL,
    HOUR_SQL,
    PAIRED_HOURS_SQL,
    SEEDS_SQL,
    SUPPLIED_MATRIX_SQL,
    flight_series_sql,
    initial_medoids,
)
from stormkin.schemas import HOUR_COLUMNS, MATRIX_SCHEMA
from stormkin.sources.stage_files import read_records
from stormkin.sources.tables import read_table
from tests import by_hand
from tests.support import assert_rows_equal, data_dir, collect_rows, fetch_sql_rows

QUERIES_WITHOUT_SQL = [
    classification.vote_propagation,
    distances.approx_distance_matrix,
    distances.warped_profile_distance,
    flights.approx_airport_delay_stats,
    learning.series_cluster_classifier,
    learning.series_kmeans,
    learning.series_principal_components,
    medoids.greedy_initial_medoids,
    medoids.kmedoids_multi_start,
    medoids.kmedoids_swap_refine,
    medoids.sampled_kmedoids,
    neighbors.approx_distance_quantiles,
    neighbors.approx_nearest_airports,
    structure.airport_similarity_map,
    structure.average_linkage_clusters,
    structure.single_linkage_tree,
    structure.spectral_clusters,
]


def fetch_sql_column(tables: str, statement: str) -> list:
    return [row[0] for row in fetch_sql_rows(tables, statement)]


@pytest.fixture
def graph(tables):
    return {
        (a, b): d
        for a, b, d in fetch_sql_rows(tables, f"WITH {SUPPLIED_MATRIX_SQL} FROM matrix")
    }


@pytest.fixture
def listed(tables):
    return sorted(
        fetch_sql_column(tables, "SELECT DISTINCT airport FROM airports_to_cluster")
    )


@pytest.fixture
def seeds(tables):
    return fetch_sql_column(
        tables, f"WITH {SEEDS_SQL} SELECT medoid FROM seeds ORDER BY seat"
    )


@pytest.fixture
def aligned(tables):
    statement = f"""WITH {ARCHIVED_SERIES_SQL}, {PAIRED_HOURS_SQL}
        SELECT airport, concat_ws(',', {HOUR_SQL}), mean_delay FROM aligned"""
    return by_hand.build_dense_vectors(fetch_sql_rows(tables, statement))


def assert_near_rank(
    ordered: list[float], value: float, fraction: float, slack: float
) -> None:
    first = bisect_left(ordered, value) + 1
    last = bisect_right(ordered, value)
    allowed = slack * len(ordered) + 1
    assert first <= last
    assert first - allowed <= fraction * len(ordered) <= last + allowed


def assert_assigned_to_nearest(
    rows: list[tuple], graph, airports: list[str], count: int
) -> list[str]:
    chosen = sorted({row[1] for row in rows})
    assert len(chosen) == count
    homes = {airport: by_hand.nearest(graph, airport, chosen) for airport in airports}
    expected = [
        (airport, home, by_hand.gap(graph, airport, home))
        for airport, home in homes.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    return chosen


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL, ids=lambda query: query.__name__)
def test_no_rows_give_no_rows(spark, empty_tables, query):
    assert collect_rows(query(spark, empty_tables)) == []


def test_every_query_without_a_statement_is_tested_here():
    unstated = {
        q
        for name, q in QUERIES.items()
        if not hasattr(inspect.getmodule(q), f"{name.upper()}_SQL")
    }
    assert unstated == {*QUERIES_WITHOUT_SQL, learning.neighbor_delay_forecast}


def test_vote_propagation(spark, tables, graph):
    lines = dict(fetch_sql_rows(tables, f"WITH {GIVEN_CLUSTERS_SQL} FROM clusters"))
    assert_rows_equal(
        classification.vote_propagation(spark, tables),
        by_hand.propagate_labels(graph, lines, 5000),
    )


def test_single_linkage_tree(spark, tables, graph):
    forest, _ = by_hand.kruskal(graph)
    expected = [(number, *edge) for number, edge in enumerate(forest, start=1)]
    assert_rows_equal(structure.single_linkage_tree(spark, tables), expected)


def test_average_linkage_clusters(spark, tables, graph):
    assert_rows_equal(
        structure.average_linkage_clusters(spark, tables),
        by_hand.average_linkage(graph, 5000),
    )


def test_warped_profile_distance(spark, tables):
    statement = f"""WITH {ARCHIVED_SERIES_SQL} SELECT airport, flight_hour, avg(mean_delay)
        FROM series WHERE flight_hour BETWEEN 0 AND 23 GROUP BY ALL"""
    days = defaultdict(lambda: [0.0] * 24)
    for airport, hour, mean in fetch_sql_rows(tables, statement):
        days[airport][hour] = mean
    expected = [
        (
            a,
            b,
            by_hand.warped_distance(days[a], days[b], 2),
            math.dist(days[a], days[b]),
        )
        for a, b in itertools.combinations(sorted(days), 2)
    ]
    assert_rows_equal(distances.warped_profile_distance(spark, tables), expected)


def test_greedy_initial_medoids(spark, tables, graph, listed):
    assert_rows_equal(
        medoids.greedy_initial_medoids(spark, tables),
        by_hand.greedy_medoids(graph, listed, 8),
    )


def test_multi_start_follows_the_rules_from_its_own_draws(spark, tables, graph, listed):
    runs = sorted(collect_rows(medoids.kmedoids_multi_start(spark, tables)))
    assert [run[0] for run in runs] == [1, 2, 3, 4, 5]
    assert len({tuple(run[1]) for run in runs}) == 5
    cheapest = min(runs, key=lambda run: run[4])[0]
    for number, starts, final, rounds, cost, best in runs:
        assert len(set(starts) & set(listed)) == 8
        assert (final, rounds) == by_hand.kmedoids(graph, listed, starts)
        assert cost == pytest.approx(by_hand.cost(graph, listed, final))
        assert best == (number == cheapest)


def test_no_single_swap_improves_the_refined_medoids(
    spark, tables, graph, listed, seeds
):
    airports = sorted({*listed, *seeds})
    rows = collect_rows(medoids.kmedoids_swap_refine(spark, tables))
    chosen = assert_assigned_to_nearest(rows, graph, airports, len(seeds))
    cost = by_hand.cost(graph, airports, chosen)
    assert [row[3] for row in rows] == pytest.approx([cost] * len(rows))
    assert cost <= by_hand.cost(
        graph, airports, by_hand.kmedoids(graph, airports, seeds)[0]
    )
    matrix = by_hand.square_matrix(graph, airports)
    for staying in itertools.combinations(map(airports.index, chosen), len(chosen) - 1):
        reach = matrix[list(staying)].min(axis=0, initial=np.inf)
        assert np.minimum(matrix, reach).sum(axis=1).min() >= 0.999 * cost


def test_sampled_medoids_are_nearly_as_good(spark, tables, graph, listed, seeds):
    airports = sorted({*listed, *seeds})
    rows = collect_rows(medoids.sampled_kmedoids(spark, tables))
    chosen = assert_assigned_to_nearest(rows, graph, airports, len(seeds))
    plain, _ = by_hand.kmedoids(graph, airports, seeds)
    assert by_hand.cost(graph, airports, chosen) <= 1.1 * by_hand.cost(
        graph, airports, plain
    )


def test_samples_of_a_fifth_of_the_airports_find_medoids_nearly_as_good(spark):
    tables = data_dir("sf0.01")
    airports, rows = (
        read_table(spark, tables, name)
        for name in ("airports_to_cluster", "delay_distances")
    )
    starts = initial_medoids(spark, tables)
    sampled = collect_rows(sampled_kmedoids(airports, starts, rows, sample_size=30))
    graph = {
        (a, b): d
        for a, b, d in fetch_sql_rows(tables, f"WITH {SUPPLIED_MATRIX_SQL} FROM matrix")
    }
    codes = sorted(row[0] for row in sampled)
    plain, _ = by_hand.kmedoids(graph, codes, starts)
    assert len(codes) >= 150
    assert sum(row[2] for row in sampled) <= 1.1 * by_hand.cost(graph, codes, plain)


def test_a_summary_does_not_grow_with_the_history(spark, table):
    series = spark.range(50_000).selectExpr(
        *[f"CAST(id AS INT) AS {name}" for name in HOUR_COLUMNS],
        "'A' AS airport",
        "1D + id % 7 AS mean_delay",
    )
    assert (
        len(
            build_series_sketches(series, table("airport STRING", [("A",)])).first()[
                "summary"
            ]
        )
        == 1024
    )


def test_clustering_then_classifying_writes_its_two_folders(
    spark, tables, listed, seeds, tmp_path
):
    rows = collect_rows(
        medoids.cluster_then_classify(spark, tables, str(tmp_path / "out"))
    )
    lines, report = (
        collect_rows(spark.read.text(f"{tmp_path}/out/{name}"))
        for name in ("clusters", "report")
    )
    line_of = {code: line for (line,) in lines for code in line.split(",")}
    assert sorted(line_of) == sorted({*listed, *seeds}) and len(lines) == len(seeds)
    assert sorted(report) == sorted(
        (f"{code}--------[{line_of[medoid]}]",) for code, medoid, _ in rows
    )


def test_the_completed_matrix_holds_the_stored_and_the_estimated_pairs(
    spark, tables, graph, tmp_path
):
    estimates = collect_rows(
        quality.matrix_completion(spark, tables, folder := str(tmp_path / "matrix"))
    )
    expected = by_hand.graph_rows(graph) + [
        (a, b, d) for a, b, *_, d in estimates if d is not None
    ]
    assert_rows_equal(read_records(spark, folder, MATRIX_SCHEMA), expected)
    with pytest.raises(FileExistsError):
        quality.matrix_completion(spark, tables, folder)


def test_estimated_distances_are_within_a_tenth(spark, tables):
    true = {
        (a, b): d
        for a, b, _, d in fetch_sql_rows(tables, distances.SERIES_TO_MATRIX_SQL)
    }
    rows = collect_rows(distances.approx_distance_matrix(spark, tables))
    assert sorted(row[:2] for row in rows) == sorted(true)
    assert (
        np.mean([abs(d - true[a, b]) <= 0.1 * true[a, b] for a, b, d in rows]) >= 0.99
    )


def test_nearest_airports_from_flights_are_the_true_ones(spark, tables):
    statement = f"""WITH {flight_series_sql()}
        SELECT airport, concat_ws(',', {HOUR_SQL}), mean_delay FROM series WHERE mean_delay <> 0"""
    codes, vectors = by_hand.build_dense_vectors(fetch_sql_rows(tables, statement))
    true = by_hand.euclidean_matrix(vectors)
    rows = collect_rows(neighbors.approx_nearest_airports(spark, tables))
    assert (
        len({(row[0], row[2]) for row in rows if row[0] != row[2]})
        == len(rows)
        == 5 * len(codes)
    )
    for airport, place, neighbor, distance in rows:
        own = true[codes.index(airport)]
        assert distance == pytest.approx(own[codes.index(neighbor)], rel=1e-9)
        assert distance == pytest.approx(np.sort(own)[place], rel=1e-9)


def test_distance_quantiles(spark, tables, graph):
    ordered = sorted(graph.values())
    rows = sorted(collect_rows(neighbors.approx_distance_quantiles(spark, tables)))
    assert [row[:2] for row in rows] == [
        (p, len(graph)) for p in (1, 5, 10, 25, 50, 75, 90, 99)
    ]
    for percent, _, distance in rows:
        assert_near_rank(ordered, distance, percent / 100, 0.001)


def test_airport_delay_stats(spark, tables):
    statement = f"""WITH {flight_series_sql()}
        SELECT airport, count(*), count(DISTINCT ({HOUR_SQL})),
               coalesce(list(delay ORDER BY delay) FILTER (delay > 0), [])
        FROM observations GROUP BY airport"""
    rows = sorted(collect_rows(flights.approx_airport_delay_stats(spark, tables)))
    for row, (airport, seen, hours, delays) in zip(
        rows, sorted(fetch_sql_rows(tables, statement)), strict=True
    ):
        assert row[:3] == (airport, seen, len(delays))
        assert abs(row[3] - hours) <= max(2, 0.05 * hours)
        if delays:
            assert_near_rank(delays, row[4], 0.5, 0.01)
            assert_near_rank(delays, row[5], 0.95, 0.01)
        else:
            assert row[4:] == (None, None)


def test_kmeans_is_settled_and_repeatable(spark, tables, aligned):
    shapes = {code: v / np.linalg.norm(v) for code, v in zip(*aligned) if v.any()}
    rows = collect_rows(learning.series_kmeans(spark, tables))
    clusters = defaultdict(list)
    for airport, label, _ in rows:
        clusters[label].append(airport)
    assert sorted(row[0] for row in rows) == sorted(shapes)
    assert len(clusters) == 8
    assert all(label == min(members) for label, members in clusters.items())
    centres = {
        label: np.mean([shapes[m] for m in clusters[label]], axis=0)
        for label in clusters
    }
    for airport, label, distance in rows:
        gaps = {
            name: np.linalg.norm(shapes[airport] - centre)
            for name, centre in centres.items()
        }
        assert distance == pytest.approx(gaps[label], abs=1e-9)
        assert gaps[label] <= min(gaps.values()) + 1e-6
    assert_rows_equal(learning.series_kmeans(spark, tables), rows)


def test_principal_components_match_a_dense_decomposition(spark, tables, aligned):
    codes, vectors = aligned
    left, singular, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    rows = sorted(collect_rows(learning.series_principal_components(spark, tables)))
    assert [row[:2] for row in rows] == list(itertools.product(codes, (1, 2, 3)))
    for index in range(3):
        shares, scores = np.array([row[2:] for row in rows[index::3]]).T
        expected = left[:, index] * singular[index]
        assert shares == pytest.approx(
            singular[index] ** 2 / np.square(singular).sum(), rel=1e-7
        )
        assert scores * np.sign(scores @ expected) == pytest.approx(
            expected, abs=1e-4 * abs(expected).max()
        )


def test_map_is_no_worse_than_classical_scaling(spark, tables, graph):
    codes = by_hand.graph_codes(graph)

    def stress(points: np.ndarray) -> float:
        place = dict(zip(codes, points))
        errors = sum(
            (math.dist(place[a], place[b]) - d) ** 2 for (a, b), d in graph.items()
        )
        return math.sqrt(errors / sum(d * d for d in graph.values()))

    centring = np.eye(len(codes)) - 1 / len(codes)
    values, axes = np.linalg.eigh(
        -0.5 * centring @ by_hand.square_matrix(graph, codes) ** 2 @ centring
    )
    rows = sorted(collect_rows(structure.airport_similarity_map(spark, tables)))
    achieved = stress(np.array([row[1:3] for row in rows]))
    assert [(row[0], row[3]) for row in rows] == [
        (code, pytest.approx(achieved)) for code in codes
    ]
    assert achieved <= stress(axes[:, -2:] * np.sqrt(values[-2:])) + 1e-3


def test_forecast_matches_a_dense_fit(spark, tables):
    statement = f"""WITH {ARCHIVED_SERIES_SQL}, {SUPPLIED_MATRIX_SQL},
        around AS (
            SELECT {HOUR_SQL}, w.airport, avg(mean_delay) AS mean
            FROM both_ways w JOIN series s ON s.airport = neighbor WHERE distance <= 5000 GROUP BY ALL),
        later AS (SELECT * REPLACE (flight_hour - 1 AS flight_hour) FROM series)
        SELECT flight_year, 1, series.mean_delay, coalesce(mean, 0), later.mean_delay
        FROM series JOIN later USING ({HOUR_SQL}, airport) LEFT JOIN around USING ({HOUR_SQL}, airport)"""
    examples = np.array(fetch_sql_rows(tables, statement))
    is_test = examples[:, 0] == examples[:, 0].max()
    train = examples[~is_test]
    test = examples[is_test]
    weights, _, rank, _ = np.linalg.lstsq(train[:, 1:4], train[:, 4])
    error = math.sqrt(np.mean((test[:, 1:4] @ weights - test[:, 4]) ** 2))
    fit = [*weights.tolist(), error] if rank == 3 else [None] * 4
    assert_rows_equal(
        learning.neighbor_delay_forecast(spark, tables), [(len(train), len(test), *fit)]
    )


def test_forecast_without_examples_has_no_fit(spark, empty_tables):
    assert_rows_equal(
        learning.neighbor_delay_forecast(spark, empty_tables),
        [(0, 0, None, None, None, None)],
    )


def test_classifier_predicts_only_labels_of_other_folds(spark, tables):
    statement = f"""WITH {flight_series_sql()}, {GIVEN_CLUSTERS_SQL}
        SELECT airport, min(cluster_no) FROM series LEFT JOIN members ON member = airport GROUP BY ALL"""
    rows = sorted(collect_rows(learning.series_cluster_classifier(spark, tables)))
    labelled = [row for row in rows if row[1] is not None]
    assert [row[:2] for row in rows] == sorted(fetch_sql_rows(tables, statement))
    assert [row[2] for row in labelled] == [turn % 5 for turn in range(len(labelled))]
    for _, label, fold, predicted in rows:
        assert (label is None) == (fold is None)
        assert predicted in {row[1] for row in labelled if row[2] != fold}


def test_classifier_beats_the_commonest_label_on_held_out_airports(spark):
    rows = collect_rows(
        learning.series_cluster_classifier(spark, data_dir("sf0.01")).dropna()
    )
    commonest = max(Counter(row[1] for row in rows).values()) / len(rows)
    assert np.mean([row[1] == row[3] for row in rows]) > commonest + 0.4


def test_spectral_clusters_cover_every_airport_and_keep_nearest_ones_together(
    spark, tables, graph
):
    rows = sorted(collect_rows(structure.spectral_clusters(spark, tables)))
    sizes = Counter(row[1] for row in rows)
    assert [row[0] for row in rows] == by_hand.graph_codes(graph)
    assert 1 < len(sizes) <= 8
    for airport, label, members, cut_share in rows:
        assert label <= airport
        assert members == sizes[label]
        assert 0 <= cut_share <= 1
    label_of = {row[0]: row[1] for row in rows}
    partners = {
        a: min((d, pair) for pair, d in graph.items() if a in pair)[1] for a in label_of
    }
    by_chance = sum((size / len(rows)) ** 2 for size in sizes.values())
    assert (
        np.mean([label_of[a] == label_of[b] for a, b in partners.values()])
        > by_chance + 0.3
    )

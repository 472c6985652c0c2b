"""Test the core operators against hand-computed expected results."""

import math

import pytest

from stormkin.operators.classification import propagation, voting
from stormkin.operators.classification.clusters import clusters_from_assignment
from stormkin.operators.clustering import assignment, election, kmedoids
from stormkin.operators.clustering.samples import sampled_kmedoids
from stormkin.operators.clustering.starts import select_greedy_medoids
from stormkin.operators.clustering.swaps import refine_with_swaps
from stormkin.operators.distances import (
    distance_matrix,
    flights_to_matrix,
    compute_pair_terms,
)
from stormkin.operators.learning.classifier import CentroidModel, cross_validate
from stormkin.operators.learning.embeddings import principal_components, similarity_map
from stormkin.operators.learning.forecast import fit_neighbor_forecast
from stormkin.operators.learning.kmeans import series_kmeans
from stormkin.operators.learning.spectral import spectral_clusters
from stormkin.operators.likeness import lagged_distances
from stormkin.schemas import (
    MATRIX_SCHEMA,
    NUMBERED_MATRIX_SCHEMA,
    SERIES_SCHEMA,
    TERMS_SCHEMA,
)
from stormkin.sources.flight_files import split_flight_lines
from tests import by_hand
from tests.examples import FLIGHT_LINES, LINE_MATRIX, POINTS
from tests.support import assert_rows_equal, collect_rows

CLUSTERS_SCHEMA = "cluster_no BIGINT, cluster_line STRING"


@pytest.fixture
def codes(table):
    return lambda airports: table("airport STRING", zip(airports))


@pytest.fixture
def line(table):
    return table(MATRIX_SCHEMA, LINE_MATRIX)


@pytest.fixture
def series_of(table):
    def build_series(year: int = 2008, **delays: list[float]):
        rows = [
            (year, 1, 1, h, code, float(v))
            for code in delays
            for h, v in enumerate(delays[code])
        ]
        return table(SERIES_SCHEMA, rows)

    return build_series


def build_euclidean_matrix(points: dict[str, tuple[float, float]]) -> list[tuple]:
    return [
        (a, b, math.dist(points[a], points[b])) for a in points for b in points if a < b
    ]


def test_terms_are_truncated_before_summing(table):
    terms_df = table(
        TERMS_SCHEMA, [(2008, 1, 1, hour, "b", "A", 0.75) for hour in range(3)]
    )
    assert_rows_equal(distance_matrix(terms_df), [("b", "A", 0.0)])
    assert_rows_equal(distance_matrix(terms_df, truncate=False), [("b", "A", 1.5)])


def test_pair_terms_include_equal_delays_unless_both_are_zero(series_of, codes):
    terms_df = compute_pair_terms(series_of(A=[2], B=[2], C=[0], X=[9]), codes("ABCDA"))
    expected = [("A", "B", 0.0), *[(a, b, 4.0) for a in "AB" for b in "CD"]]
    assert_rows_equal(terms_df.select("airport_a", "airport_b", "sq_diff"), expected)


def test_exact_distance_does_not_truncate_terms(table):
    flights_df = split_flight_lines(table("line_text STRING", zip(FLIGHT_LINES)))
    pair_df = flights_to_matrix(flights_df, exact=True).filter(
        "airport_a = 'JFK' AND airport_b = 'ORD'"
    )
    assert_rows_equal(pair_df, [("JFK", "ORD", math.sqrt(678), math.sqrt(678.5))])


def test_lag_is_positive_when_second_airport_lags_first(series_of):
    lags_df = lagged_distances(series_of(A=[0, 5], B=[0, 0, 0, 5], C=[5])).drop(
        "unshifted_distance"
    )
    assert_rows_equal(
        lags_df, [("A", "B", 2, 0.0), ("A", "C", -1, 0.0), ("B", "C", -3, 0.0)]
    )


def test_kmedoids_selects_lowest_cost_member_of_each_cluster(codes, line):
    costs_df = election.compute_initial_costs(codes(POINTS), ["A", "D"], line).select(
        "airport", "cost"
    )
    assert_rows_equal(costs_df, zip("ABCDEF", [4.0, 3.0, 5.0, 4.0, 3.0, 5.0]))
    clustering = kmedoids.kmedoids(codes(POINTS), ["A", "D"], line)
    assert clustering.run == kmedoids.Run(
        ["B", "E"], rounds=2, converged=True, members=[3, 3]
    )
    clusters_df = clusters_from_assignment(clustering.assignment).select("cluster_line")
    assert_rows_equal(clusters_df, [("A,B,C",), ("D,E,F",)])


def test_unconverged_run_assigns_airports_to_latest_medoids(codes, line):
    result_df = kmedoids.kmedoids(codes("ABC"), ["A"], line, max_rounds=1).airports()
    assert_rows_equal(
        result_df,
        [
            (code, "B", distance, 1, False)
            for code, distance in zip("ABC", (1.0, 0.0, 2.0))
        ],
    )


def test_airport_without_distances_is_assigned_to_last_medoid(codes, line):
    assignments_df = assignment.assign_medoids(codes("Z"), ["D", "A"], line).select(
        "airport", "medoid"
    )
    assert_rows_equal(assignments_df, [("A", "A"), ("D", "D"), ("Z", "A")])


@pytest.mark.parametrize(
    ("airports", "medoids", "expected"),
    [
        ("ABCDEF", ["A", "D"], [("A", 4, "C", 12.0), ("D", 4, "E", 14.0)]),
        ("AB", ["A"], [("", 2, "A", 0.0), ("A", 2, "B", 1.0)]),
        ("AB", [], [("", 3, "", 0.0)]),
    ],
)
def test_legacy_step_assigns_medoid_to_another_cluster(
    codes, line, airports, medoids, expected
):
    updated_df = election.legacy_kmedoids_step(codes(airports), medoids, line)
    assert_rows_equal(
        updated_df.select("medoid", "members", "new_medoid", "new_cost"), expected
    )


def test_greedy_init_selects_all_airports_when_fewer_than_k(codes, line):
    assert_rows_equal(
        select_greedy_medoids(codes("ABC"), line),
        [(1, "B", 3.0), (2, "C", 1.0), (3, "A", 0.0)],
    )


def test_swap_refinement_escapes_local_optimum(table, codes):
    points = {"A": (0, 0), "B": (1, 0), "C": (50, 0), "D": (52, 0), "E": (70, 0)}
    matrix_df = table(MATRIX_SCHEMA, build_euclidean_matrix(points))
    assert kmedoids.kmedoids(codes(points), list("ABD"), matrix_df).run.medoids == list(
        "ABD"
    )
    assert (
        refine_with_swaps(codes(points), list("ABD"), matrix_df).first()["total_cost"]
        == 3.0
    )
    assert refine_with_swaps(codes(points), ["A"], matrix_df).first()["medoid"] == "C"


def test_small_sample_kmedoids_finds_zero_cost_medoid(table, codes):
    graph = by_hand.random_graph(seed=1, size=60, density=1, levels=1000)
    df = table(
        NUMBERED_MATRIX_SCHEMA,
        [(n, *row) for n, row in enumerate(by_hand.graph_rows(graph))],
    )
    result_df = sampled_kmedoids(
        codes([*by_hand.graph_codes(graph), "ABSENT"]), ["a", "Å"], df, sample_size=4
    )
    assert [distance for _, _, distance in collect_rows(result_df)] == [0.0] * 61


@pytest.mark.parametrize(
    ("radius", "expected"),
    [
        (3, [("A", "A,B", 1), ("C", "A,B", 2), ("D", "E,F", 2), ("Z", "A,B", 0)]),
        (5000, [("A", "E,F", 2), ("C", "A,B", 2), ("D", "A,B", 2), ("Z", "A,B", 0)]),
    ],
)
def test_radius_classify_ranks_by_vote_count_then_cluster_line(
    table, codes, line, radius, expected
):
    clusters_df = table(CLUSTERS_SCHEMA, [(1, "E,F"), (2, "A,B")])
    classified_df = voting.radius_classify(codes("ACDZA"), clusters_df, line, radius)
    assert_rows_equal(
        classified_df.select("airport", "cluster_line", "neighbors"), expected
    )


def test_classification_without_clusters_returns_no_rows_or_noise(table, codes, line):
    assert_rows_equal(
        voting.radius_classify(codes("A"), table(CLUSTERS_SCHEMA), line), []
    )
    assert_rows_equal(
        voting.classify_with_noise(codes("A"), table(CLUSTERS_SCHEMA), line),
        [("A", None, 0, 0, True)],
    )


def test_votes_propagate_one_hop_per_round(table, line):
    labels_df = propagation.propagate_votes(
        table(CLUSTERS_SCHEMA, [(7, "A")]), line, radius=2
    )
    assert_rows_equal(
        labels_df,
        [("B", 7, 1, 1), ("C", 7, 2, 1), *[(code, None, None, None) for code in "DEF"]],
    )


def test_kmeans_caps_cluster_count_at_distinct_normalized_series(series_of, codes):
    series_df = series_of(A=[1, 2], B=[0.3, 0.6], C=[2, 1], D=[0, 0])
    assert_rows_equal(
        series_kmeans(series_df, codes("ABCD")),
        [("A", "A", 0.0), ("B", "A", 0.0), ("C", "C", 0.0)],
    )


def test_pca_drops_zero_variance_components(series_of, codes):
    series_df = series_of(A=[0.3, 0.4], B=[0.3, 0.4], C=[0.3, 0.4])
    assert_rows_equal(principal_components(series_df, codes("ABC")), [])
    components_df = principal_components(series_df, codes("AZ"))
    assert_rows_equal(
        components_df.selectExpr("component_no", "explained_share", "abs(score)"),
        [(1, 1.0, 0.25)] * 2,
    )


@pytest.mark.parametrize(
    "points", [[(0, 0), (0, 0)], [(0, 0), (3, 4)], [(0, 0), (4, 0), (0, 3), (9, 9)]]
)
def test_similarity_map_embeds_planar_points_with_zero_stress(table, points):
    matrix = build_euclidean_matrix(dict(zip("ABCD", points)))
    rows = collect_rows(similarity_map(table(MATRIX_SCHEMA, matrix)))
    embedded_matrix = build_euclidean_matrix(
        {code: (x, y) for code, x, y, _ in sorted(rows)}
    )
    assert [row[2] for row in embedded_matrix] == pytest.approx(
        [row[2] for row in matrix]
    )
    assert rows[0][3] == pytest.approx(0, abs=1e-9)


def test_spectral_clustering_separates_concentric_rings(table):
    angle = math.tau / 70
    points = {
        f"{ring}{step:02d}": (
            radius * math.cos(step * angle),
            radius * math.sin(step * angle),
        )
        for ring, radius in (("inner", 1.0), ("outer", 2.0))
        for step in range(70)
    }
    clusters_df = spectral_clusters(
        table(MATRIX_SCHEMA, build_euclidean_matrix(points)), clusters=2
    )
    assert_rows_equal(
        clusters_df, [(code, f"{code[:5]}00", 70, 0.0) for code in points]
    )


def test_forecast_returns_null_fit_for_collinear_features(table, series_of):
    delays = {"A": [1, 4, 2, 8, 5], "B": [1, 4, 2, 8, 5]}
    series_df = series_of(2008, **delays).union(series_of(2009, **delays))
    forecast_df = fit_neighbor_forecast(
        series_df, table(MATRIX_SCHEMA, [("A", "B", 5000.0)])
    )
    assert_rows_equal(forecast_df, [(8, 8, None, None, None, None)])


def test_saved_model_classifies_unseen_airports(spark, table, series_of, tmp_path):
    series_df = series_of(A=[9, 0, 0], B=[7, 1, 0], C=[0, 0, 8], D=[0, 1, 6])
    _, model = cross_validate(
        series_df, table(CLUSTERS_SCHEMA, [(1, "A,B"), (2, "C,D")])
    )
    model.save(str(tmp_path))
    predictions_df = CentroidModel.load(spark, str(tmp_path)).predict(
        series_of(X=[30, 0, 1], Y=[0, 0, 3])
    )
    assert_rows_equal(predictions_df, [("X", 1), ("Y", 2)])

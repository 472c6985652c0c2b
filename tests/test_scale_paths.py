"""Test large-input code paths on small inputs by lowering their size thresholds."""

import logging
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from stormkin import side_tables
from stormkin.kernels import measures
from stormkin.operators import tiles
from stormkin.operators.classification.propagation import propagate_votes
from stormkin.operators.clustering import kmedoids, monthly
from stormkin.operators.clustering.graphs import (
    connected_components,
    minimum_spanning_forest,
)
from stormkin.operators.clustering.linkage import average_linkage
from stormkin.operators.completion import estimate_missing_distances
from stormkin.operators.learning import eigen
from stormkin.operators.learning.spectral import spectral_clusters
from stormkin.operators.matrix import Tiling, find_missing_pairs
from stormkin.operators.ranking import number_rows
from stormkin.operators.tiles import TileSize, compare_between, compare_within
from stormkin.plans import (
    classification,
    distances,
    inputs,
    medoids,
    quality,
    structure,
)
from stormkin.schemas import MATRIX_SCHEMA
from stormkin.session import configured
from tests import by_hand
from tests.support import assert_matches_sql, assert_rows_equal, data_dir

POINTS_SCHEMA = "part INT, entity STRING, hour INT, value DOUBLE"
SMALL_TILES = TileSize(least_entities=2, most_entities=5, most_values=400)
TERM_FUNCTIONS = {"whole": measures.whole_terms, "exact": measures.squared_gaps}
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def histories():
    """Return sparse series, including a single-hour series, two empty ones, and a hub too long for one chunk."""
    rng = random.Random(3)
    lengths = {f"E{i:02d}": 40 for i in range(14)} | {
        "HUB": 2500,
        "ONCE": 1,
        "X": 0,
        "Y": 0,
    }
    return {
        entity: {
            hour: rng.randrange(1, 90) / 7
            for hour in rng.sample(range(2 * length), length)
        }
        for entity, length in lengths.items()
    }


def to_point_rows(histories: dict, group_id: int = 0) -> list[tuple]:
    rows = [
        (group_id, e, hour, value)
        for e in histories
        for hour, value in histories[e].items()
    ]
    return rows + [
        (group_id, entity, None, None) for entity in histories if not histories[entity]
    ]


def reference_squared_distances(left: dict, right: dict) -> tuple[float, float]:
    sq_diffs = [(left.get(hour, 0) - right.get(hour, 0)) ** 2 for hour in left | right]
    return float(sum(math.floor(sq_diff + 1e-9) for sq_diff in sq_diffs)), sum(sq_diffs)


@pytest.mark.parametrize(
    "size", [TileSize(), SMALL_TILES], ids=["one tile", "blocks and slices"]
)
def test_tiled_compare_within_matches_reference(table, histories, size, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SIZE", size)
    groups = [histories, {entity: histories[entity] for entity in ("E00", "E01", "X")}]
    points_df = table(
        POINTS_SCHEMA, to_point_rows(groups[0], 0) + to_point_rows(groups[1], 1)
    )
    expected = [
        (group_id, a, b, *reference_squared_distances(group[a], group[b]))
        for group_id, group in enumerate(groups)
        for a in group
        for b in group
        if a < b and (group[a] or group[b])
    ]
    assert_rows_equal(compare_within(points_df, TERM_FUNCTIONS, ["part"]), expected)


def test_tiled_compare_between_matches_reference(table, histories, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SIZE", SMALL_TILES)
    left = {
        entity: histories[entity]
        for entity in ("E00", "E01", "E02", "HUB", "ONCE", "X")
    }
    input_dfs = (
        table(POINTS_SCHEMA, to_point_rows(side)) for side in (left, histories)
    )
    pairs = [(a, b) for a in left for b in histories if histories[a] or histories[b]]
    expected = [
        (a, b, *reference_squared_distances(histories[a], histories[b]))
        for a, b in pairs
    ]
    assert_rows_equal(compare_between(*input_dfs, TERM_FUNCTIONS), expected)


@pytest.mark.parametrize("task_edges", [4, 55])
def test_connected_components_on_long_chains(spark, table, task_edges):
    nodes = [f"N{node_id:02d}" for node_id in range(50)]
    random.Random(5).shuffle(nodes)
    edges = [
        (nodes[i], nodes[i + step])
        for step in (2, 4)
        for i in range(50 - step)
        if i % 20 < 16
    ]
    _, labels = by_hand.kruskal({tuple(sorted(edge)): 1.0 for edge in edges})
    with configured(spark, NO_BROADCAST_CONF):
        components_df = connected_components(
            table("a STRING, b STRING", edges), task_edges
        )
    assert_rows_equal(
        components_df,
        [(label, node) for node, label in labels.items() if label != node],
    )


@pytest.mark.parametrize(("density", "task_edges"), [(0.06, 6), (0.9, 60)])
def test_spanning_forest_by_contraction(table, density, task_edges):
    graph = by_hand.random_graph(seed=2, size=40, density=density, levels=30)
    forest_df = minimum_spanning_forest(
        table(MATRIX_SCHEMA, by_hand.graph_rows(graph)), task_edges
    )
    assert_rows_equal(forest_df, by_hand.kruskal(graph)[0])


@pytest.mark.parametrize(
    ("density", "levels"), [(1.0, 10_000), (0.5, 2)], ids=["distinct", "tied"]
)
def test_average_linkage_with_small_partitions(table, density, levels):
    graph = by_hand.random_graph(seed=4, size=22, density=density, levels=levels)
    clusters_df = average_linkage(
        table(MATRIX_SCHEMA, by_hand.graph_rows(graph)), radius=4000, part_size=10
    )
    assert_rows_equal(clusters_df, by_hand.average_linkage(graph, 4000))


def test_average_linkage_above_single_task_limit(spark, caplog):
    rng = np.random.default_rng(1)
    coords = rng.uniform(0, 60_000, (1300, 2))
    # Rounding to integers creates ties: each distance occurs about ten times.
    dists = by_hand.euclidean_matrix(coords).round()
    codes = np.array([f"N{node_id:04d}" for node_id in range(len(coords))])
    i, j = np.triu_indices(len(coords), 1)
    matrix_df = spark.createDataFrame(
        pa.table([codes[i], codes[j], dists[i, j]], MATRIX_SCHEMA.names)
    )
    with caplog.at_level(logging.INFO, "stormkin"):
        clusters_df = average_linkage(matrix_df)
    labels = codes[by_hand.dense_average_linkage(dists, 5000)]
    assert_rows_equal(clusters_df.drop("members"), zip(codes.tolist(), labels.tolist()))
    assert 1 < len(caplog.records) <= 3


@pytest.mark.parametrize(
    "bridges", [[], [("A0000", "B2500", 4.5)]], ids=["apart", "weakly linked"]
)
def test_spectral_clustering_recovers_two_large_rings(table, bridges):
    edges = [
        (*sorted([f"{ring}{i:04d}", f"{ring}{(i + step) % 5000:04d}"]), float(step))
        for ring in "AB"
        for i in range(5000)
        for step in range(1, 6)
    ]
    rows = spectral_clusters(
        table(MATRIX_SCHEMA, edges + bridges), clusters=2
    ).collect()
    clusters = {(row.airport[0], row.cluster_label, row.members) for row in rows}
    assert clusters == {("A", "A0000", 5000), ("B", "B0000", 5000)}
    assert all(
        0 < row.cut_share < 1e-4 if bridges else row.cut_share == 0 for row in rows
    )


def test_eigensolver_raises_when_convergence_stalls(spark, monkeypatch):
    monkeypatch.setattr(eigen, "STALL_STEPS", 1)
    monkeypatch.setattr(eigen, "_allowance", lambda *_: -1e30)
    with pytest.raises(ArithmeticError, match="stalled"):
        structure.airport_similarity_map(spark, data_dir("sf0.001"))


def test_kmedoids_with_broadcast_disabled(spark, table, monkeypatch):
    monkeypatch.setattr(side_tables, "BROADCAST_BYTES", 0)
    graph = by_hand.random_graph(seed=6, size=30, density=0.95, levels=8)
    airports = by_hand.graph_codes(graph)
    initial_medoids = ["a", "", "Å"]
    with configured(spark, NO_BROADCAST_CONF):
        matrix_df = table(MATRIX_SCHEMA, by_hand.graph_rows(graph))
        run = kmedoids.kmedoids(
            table("airport STRING", zip(airports)), initial_medoids, matrix_df
        ).run
    assert (run.medoids, run.rounds) == by_hand.kmedoids(
        graph, airports, initial_medoids
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (classification.classify_with_noise, classification.CLASSIFY_WITH_NOISE_SQL),
        (classification.cluster_separation, classification.CLUSTER_SEPARATION_SQL),
        (distances.pair_top_hours, distances.PAIR_TOP_HOURS_SQL),
        (quality.merge_matrix_files, quality.MERGE_MATRIX_FILES_SQL),
        (medoids.airport_silhouettes, medoids.AIRPORT_SILHOUETTES_SQL),
        (structure.density_clusters, structure.DENSITY_CLUSTERS_SQL),
    ],
    ids=["vote", "separation", "top hours", "merge", "silhouettes", "density"],
)
def test_side_tables_too_large_to_broadcast(spark, query, statement):
    with configured(spark, NO_BROADCAST_CONF):
        assert_matches_sql(
            query(spark, data_dir("sf0.001")), data_dir("sf0.001"), statement
        )


def test_task_retries_do_not_change_counts_or_row_numbers(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    df = spark.range(60, numPartitions=3).mapInArrow(fail_first_attempt, "id BIGINT")
    assert side_tables.SideTable.of(df).count == 60
    with configured(spark, NO_BROADCAST_CONF):
        assert_rows_equal(
            number_rows(df, ["id"], "number"), [(n, n + 1) for n in range(60)]
        )


def test_votes_propagate_to_end_of_long_chain(table):
    chain_df = table(
        MATRIX_SCHEMA, [(f"N{hop:02d}", f"N{hop + 1:02d}", 1.0) for hop in range(30)]
    )
    labels_df = propagate_votes(
        table("cluster_no BIGINT, cluster_line STRING", [(7, "N00")]), chain_df
    )
    assert_rows_equal(labels_df, [(f"N{hop:02d}", 7, hop, 1) for hop in range(1, 31)])


def test_monthly_clusters_in_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr(monthly, "MAX_MEDOIDS", 40)
    tables = data_dir("sf0.001")
    assert_matches_sql(
        medoids.monthly_clusters(spark, tables), tables, medoids.MONTHLY_CLUSTERS_SQL
    )


def test_matrix_tiling_preserves_rows(table):
    rows = by_hand.graph_rows(
        by_hand.random_graph(seed=7, size=70, density=0.2, levels=9)
    )
    assert_rows_equal(
        Tiling(35).lay_out(table(MATRIX_SCHEMA, rows)).select(MATRIX_SCHEMA.names), rows
    )


def test_kmedoids_on_tiled_matrix(table, monkeypatch):
    monkeypatch.setattr("stormkin.operators.matrix.AIRPORTS_PER_BLOCK", 1)
    graph = by_hand.random_graph(seed=9, size=40, density=0.95, levels=8)
    airports = by_hand.graph_codes(graph)
    initial_medoids = ["a", "", "Å"]
    matrix_df = table(MATRIX_SCHEMA, by_hand.graph_rows(graph))
    run = kmedoids.kmedoids(
        table("airport STRING", zip(airports)), initial_medoids, matrix_df
    ).run
    assert (run.medoids, run.rounds) == by_hand.kmedoids(
        graph, airports, initial_medoids
    )


def test_matrix_completion_across_multiple_tiles(spark):
    tables = data_dir("sf0.001")
    estimates_df = estimate_missing_distances(
        inputs.load_supplied_matrix(spark, tables), side=10
    )
    assert_matches_sql(estimates_df, tables, quality.MATRIX_COMPLETION_SQL)


def test_finds_missing_pairs_across_multiple_blocks(table):
    graph = by_hand.random_graph(seed=8, size=530, density=0.999, levels=1)
    codes = by_hand.graph_codes(graph)
    pairs_df = find_missing_pairs(
        table("airport STRING", zip(codes)),
        table(MATRIX_SCHEMA, by_hand.graph_rows(graph)),
    )
    assert_rows_equal(
        pairs_df,
        [(a, b) for a in codes for b in codes if a < b and (a, b) not in graph],
    )

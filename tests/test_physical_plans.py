"""Tests for the physical plan properties that determine how queries scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from stormkin import scratch, side_tables
from stormkin.operators.clustering import election, kmedoids
from stormkin.operators.clustering.graphs import connected_components
from stormkin.operators.flights import distinct_airports
from stormkin.operators.matrix import get_latest_distances
from stormkin.plans import (
    classification,
    distances,
    flights,
    inputs,
    medoids,
    neighbors,
    quality,
    weather,
)
from stormkin.session import configured
from stormkin.sources.flight_files import read_flights
from stormkin.sources.stage_files import read_matrix
from stormkin.sources.tables import read_table
from tests.examples import FLIGHT_LINES, write_file
from tests.support import data_dir

PYTHON_OPERATOR_PATTERN = r"InArrow|InPandas|EvalPython"


@pytest.fixture
def explain(capsys):
    def get_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def sample():
    return data_dir("sf0.001")


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


def test_series_uses_one_pruned_scan_and_one_shuffle(spark, sample, explain):
    plan = explain(inputs.load_flight_series(spark, sample))
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, 1)
    assert "partial_sum" in plan
    assert not re.search(
        rf"carrier|received_at|cancelled|{PYTHON_OPERATOR_PATTERN}", plan
    )


def test_raw_files_are_scanned_and_split_once(spark, tmp_path, explain):
    raw_df = read_flights(spark, write_file(tmp_path / "flights/a.csv", FLIGHT_LINES))
    plan = explain(distinct_airports(raw_df))
    assert (steps(plan, "Scan"), plan.count("regexp_replace")) == (1, 1)


def test_distances_are_deduplicated_without_sort(spark, tmp_path, explain):
    plan = explain(
        get_latest_distances(
            read_matrix(spark, write_file(tmp_path / "matrix/m", ["A,B,1"]))
        )
    )
    assert steps(plan, "Exchange") == 1
    assert "Sort" not in plan


def test_unrequested_pairs_are_filtered_before_shuffle(spark, sample, explain):
    plan = explain(classification.radius_neighbors(spark, sample))
    assert steps(plan, "Exchange") == 1
    assert plan.rindex("ExistenceJoin") < plan.index("partial_max_by")


def test_side_table_broadcast_depends_on_measured_size(table, monkeypatch):
    monkeypatch.setattr(side_tables, "BROADCAST_BYTES", 1000)
    small_table, large_table = (
        side_tables.SideTable.of(table("airport STRING", [(code,)]))
        for code in ("Å", "Å" * 500)
    )
    assert (small_table.is_broadcast, large_table.is_broadcast) == (True, False)


def test_assignment_pushes_medoid_filter_down_to_scan(spark, sample, explain):
    assert re.search(
        r"PushedFilters: .*In\(airport_a",
        explain(medoids.assign_to_medoids(spark, sample)),
    )


def test_kmedoids_iteration_does_not_shuffle_matrix(spark, sample, explain):
    initial_medoids = inputs.initial_medoids(spark, sample)
    airports_df = read_table(spark, sample, "airports_to_cluster")
    space = kmedoids.Space.of(
        airports_df, initial_medoids, inputs.load_supplied_matrix(spark, sample)
    )
    plan = explain(
        election.elect_medoids(
            space.side_table(space.assign([initial_medoids])),
            space.pairs,
            [initial_medoids],
        )
    )
    assert steps(plan, "BroadcastHashJoin") == 2
    assert not re.search(rf"SortMergeJoin|{PYTHON_OPERATOR_PATTERN}", plan)


def test_converged_run_uses_one_assignment_and_one_scan_per_iteration(
    spark, sample, explain
):
    airports_df = read_table(spark, sample, "airports_to_cluster")
    initial_medoids = inputs.initial_medoids(spark, sample)
    with mock.patch.object(kmedoids, "assign", wraps=kmedoids.assign) as assign_spy:
        clustering = kmedoids.kmedoids(
            airports_df, initial_medoids, inputs.load_supplied_matrix(spark, sample)
        )
    assert clustering.run.converged and assign_spy.call_count == clustering.run.rounds
    plan = explain(
        election.elect_medoids(
            clustering.homes(), clustering.space.pairs, [clustering.run.medoids]
        )
    )
    assert steps(plan, "Scan parquet") == 1


def test_assignment_reads_only_tiles_containing_medoids(
    spark, sample, explain, monkeypatch
):
    monkeypatch.setattr("stormkin.operators.matrix.AIRPORTS_PER_BLOCK", 1)
    airports_df = read_table(spark, sample, "airports_to_cluster")
    space = kmedoids.Space.of(
        airports_df, ["A", "B"], inputs.load_supplied_matrix(spark, sample)
    )
    plan = explain(space.assign([["A", "B"]]))
    assert re.search(
        r"PushedFilters: .*Or\(In\(low_block, \[\d+,\d+\]\),In\(high_block", plan
    )


@pytest.mark.parametrize(
    "query", [flights.aligned_series, classification.neighbor_counts]
)
def test_dense_grids_are_filled_after_last_shuffle(spark, sample, explain, query):
    plan_tree = explain(query(spark, sample)).split("\n\n")[0]
    assert "Exchange" not in plan_tree[: plan_tree.index("BroadcastHashJoin")]


def test_top_k_limit_is_applied_before_shuffle(spark, sample, explain):
    assert re.search(
        r"row_number\(\), 5, Partial",
        explain(neighbors.nearest_airports(spark, sample)),
    )


def test_matrix_is_computed_from_tiles_without_join(spark, sample, explain):
    plan = explain(distances.series_to_matrix(spark, sample))
    assert steps(plan, "Exchange") == 1
    assert "Join" not in plan


@pytest.mark.parametrize(
    "query",
    [
        flights.aligned_series,
        quality.missing_distance_pairs,
        classification.neighbor_counts,
        classification.cluster_separation,
        medoids.member_costs,
    ],
    ids=lambda query: query.__name__,
)
def test_dense_results_do_not_require_broadcast_or_nested_loop_join(
    spark, sample, explain, query
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            rf"Cartesian|Broadcast|{PYTHON_OPERATOR_PATTERN}",
            explain(query(spark, sample)),
        )


@pytest.fixture
def stored():
    """Yield a callable that returns the DataFrames written to scratch tables so far."""
    with mock.patch.object(
        scratch, "write_table", wraps=scratch.write_table
    ) as write_spy:
        yield lambda: [call.args[0] for call in write_spy.call_args_list]


def get_broadcast_join_keys(plan: str) -> set[str]:
    return set(
        re.findall(
            r"^\(\d+\) BroadcastHashJoin.*\nLeft keys \[\d+\]: \[(\w+)",
            plan,
            re.MULTILINE,
        )
    )


def test_connected_components_does_not_broadcast_nodes(spark, stored, explain):
    connected_components(
        spark.range(6).selectExpr("id", "id + 1 AS next"), task_edges=2
    )
    plans = "".join(map(explain, stored()))
    assert steps(plans, "SortMergeJoin") and not steps(plans, "BroadcastExchange")


def test_weather_events_broadcast_airports_but_not_cells(
    spark, sample, stored, explain
):
    events_df = weather.regional_delay_events(spark, sample)
    join_keys = get_broadcast_join_keys("".join(map(explain, [*stored(), events_df])))
    assert "airport" in join_keys and not join_keys & {"cell", "then"}

"""Test that series comparison queries return the same rows when the series are split into time slices."""

import numpy as np
import pytest

from stormkin.incremental.matrix import refresh_matrix, read_refreshed_matrix
from stormkin.operators import tiles
from stormkin.plans import (
    classification,
    distances,
    learning,
    medoids,
    neighbors,
    weather,
)
from stormkin.sources.tables import read_table
from tests.awkward import make_edge_case_rows, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
)

SMALL_SLICE_TILES = tiles.TileSize(least_entities=4, most_entities=12, most_values=20)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write synthetic tables where one airport and one user each have one non-zero hour and no explicit zeros."""
    rows = make_edge_case_rows(seed=1)
    rows["hourly_delays"].append((10**6, 2008, 1, 1, 8, "ONCE", 30.0))
    rows["airport_list"].append((10**6, "ONCE"))
    rows["airport_directory"].append(("ONCE", "Town", "S1"))
    rows["flights"].append(
        (
            -1,
            "2008",
            "1",
            "1",
            "ZZ",
            "1",
            "ONCE",
            "AA",
            "0800",
            "",
            "0",
            "0",
            "30",
            None,
        )
    )
    rows["events"].append(
        (
            -1,
            next(event[1] for event in rows["events"] if event[1]),
            99,
            "view",
            30.0,
            "",
        )
    )
    return write_tables(tmp_path_factory.mktemp("sparse"), rows)


@pytest.mark.parametrize(
    ("module", "name"),
    [
        (distances, "series_to_matrix"),
        (distances, "matrix_add_airports"),
        (distances, "monthly_distance_matrix"),
        (distances, "correlation_matrix"),
        (distances, "shared_hours_distance"),
        (distances, "lagged_distance"),
        (distances, "most_similar_pairs"),
        (neighbors, "event_user_neighbors"),
        (classification, "classify_new_airports"),
        (medoids, "monthly_clusters"),
        (weather, "alternate_airports"),
    ],
)
def test_sliced_query_matches_sql(spark, tables, monkeypatch, module, name):
    monkeypatch.setattr(tiles, "TILE_SIZE", SMALL_SLICE_TILES)
    assert_matches_sql(
        getattr(module, name)(spark, tables),
        tables,
        getattr(module, f"{name.upper()}_SQL"),
    )


@pytest.mark.parametrize(
    "query",
    [
        distances.approx_distance_matrix,
        distances.warped_profile_distance,
        neighbors.approx_nearest_airports,
    ],
)
def test_sliced_query_matches_unsliced_result(spark, tables, monkeypatch, query):
    unsliced = collect_rows(query(spark, tables).drop("neighbor"))
    monkeypatch.setattr(tiles, "TILE_SIZE", SMALL_SLICE_TILES)
    assert_rows_equal(query(spark, tables).drop("neighbor"), unsliced)


def test_sliced_principal_components_match_up_to_sign(spark, tables, monkeypatch):
    def compute_abs_components():
        rows = sorted(collect_rows(learning.series_principal_components(spark, tables)))
        return np.abs([row[2:] for row in rows])

    unsliced = compute_abs_components()
    monkeypatch.setattr(tiles, "TILE_SIZE", SMALL_SLICE_TILES)
    assert compute_abs_components() == pytest.approx(unsliced, abs=1e-6)


def test_sliced_incremental_refresh_matches_full_recompute(
    spark, tables, monkeypatch, tmp_path
):
    monkeypatch.setattr(tiles, "TILE_SIZE", SMALL_SLICE_TILES)
    delays_df, airports_df = (
        read_table(spark, tables, name) for name in ("hourly_delays", "airport_list")
    )
    for batch_id in (0, 1):
        refresh_matrix(
            delays_df.filter(f"line_no % 2 = {batch_id}"), airports_df, str(tmp_path)
        )
    expected = [
        row[:3] for row in fetch_sql_rows(tables, distances.SERIES_TO_MATRIX_SQL)
    ]
    assert_rows_equal(
        read_refreshed_matrix(spark, str(tmp_path)).drop("squared_sum"), expected
    )

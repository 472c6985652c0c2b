"""Tests for incremental loads with out-of-order batches, duplicate deliveries and crashes."""

import math

import pytest

from stormkin.incremental import supplied
from stormkin.incremental.matrix import PAIR_SUMS, refresh_matrix, read_refreshed_matrix
from stormkin.incremental.series import (
    STORED_SERIES,
    load_delivery,
    read_stored_means,
    read_stored_series,
    upsert_series,
)
from stormkin.schemas import MATRIX_SCHEMA
from stormkin.sources.store import Store
from tests.examples import make_flight_line, write_file
from tests.support import assert_rows_equal, stopping


@pytest.fixture
def batch(table):
    """Return a factory that builds a series DataFrame from (month, airport, delay, line number) tuples."""
    return lambda *rows: table(
        STORED_SERIES.schema, [(2008, month, 1, 8, *rest) for month, *rest in rows]
    )


def test_upsert_keeps_highest_line_number_across_batches(spark, batch, tmp_path):
    newer_df = batch((1, "A", 0.0, 9), (2, "A", 5.0, 1))
    older_df = batch((1, "A", 7.0, 3), (1, "B", -1.0, 4))
    for batch_df in (newer_df, older_df, older_df):
        upsert_series(batch_df, str(tmp_path))
    with stopping(before_commit=True):
        upsert_series(batch((1, "A", 99.0, 99)), str(tmp_path))
    stored_df = read_stored_series(spark, str(tmp_path)).select(
        "flight_month", "airport", "mean_delay", "line_no"
    )
    assert_rows_equal(
        stored_df, [(1, "A", 0.0, 9), (1, "B", -1.0, 4), (2, "A", 5.0, 1)]
    )


def test_file_is_loaded_exactly_once_across_crashes_and_redeliveries(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    line = make_flight_line("A", "B", "0805", "", "9")
    first_delivery = write_file(tmp_path / "monday/day [1].csv", [line, line])
    with stopping(before_commit=True):
        load_delivery(spark, first_delivery, store_dir)
    assert load_delivery(spark, first_delivery, store_dir) == ["day [1].csv"]

    write_file(tmp_path / "tuesday/day [1].csv", [line, line])
    second_delivery = write_file(
        tmp_path / "tuesday/late.csv", [make_flight_line("A", "B", "0859", "", "")]
    )
    assert load_delivery(spark, second_delivery, store_dir) == ["late.csv"]
    assert load_delivery(spark, second_delivery, store_dir) == []
    assert_rows_equal(
        read_stored_means(spark, store_dir), [(2008, 1, 1, 8, "A", 3, 6.0)]
    )


def test_matrix_refresh_handles_updated_hours_and_new_airports(
    spark, table, batch, tmp_path
):
    def refresh(batch_df, airports):
        refresh_matrix(batch_df, table("airport STRING", zip(airports)), str(tmp_path))

    def assert_sums(**sums):
        expected = [(*pair, total, math.sqrt(total)) for pair, total in sums.items()]
        assert_rows_equal(read_refreshed_matrix(spark, str(tmp_path)), expected)

    refresh(batch((1, "A", 3.0, 1), (2, "B", 0.5, 2), (3, "D", 2.0, 3)), "ABC")
    updates_df = batch((1, "A", 0.0, 4))
    with stopping(before_commit=True):
        refresh(updates_df, "ABC")
    assert_sums(AB=9, AC=9, BC=0)
    refresh(updates_df, "ABC")
    assert_sums(AB=0, BC=0)
    refresh(updates_df, "ABCD")
    assert_sums(AB=0, BC=0, AD=4, BD=4, CD=4)


def test_matrix_refresh_does_not_rewrite_unchanged_shards(
    spark, table, batch, tmp_path
):
    codes = [f"N{index:02d}" for index in range(30)]

    def refresh_and_list_files(*rows):
        refresh_matrix(batch(*rows), table("airport STRING", zip(codes)), str(tmp_path))
        return set(Store(spark, str(tmp_path)).read(PAIR_SUMS).inputFiles())

    initial_files = refresh_and_list_files(
        *[(1, code, 1.0, line_no) for line_no, code in enumerate(codes)]
    )
    refreshed_files = refresh_and_list_files((1, "N00", 4.0, 50))
    assert len(initial_files) == 6 and len(initial_files & refreshed_files) == 3
    assert refresh_and_list_files((1, "N00", 4.0, 51)) == refreshed_files
    sums_df = read_refreshed_matrix(spark, str(tmp_path)).drop("distance")
    assert_rows_equal(
        sums_df, [(a, b, 9 * (a == "N00")) for a in codes for b in codes if a < b]
    )


def test_merge_matrix_lines_is_atomic_and_idempotent(spark, table, tmp_path):
    store_dir = str(tmp_path)
    initial_rows = [("A", "B", 1.0), ("A", "C", 2.0)]
    supplied.store_matrix(table(MATRIX_SCHEMA, initial_rows), store_dir)
    lines_df = table(
        "line_no BIGINT, line_text STRING",
        enumerate(["A,B,5", "B,A,6", ",A,7", "A,A,1", "A,C,x"]),
    )
    with stopping(before_commit=True):
        supplied.merge_matrix_lines(lines_df, store_dir)
    assert_rows_equal(supplied.read_stored_matrix(spark, store_dir), initial_rows)

    expected = [
        ("A", "B", 6.0, "updated"),
        ("A", "C", 2.0, "kept"),
        ("", "A", 7.0, "inserted"),
    ]
    assert_rows_equal(supplied.merge_matrix_lines(lines_df, store_dir), expected)
    supplied.merge_matrix_lines(lines_df, store_dir)
    assert_rows_equal(
        supplied.read_stored_matrix(spark, store_dir), [row[:3] for row in expected]
    )
    rejected_df = Store(spark, store_dir).read(supplied.REJECTED_LINES)
    assert_rows_equal(
        rejected_df, [(3, "self_pair", "A,A,1"), (4, "bad_number", "A,C,x")]
    )

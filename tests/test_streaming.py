"""Tests for exactly-once stream processing on synthetic records, including failures before and after a commit."""

import itertools
from datetime import date, datetime
from pathlib import Path

import pytest

from stormkin.incremental.matrix import read_refreshed_matrix
from stormkin.incremental.series import read_stored_means
from stormkin.jobs.numbered import run_job
from stormkin.operators.classification.voting import RadiusVote
from stormkin.schemas import (
    FLIGHT_RECORDS_SCHEMA,
    MATRIX_SCHEMA,
    NUMBERED_AIRPORTS_SCHEMA,
    NUMBERED_MATRIX_SCHEMA,
)
from stormkin.sources.store import Store
from stormkin.streaming import clusters, episodes, flights, matrix
from stormkin.streaming.plumbing import (
    read_flight_stream,
    read_record_stream,
    read_term_stream,
)
from tests.examples import FLIGHT_LINES, FLIGHT_MATRIX, LINE_MATRIX, write_file
from tests.support import assert_rows_equal, stopping


def make_departure_row(
    record_id: int, hhmm: str, delay: str, received_at: datetime | None = None
) -> tuple:
    """Build a record for a flight from A to B on 1 January 2008, with no arrival time."""
    return (
        record_id,
        "2008",
        "1",
        "1",
        "ZZ",
        "1",
        "A",
        "B",
        hhmm,
        "",
        "0",
        "0",
        delay,
        received_at,
    )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Provide a helper that writes rows to the input directory and returns a streaming DataFrame over it."""
    batch_counter = itertools.count()

    def write_and_stream(rows, schema=FLIGHT_RECORDS_SCHEMA):
        if rows:
            table(schema, rows).write.parquet(
                str(tmp_path / f"inbox/{next(batch_counter)}")
            )
        return read_record_stream(spark, str(tmp_path / "inbox"), schema)

    return write_and_stream


@pytest.mark.parametrize("before_commit", [True, False])
def test_batch_replay_keeps_spark_state_and_table_consistent(
    spark, deliver, folder, before_commit
):
    first_seen = datetime(2008, 1, 2)
    last_seen = datetime(2008, 1, 9)
    with stopping(before_commit):
        flights.track_airports(
            deliver([make_departure_row(1, "", "", last_seen)]), folder
        ).awaitTermination()
    stream_df = deliver(
        [make_departure_row(2, "", "", first_seen), make_departure_row(3, "", "")]
    )
    flights.track_airports(stream_df, folder).awaitTermination()
    assert_rows_equal(
        Store(spark, folder).read(flights.SEEN_AIRPORTS),
        [(c, 3, first_seen, last_seen) for c in "AB"],
    )


@pytest.mark.parametrize("before_commit", [True, False])
def test_batch_replay_is_idempotent(spark, deliver, folder, before_commit):
    late_record = make_departure_row(2, "0800", "90", datetime(2008, 1, 4))
    stream_df = deliver(
        [make_departure_row(1, "0800", "6", datetime(2008, 1, 3, 23, 59)), late_record]
    )
    with stopping(before_commit):
        flights.track_daily_delay(stream_df, folder).awaitTermination()
    flights.track_daily_delay(
        deliver([make_departure_row(3, "0900", "")]), folder
    ).awaitTermination()
    assert_rows_equal(
        flights.read_daily_delays(spark, folder), [(date(2008, 1, 1), "A", 2, 1, 3.0)]
    )
    assert_rows_equal(Store(spark, folder).read(flights.LATE_RECORDS), [late_record])


def test_stream_fails_when_store_is_ahead_of_checkpoint(spark, deliver, folder):
    Store(spark, folder).commit(batch=5)
    with pytest.raises(Exception, match="ahead of the stream"):
        flights.track_daily_delay(
            deliver([make_departure_row(1, "0800", "6")]), folder
        ).awaitTermination()


def test_running_stream_deduplicates_by_record_id(spark, deliver, folder):
    record = make_departure_row(1, "0800", "9")
    record_with_new_id = make_departure_row(2**40, "0800", "9")
    query = flights.track_hourly_delay(
        deliver([record, record]), folder, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        deliver([record, record_with_new_id, make_departure_row(3, "0830", "")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(read_stored_means(spark, folder), [(2008, 1, 1, 8, "A", 3, 6.0)])


def test_out_of_order_departure_merges_two_episodes(spark, deliver, folder):
    def ingest_and_read_episodes(*departure_times):
        stream_df = deliver(
            [make_departure_row(int(hhmm), hhmm, "5") for hhmm in departure_times]
        )
        episodes.track_episodes(stream_df, folder).awaitTermination()
        return Store(spark, folder).read(episodes.EPISODES).drop("airport")

    afternoon = datetime(2008, 1, 1, 14, 59)
    evening = datetime(2008, 1, 1, 18)
    midnight = datetime(2008, 1, 2)
    assert_rows_equal(
        ingest_and_read_episodes("1459", "1800", "2400"),
        [(t, t, 1, 5.0) for t in (afternoon, evening, midnight)],
    )
    assert_rows_equal(
        ingest_and_read_episodes("2100"),
        [(afternoon, afternoon, 1, 5.0), (evening, midnight, 3, 15.0)],
    )


def test_departure_extends_episode_across_month_boundary(spark, deliver, folder):
    january_record = make_departure_row(2, "0100", "5")
    december_record = (1, "2007", "12", "31", *make_departure_row(1, "2300", "5")[4:])
    for record in (december_record, january_record):
        episodes.track_episodes(deliver([record]), folder).awaitTermination()
    expected = [("A", datetime(2007, 12, 31, 23), datetime(2008, 1, 1, 1), 2, 10.0)]
    assert_rows_equal(Store(spark, folder).read(episodes.EPISODES), expected)


@pytest.mark.parametrize(
    ("track", "stored"),
    [
        (flights.track_hourly_delay, flights.SEEN_RECORDS),
        (episodes.track_episodes, episodes.EPISODES),
    ],
    ids=["ids", "episodes"],
)
def test_batch_prunes_shards_outside_its_time_range(
    spark, deliver, folder, track, stored
):
    track(deliver([make_departure_row(1, "1200", "5")]), folder).awaitTermination()
    # Corrupt January's files so that any attempt to read them fails.
    for file_uri in Store(spark, folder).read(stored).inputFiles():
        Path(file_uri.removeprefix("file:")).write_bytes(b"corrupted")
    track(
        deliver([(2, "2008", "3", "2", *make_departure_row(2, "1200", "5")[4:])]),
        folder,
    ).awaitTermination()
    assert len(Store(spark, folder).read(stored).inputFiles()) == 2


def test_streaming_one_file_per_batch_matches_batch_matrix(spark, tmp_path, folder):
    for index, lines in enumerate(
        [FLIGHT_LINES[:2], FLIGHT_LINES[2:6], FLIGHT_LINES[6:]]
    ):
        input_dir = write_file(tmp_path / f"inbox/{index}.csv", lines)
    matrix.track_matrix(
        read_flight_stream(spark, input_dir, files_per_batch=1), folder
    ).awaitTermination()
    assert Store(spark, folder).last_batch == 2
    assert_rows_equal(
        read_refreshed_matrix(spark, folder).drop("squared_sum"), FLIGHT_MATRIX
    )


def test_term_stream_accumulates_per_pair_and_fails_on_malformed_file(
    spark, tmp_path, folder
):
    def ingest_term_file(filename, lines):
        input_dir = write_file(tmp_path / "inbox" / filename, lines)
        matrix.track_term_sums(
            read_term_stream(spark, input_dir), folder
        ).awaitTermination()

    ingest_term_file("a", ["2008,1,1,8,B,A,9.5", "2008,1,1,8,,A,0.5"])
    ingest_term_file("b", ["1986,1,1,8,B,A,16.5"])
    with pytest.raises(Exception, match="malformed"):
        ingest_term_file("c", ["1986,1,1,8,B,A,"])
    distances_df = Store(spark, folder).read(matrix.RUNNING_DISTANCES)
    assert_rows_equal(distances_df, [("B", "A", 2, 25, 5.0), ("", "A", 1, 0, 0.0)])


def test_requests_are_classified_exactly_once_across_restarts(
    spark, table, deliver, folder
):
    clusters_df = table(
        "cluster_no BIGINT, cluster_line STRING", [(1, "E,F"), (2, "A,B")]
    )
    classifier = RadiusVote.count(
        clusters_df, table(MATRIX_SCHEMA, LINE_MATRIX), radius=3
    )
    for requests in ([(1, "D"), (2, "Z")], [], [(3, "D")]):
        clusters.classify_request_stream(
            deliver(requests, NUMBERED_AIRPORTS_SCHEMA), classifier, folder
        ).awaitTermination()
    assert_rows_equal(
        clusters.read_answers(spark, folder),
        [(1, "D", 1, 2), (2, "Z", 2, 0), (3, "D", 1, 2)],
    )


def test_distance_update_reassigns_airport_and_stale_update_is_ignored(
    spark, table, deliver, folder
):
    def ingest_and_read_assignment(*rows):
        stream_df = deliver(rows, NUMBERED_MATRIX_SCHEMA)
        airports_df = table("airport STRING", [("X",)])
        clusters.track_nearest_medoids(
            stream_df, airports_df, ["A", "B"], folder
        ).awaitTermination()
        return (
            Store(spark, folder).read(clusters.NEAREST_MEDOIDS).filter("airport = 'X'")
        )

    assert_rows_equal(
        ingest_and_read_assignment((2, "A", "X", 1.0), (3, "X", "B", 4.0)),
        [("X", "A", 1.0)],
    )
    assert_rows_equal(
        ingest_and_read_assignment((4, "X", "A", 9.0), (1, "B", "X", 99.0)),
        [("X", "B", 4.0)],
    )


def test_streaming_jobs_load_clusters_and_medoids_from_files(
    spark, table, tmp_path, folder
):
    table(NUMBERED_AIRPORTS_SCHEMA, [(1, "X")]).write.parquet(
        requests_dir := str(tmp_path / "requests")
    )
    clusters_dir = write_file(tmp_path / "clusters/c", ["A", "B", "B"])
    run_job(
        spark,
        requests_dir,
        folder,
        "update-answers",
        clusters_dir,
        write_file(tmp_path / "matrix/m", ["X,B,1"]),
    )
    assert_rows_equal(clusters.read_answers(spark, folder), [(1, "X", 2, 1)])

    table(NUMBERED_MATRIX_SCHEMA, [(1, "X", "B", 1.0)]).write.parquet(
        distances_dir := str(tmp_path / "rows")
    )
    run_job(
        spark,
        distances_dir,
        f"{folder}-2",
        "update-assignment",
        clusters_dir,
        write_file(tmp_path / "codes/a", ["X"]),
    )
    assignments_df = Store(spark, f"{folder}-2").read(clusters.NEAREST_MEDOIDS)
    assert_rows_equal(
        assignments_df, [("A", "A", 0.0), ("B", "B", 0.0), ("X", "A", 0.0)]
    )

"""Streaming queries as scheduled jobs: each processes the data available in an inbox, then stops.

Rerunning a job with the same ``store`` folder resumes where it left off. To run a stream
continuously, start it from :mod:`stormkin.streaming` with a polling interval.
"""

from pyspark.sql import SparkSession

from stormkin.operators.classification.clusters import deduplicate_clusters
from stormkin.operators.classification.voting import RadiusVote
from stormkin.operators.clustering.assignment import collect_ordered_medoids
from stormkin.operators.matrix import get_latest_distances
from stormkin.operators.ranking import number_rows
from stormkin.schemas import (
    FLIGHT_RECORDS_SCHEMA,
    NUMBERED_AIRPORTS_SCHEMA,
    NUMBERED_MATRIX_SCHEMA,
)
from stormkin.sources.stage_files import (
    read_airports,
    read_lines,
    read_matrix,
    read_medoids,
)
from stormkin.streaming.clusters import classify_request_stream, track_nearest_medoids
from stormkin.streaming.episodes import track_episodes
from stormkin.streaming.flights import (
    track_airports,
    track_daily_delay,
    track_hourly_delay,
)
from stormkin.streaming.matrix import track_matrix, track_term_sums
from stormkin.streaming.plumbing import (
    read_flight_stream,
    read_record_stream,
    read_term_stream,
)


def update_airports(spark: SparkSession, inbox: str, store: str) -> None:
    """Update the airport list from new flight records, tracking when each code was first and last seen."""
    track_airports(
        read_record_stream(spark, inbox, FLIGHT_RECORDS_SCHEMA), store
    ).awaitTermination()


def update_series(spark: SparkSession, inbox: str, store: str) -> None:
    """Update hourly means from new flight records, deduplicating redelivered records."""
    track_hourly_delay(
        read_record_stream(spark, inbox, FLIGHT_RECORDS_SCHEMA), store
    ).awaitTermination()


def update_daily_delays(spark: SparkSession, inbox: str, store: str) -> None:
    """Update daily delays from new flight records, finalizing after two days and tracking late records."""
    track_daily_delay(
        read_record_stream(spark, inbox, FLIGHT_RECORDS_SCHEMA), store
    ).awaitTermination()


def update_episodes(spark: SparkSession, inbox: str, store: str) -> None:
    """Update each airport's episodes of weather-delayed departures from new flight records."""
    track_episodes(
        read_record_stream(spark, inbox, FLIGHT_RECORDS_SCHEMA), store
    ).awaitTermination()


def update_matrix(spark: SparkSession, inbox: str, store: str) -> None:
    """Update the airport list, series and distance matrix from new raw flight files."""
    track_matrix(read_flight_stream(spark, inbox), store).awaitTermination()


def update_term_sums(spark: SparkSession, inbox: str, store: str) -> None:
    """Update each pair's running distance from new term files."""
    track_term_sums(read_term_stream(spark, inbox), store).awaitTermination()


def update_answers(
    spark: SparkSession, inbox: str, store: str, clusters: str, matrix: str
) -> None:
    """Classify new requests, identifying each cluster by its line in the cluster files."""
    cluster_lines = number_rows(read_lines(spark, clusters), ["line_no"], "line_no")
    vote = RadiusVote.count(
        deduplicate_clusters(cluster_lines),
        get_latest_distances(read_matrix(spark, matrix)),
    )
    classify_request_stream(
        read_record_stream(spark, inbox, NUMBERED_AIRPORTS_SCHEMA), vote, store
    ).awaitTermination()


def update_assignment(
    spark: SparkSession, inbox: str, store: str, medoids: str, airports: str
) -> None:
    """Update each listed airport's nearest medoid from new and revised matrix rows."""
    matrix_stream = read_record_stream(spark, inbox, NUMBERED_MATRIX_SCHEMA)
    ordered_medoids = collect_ordered_medoids(read_medoids(spark, medoids))
    track_nearest_medoids(
        matrix_stream, read_airports(spark, airports), ordered_medoids, store
    ).awaitTermination()

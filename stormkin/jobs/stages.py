"""Jobs that build the distance matrix from raw on-time files, either stage by stage or end to end."""

from pyspark.sql import DataFrame, SparkSession

from stormkin.operators.completion import estimate_missing_distances
from stormkin.operators.distances import (
    distance_matrix,
    flights_to_matrix,
    compute_pair_terms,
)
from stormkin.operators.flights import distinct_airports, endpoint_observations
from stormkin.operators.ranking import number_rows
from stormkin.operators.series import hourly_mean, get_latest_series, series_order
from stormkin.schemas import MATRIX_SCHEMA, SERIES_SCHEMA, TERMS_SCHEMA
from stormkin.scratch import materialize
from stormkin.sources.flight_files import read_flights
from stormkin.sources.paths import SharedPath
from stormkin.sources.stage_files import (
    read_airports,
    read_series,
    read_terms,
    write_lines,
    write_records,
)


def write_airport_list(spark: SparkSession, flights: str, output: str) -> None:
    """Write the distinct origin and destination airports in raw flight files, one code per line."""
    SharedPath(spark, output).require_unused()
    write_lines(distinct_airports(read_flights(spark, flights)), "airport", output)


def write_hourly_series(spark: SparkSession, flights: str, output: str) -> None:
    """Write the mean weather delay per airport and hour from raw flights, each file in series order."""
    SharedPath(spark, output).require_unused()
    series = hourly_mean(endpoint_observations(read_flights(spark, flights)))
    write_records(series.sortWithinPartitions(*series_order()), SERIES_SCHEMA, output)


def write_pair_terms(
    spark: SparkSession, series: str, output: str, airports: str
) -> None:
    """Write the squared difference per pair and hour from series files and an airport list."""
    SharedPath(spark, output).require_unused()
    terms = compute_pair_terms(
        get_latest_series(read_series(spark, series)), read_airports(spark, airports)
    )
    write_records(terms, TERMS_SCHEMA, output)


def write_distance_matrix(spark: SparkSession, terms: str, output: str) -> None:
    """Aggregate term files and write the distance for each pair."""
    SharedPath(spark, output).require_unused()
    write_records(distance_matrix(read_terms(spark, terms)), MATRIX_SCHEMA, output)


def write_matrix_from_flights(spark: SparkSession, flights: str, output: str) -> None:
    """Write the same matrix as jobs 0 to 3 directly from raw flights, without intermediate stage files."""
    SharedPath(spark, output).require_unused()
    write_records(
        flights_to_matrix(read_flights(spark, flights)), MATRIX_SCHEMA, output
    )


def export_ordered_series(series: DataFrame, output: str) -> DataFrame:
    """Write series files that are globally sorted in file name order; return the rows with ``sort_no``."""
    SharedPath(series.sparkSession, output).require_unused()
    ordered = number_rows(series, series_order(), "sort_no")
    write_records(ordered, SERIES_SCHEMA, output)
    return ordered


def write_completed_matrix(matrix: DataFrame, output: str) -> DataFrame:
    """Write the matrix with missing distances imputed where possible; return the estimates."""
    SharedPath(matrix.sparkSession, output).require_unused()
    matrix = materialize(matrix)
    estimates = materialize(estimate_missing_distances(matrix))
    write_records(
        matrix.unionByName(estimates.select(*MATRIX_SCHEMA.names).dropna()),
        MATRIX_SCHEMA,
        output,
    )
    return estimates

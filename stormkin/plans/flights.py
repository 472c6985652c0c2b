"""Queries on flight records and their hourly series."""

from pyspark.sql import DataFrame, SparkSession

from stormkin.jobs.stages import export_ordered_series
from stormkin.operators.estimates import airport_delay_stats
from stormkin.operators.flights import route_counts
from stormkin.operators.matrix import lookup_distance
from stormkin.operators.series import align_series, flown_hourly_mean
from stormkin.plans.inputs import (
    ARCHIVED_SERIES_SQL,
    HOUR_SQL,
    PAIRED_HOURS_SQL,
    SUPPLIED_MATRIX_SQL,
    load_archived_series,
    load_flight_series,
    flight_series_sql,
    number_sql,
    load_observations,
    load_supplied_matrix,
)
from stormkin.schemas import HOUR_COLUMNS
from stormkin.scratch import new_scratch_path
from stormkin.sources.tables import read_table


def endpoint_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid flight into departure and arrival rows with their hour and weather delay."""
    columns = ("record_id", "side", *HOUR_COLUMNS, "hhmm", "airport", "delay")
    return load_observations(spark, data_dir).select(*columns)


ENDPOINT_OBSERVATIONS_SQL = f"""
WITH {flight_series_sql()}
SELECT record_id, side, {HOUR_SQL}, hhmm, airport, delay FROM observations"""


def ordered_series_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the hourly flight series as globally sorted files and number the rows in that order."""
    output_dir = output or new_scratch_path(spark, "series")
    return export_ordered_series(load_flight_series(spark, data_dir), output_dir)


ORDERED_SERIES_EXPORT_SQL = f"""
WITH {flight_series_sql()}
SELECT {HOUR_SQL}, airport, mean_delay,
       row_number() OVER (
           ORDER BY flight_year, flight_month, flight_day DESC, airport, flight_hour DESC
       ) AS sort_no
FROM series"""


def flown_hourly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's hourly mean delay with and without cancelled and diverted flights."""
    return flown_hourly_mean(load_observations(spark, data_dir))


FLOWN_HOURLY_DELAY_SQL = f"""
WITH {flight_series_sql()},
flagged AS (
    SELECT *, ({number_sql("cancelled")}) IS DISTINCT FROM 1
              AND (side = 'dep' OR ({number_sql("diverted")}) IS DISTINCT FROM 1) AS is_flown
    FROM observations)
SELECT {HOUR_SQL}, airport, count(*) AS observations, avg(delay) AS mean_delay,
       count(*) FILTER (is_flown) AS flown, avg(delay) FILTER (is_flown) AS flown_mean_delay
FROM flagged GROUP BY ALL"""


def aligned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the archived series so every listed airport has a value for every observed hour."""
    airports = read_table(spark, data_dir, "airport_list")
    return align_series(load_archived_series(spark, data_dir), airports)


ALIGNED_SERIES_SQL = (
    f"WITH {ARCHIVED_SERIES_SQL}, {PAIRED_HOURS_SQL} SELECT * FROM aligned"
)


def route_distance_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the delay distance between each route's origin and destination, defaulting to 0 if missing."""
    routes = route_counts(read_table(spark, data_dir, "flights"))
    return lookup_distance(
        routes, "origin", "dest", load_supplied_matrix(spark, data_dir)
    )


ROUTE_DISTANCE_LOOKUP_SQL = f"""
WITH {flight_series_sql()}, {SUPPLIED_MATRIX_SQL},
routes AS (SELECT origin, dest, count(*) AS flight_count FROM mentions WHERE is_origin GROUP BY ALL)
SELECT routes.*, coalesce(distance, 0) AS distance, distance IS NOT NULL AS is_stored
FROM routes LEFT JOIN both_ways ON airport = origin AND neighbor = dest"""


def approx_airport_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airport's coverage and delay statistics to assess whether its series is worth comparing."""
    return airport_delay_stats(load_observations(spark, data_dir))

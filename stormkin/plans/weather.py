"""Queries for regional weather events, local delay anomalies and alternate airports."""

from pyspark.sql import DataFrame, SparkSession

from stormkin.operators import weather
from stormkin.plans.inputs import (
    ARCHIVED_SERIES_SQL,
    HOUR_SQL,
    REAL_DATE_SQL,
    SUPPLIED_MATRIX_SQL,
    load_archived_series,
    flight_series_sql,
    load_observations,
    load_supplied_matrix,
)
from stormkin.sources.tables import read_table


def regional_delay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weather events across similar airports and return their start, end, extent and total delay."""
    return weather.detect_delay_events(
        load_archived_series(spark, data_dir), load_supplied_matrix(spark, data_dir)
    )


REGIONAL_DELAY_EVENTS_SQL = f"""
WITH RECURSIVE {ARCHIVED_SERIES_SQL}, {SUPPLIED_MATRIX_SQL},
timed AS (
    SELECT airport, {REAL_DATE_SQL} + to_hours(flight_hour) AS tick, mean_delay
    FROM series WHERE mean_delay > 0 AND flight_hour BETWEEN 0 AND 23),
spots AS (SELECT *, row_number() OVER (ORDER BY tick, airport) AS id FROM timed WHERE tick IS NOT NULL),
near AS (
    SELECT airport, neighbor FROM both_ways WHERE distance <= 5000 UNION SELECT airport, airport FROM spots),
touches AS (
    SELECT a.id, b.id AS other
    FROM spots a JOIN near USING (airport) CROSS JOIN range(-1, 2) steps(step)
    JOIN spots b ON b.airport = neighbor AND b.tick = a.tick + to_hours(step)),
reach(source, id) AS (
    (SELECT id, id FROM touches GROUP BY id HAVING min(other) = id)
    UNION
    SELECT source, other FROM reach JOIN touches USING (id))
SELECT min(tick) AS first_time, arg_min(airport, id) AS first_airport, max(tick) AS last_time,
       count(DISTINCT airport) AS airports, count(*) AS cells, sum(mean_delay) AS total_delay
FROM spots JOIN (SELECT id, min(source) AS event FROM reach GROUP BY id) USING (id) GROUP BY event"""


def local_delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly delays that deviate sharply from similar airports, suggesting local weather or bad data."""
    return weather.score_delay_anomalies(
        load_archived_series(spark, data_dir), load_supplied_matrix(spark, data_dir)
    )


LOCAL_DELAY_ANOMALIES_SQL = f"""
WITH {ARCHIVED_SERIES_SQL}, {SUPPLIED_MATRIX_SQL},
around AS (
    SELECT {HOUR_SQL}, w.airport, count(*) AS peers, median(mean_delay) AS expected_delay
    FROM both_ways w JOIN series s ON s.airport = neighbor WHERE distance <= 5000 GROUP BY ALL),
compared AS (
    SELECT *, if(abs(mean_delay - expected_delay) <= 1e-9, 0, mean_delay - expected_delay) AS excess
    FROM series JOIN around USING ({HOUR_SQL}, airport))
SELECT {HOUR_SQL}, airport, mean_delay, peers, expected_delay,
       coalesce(excess / nullif(sqrt(avg(excess * excess) OVER (PARTITION BY airport)), 0), 0) AS score,
       abs(score) > 3.000000001 AS anomalous
FROM compared"""


def alternate_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each airport, return the three same-state airports most often delay-free while it is delayed."""
    return weather.find_alternate_airports(
        load_observations(spark, data_dir),
        read_table(spark, data_dir, "airport_directory"),
    )


ALTERNATE_AIRPORTS_SQL = f"""
WITH {flight_series_sql()},
conditions AS (
    SELECT {HOUR_SQL}, airport, state_code, max(delay) > 0 AS is_delayed
    FROM observations JOIN airport_directory USING (airport) GROUP BY ALL),
own AS (SELECT airport, count(*) AS delayed_hours FROM conditions WHERE is_delayed GROUP BY airport),
covers AS (
    SELECT a.airport, b.airport AS alternate, count(*) AS clear_hours
    FROM conditions a JOIN conditions b USING ({HOUR_SQL}, state_code)
    WHERE a.is_delayed AND NOT b.is_delayed GROUP BY ALL)
SELECT airport, row_number() OVER (PARTITION BY airport ORDER BY clear_hours DESC, alternate)::INT AS place,
       alternate, delayed_hours, clear_hours, clear_hours / delayed_hours AS cover_share
FROM covers JOIN own USING (airport) QUALIFY place <= 3"""

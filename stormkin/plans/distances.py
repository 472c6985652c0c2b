"""Queries that compute pairwise distances and similarities between delay series."""

from pyspark.sql import DataFrame, SparkSession

from stormkin.operators import distances, likeness
from stormkin.operators.estimates import (
    build_series_sketches,
    estimate_sketch_distances,
)
from stormkin.plans.inputs import (
    ARCHIVED_SERIES_SQL,
    HOUR_SQL,
    PAIRED_HOURS_SQL,
    REAL_DATE_SQL,
    load_archived_series,
    load_flight_series,
    flight_series_sql,
    term_sql,
)
from stormkin.schemas import MONTH_COLUMNS
from stormkin.scratch import new_scratch_path
from stormkin.sources.tables import read_table, write_table


def series_to_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the distance matrix of the archived series, with both truncated and exact Euclidean distances."""
    airports = read_table(spark, data_dir, "airport_list")
    return distances.series_to_matrix(
        load_archived_series(spark, data_dir), airports, exact=True
    )


SERIES_TO_MATRIX_SQL = f"""
WITH {ARCHIVED_SERIES_SQL}, {PAIRED_HOURS_SQL}
SELECT airport_a, airport_b, sqrt(sum({term_sql("x", "y")})) AS distance,
       sqrt(sum((x - y) * (x - y))) AS exact_distance
FROM paired_hours GROUP BY ALL"""


def matrix_add_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the distances involving new airports, avoiding a full matrix rebuild."""
    known_airports = read_table(spark, data_dir, "airport_list")
    return distances.compute_new_airport_distances(
        load_archived_series(spark, data_dir), known_airports
    )


MATRIX_ADD_AIRPORTS_SQL = f"""
WITH {ARCHIVED_SERIES_SQL},
codes AS (
    SELECT airport, airport NOT IN (FROM listed) AS is_new
    FROM (SELECT airport FROM listed UNION SELECT airport FROM series)),
dense AS (
    SELECT {HOUR_SQL}, airport, is_new, coalesce(mean_delay, 0) AS delay
    FROM (SELECT DISTINCT {HOUR_SQL} FROM series) CROSS JOIN codes
    LEFT JOIN series USING ({HOUR_SQL}, airport))
SELECT a.airport AS airport_a, b.airport AS airport_b,
       sqrt(sum({term_sql("a.delay", "b.delay")})) AS distance, a.is_new AND b.is_new AS both_new
FROM dense a JOIN dense b USING ({HOUR_SQL})
WHERE a.airport < b.airport AND (a.is_new OR b.is_new) AND (a.delay <> 0 OR b.delay <> 0)
GROUP BY ALL"""


def monthly_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one distance matrix per month of flights to show seasonal changes in similarity."""
    return distances.compute_matrices_by_scope(
        load_flight_series(spark, data_dir), MONTH_COLUMNS
    )


MONTHLY_DISTANCE_MATRIX_SQL = f"""
WITH {flight_series_sql()},
dense AS (
    SELECT {HOUR_SQL}, airport, coalesce(mean_delay, 0) AS delay
    FROM (SELECT DISTINCT {HOUR_SQL} FROM series)
    JOIN (SELECT DISTINCT flight_year, flight_month, airport FROM series)
        USING (flight_year, flight_month)
    LEFT JOIN series USING ({HOUR_SQL}, airport))
SELECT flight_year, flight_month, a.airport AS airport_a, b.airport AS airport_b,
       sqrt(sum({term_sql("a.delay", "b.delay")})) AS distance
FROM dense a JOIN dense b USING ({HOUR_SQL})
WHERE a.airport < b.airport AND (a.delay <> 0 OR b.delay <> 0) GROUP BY ALL"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the archived series as a scale-invariant similarity measure."""
    airports = read_table(spark, data_dir, "airport_list")
    return likeness.compute_correlations(
        load_archived_series(spark, data_dir), airports
    )


CORRELATION_MATRIX_SQL = f"""
WITH {ARCHIVED_SERIES_SQL}, {PAIRED_HOURS_SQL},
changing AS (
    SELECT * FROM aligned
    QUALIFY min(mean_delay) OVER (PARTITION BY airport) < max(mean_delay) OVER (PARTITION BY airport)),
ratios AS (
    SELECT a.airport AS airport_a, b.airport AS airport_b, corr(a.mean_delay, b.mean_delay) AS ratio
    FROM changing a JOIN changing b USING ({HOUR_SQL}) WHERE a.airport < b.airport GROUP BY ALL)
SELECT airport_a, airport_b, if(abs(ratio) <= 1e-9, 0, ratio) AS correlation FROM ratios"""


def shared_hours_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMS distances over the hours in which both airports had flights.

    Hours without flights are excluded because they do not imply good weather.
    """
    return likeness.shared_hours_distances(load_flight_series(spark, data_dir))


SHARED_HOURS_DISTANCE_SQL = f"""
WITH {flight_series_sql()}
SELECT a.airport AS airport_a, b.airport AS airport_b, count(*) AS shared_hours,
       count(*) FILTER (a.mean_delay > 0 AND b.mean_delay > 0) AS both_delayed,
       sqrt(avg(pow(a.mean_delay - b.mean_delay, 2))) AS rms_distance
FROM series a JOIN series b USING ({HOUR_SQL}) WHERE a.airport < b.airport GROUP BY ALL"""


def lagged_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lag of up to three hours that minimizes each pair's distance, to detect moving weather systems."""
    return likeness.lagged_distances(load_archived_series(spark, data_dir))


LAGGED_DISTANCE_SQL = f"""
WITH {ARCHIVED_SERIES_SQL},
timeline AS (
    SELECT airport, ({REAL_DATE_SQL} - DATE '1970-01-01') * 24 + flight_hour AS tick, mean_delay
    FROM series WHERE flight_hour BETWEEN 0 AND 23 AND mean_delay <> 0 AND tick IS NOT NULL),
codes AS (SELECT DISTINCT airport FROM timeline),
lags AS (SELECT unnest(range(-3, 4))::INT AS lag),
matched AS (
    SELECT airport_a, airport_b, lag, tick, sum(x) AS x, sum(y) AS y
    FROM (SELECT t.airport AS airport_a, c.airport AS airport_b, lag, tick, mean_delay AS x, 0 AS y
          FROM timeline t, codes c, lags WHERE t.airport < c.airport
          UNION ALL
          SELECT c.airport, t.airport, lag, tick - lag, 0, mean_delay
          FROM timeline t, codes c, lags WHERE c.airport < t.airport)
    GROUP BY ALL),
sums AS (SELECT airport_a, airport_b, lag, sum({term_sql("x", "y")}) AS total FROM matched GROUP BY ALL)
SELECT airport_a, airport_b, first(lag ORDER BY total, abs(lag), lag) AS best_lag,
       sqrt(min(total)) AS distance, sqrt(min(total) FILTER (lag = 0)) AS unshifted_distance
FROM sums GROUP BY ALL"""


def warped_profile_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-warped distances between daily delay profiles, allowing shifts of up to two hours."""
    return likeness.warped_profile_distances(load_archived_series(spark, data_dir))


def pair_top_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three hours in ``delay_terms`` that contribute most to each pair's distance."""
    return likeness.top_contributing_hours(read_table(spark, data_dir, "delay_terms"))


PAIR_TOP_HOURS_SQL = f"""
SELECT airport_a, airport_b,
       row_number() OVER (pair ORDER BY hour_term DESC, {HOUR_SQL})::INT AS place,
       {HOUR_SQL}, hour_term, hour_term / sum(hour_term) OVER pair AS share
FROM (SELECT airport_a, airport_b, {HOUR_SQL}, sum(sq_diff) AS hour_term
      FROM delay_terms GROUP BY ALL)
WINDOW pair AS (PARTITION BY airport_a, airport_b)
QUALIFY place <= 3 AND hour_term > 0"""


def matrix_truncation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distance's relative error from truncating the squared differences in ``delay_terms``."""
    return distances.compute_truncation_loss(read_table(spark, data_dir, "delay_terms"))


MATRIX_TRUNCATION_LOSS_SQL = """
SELECT airport_a, airport_b, sqrt(sum(floor(sq_diff + 1e-9))) AS distance,
       sqrt(sum(sq_diff)) AS exact_distance,
       if(exact_distance - distance > 1e-9 * exact_distance, 1 - distance / exact_distance, 0)
           AS lost_share
FROM delay_terms GROUP BY airport_a, airport_b"""


def most_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most similar pairs of airports with delays, normalizing for delay magnitude."""
    return likeness.most_similar_pairs(load_flight_series(spark, data_dir))


MOST_SIMILAR_PAIRS_SQL = f"""
WITH {flight_series_sql()},
sizes AS (
    SELECT airport, sum({term_sql("mean_delay", "0")}) AS size FROM series
    GROUP BY airport HAVING size > 0),
dense AS (
    SELECT {HOUR_SQL}, airport, size, coalesce(mean_delay, 0) AS delay
    FROM (SELECT DISTINCT {HOUR_SQL} FROM series) CROSS JOIN sizes
    LEFT JOIN series USING ({HOUR_SQL}, airport)),
sums AS (
    SELECT a.airport AS airport_a, b.airport AS airport_b, a.size + b.size AS sizes,
           sum({term_sql("a.delay", "b.delay")}) AS total
    FROM dense a JOIN dense b USING ({HOUR_SQL}) WHERE a.airport < b.airport GROUP BY ALL)
SELECT row_number() OVER (ORDER BY total / sizes, airport_a, airport_b)::INT AS place,
       airport_a, airport_b, sqrt(total) AS distance, total / sizes AS unlikeness
FROM sums QUALIFY place <= 100"""


def approx_distance_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a fixed-size sketch per airport and estimate Euclidean distances from the sketches."""
    output_dir = output or new_scratch_path(spark, "summaries")
    airports = read_table(spark, data_dir, "airport_list")
    sketches = build_series_sketches(load_archived_series(spark, data_dir), airports)
    return estimate_sketch_distances(write_table(sketches, output_dir))

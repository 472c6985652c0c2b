"""Nearest-neighbor and outlier detection queries."""

from pyspark.sql import DataFrame, SparkSession

from stormkin.operators.estimates import distance_quantiles
from stormkin.operators.neighbors import nearest_neighbors, outlier_scores
from stormkin.operators.search import (
    find_approximate_nearest_series,
    find_nearest_series,
)
from stormkin.operators.series import to_points, events_to_points, drop_zeros
from stormkin.plans.inputs import (
    SUPPLIED_MATRIX_SQL,
    load_flight_series,
    load_supplied_matrix,
    term_sql,
)
from stormkin.sources.tables import read_table


def nearest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's five nearest neighbors in the supplied distance matrix."""
    return nearest_neighbors(load_supplied_matrix(spark, data_dir))


NEAREST_AIRPORTS_SQL = f"""
WITH {SUPPLIED_MATRIX_SQL}
SELECT airport, row_number() OVER (PARTITION BY airport ORDER BY distance, neighbor)::INT AS place,
       neighbor, distance
FROM both_ways QUALIFY place <= 5"""


def approx_nearest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbors for each airport with delays.

    Candidates are ranked by exact distance, computed from flights without building a matrix.
    """
    points = drop_zeros(to_points(load_flight_series(spark, data_dir)))
    return find_approximate_nearest_series(points).rows.withColumnRenamed(
        "entity", "airport"
    )


def event_user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's three nearest neighbors by hourly event values, using the same metric as airports."""
    points = events_to_points(
        read_table(spark, data_dir, "events"), "user_id", "ts", "value"
    )
    neighbors_df = find_nearest_series(points, 3).rows
    return neighbors_df.withColumnsRenamed(
        {"entity": "user_id", "neighbor": "neighbor_id"}
    )


EVENT_USER_NEIGHBORS_SQL = f"""
WITH series AS (
    SELECT user_id, date_trunc('hour', ts) AS tick, avg(if(isfinite(value), value, 0)) AS mean
    FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL),
dense AS (
    SELECT user_id, tick, coalesce(mean, 0) AS mean
    FROM (SELECT DISTINCT tick FROM series) CROSS JOIN (SELECT DISTINCT user_id FROM series)
    LEFT JOIN series USING (user_id, tick)),
gaps AS (
    SELECT a.user_id, b.user_id AS neighbor_id, sqrt(sum({term_sql("a.mean", "b.mean")})) AS distance
    FROM dense a JOIN dense b USING (tick)
    WHERE a.user_id <> b.user_id AND (a.mean <> 0 OR b.mean <> 0) GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY distance, neighbor_id)::INT AS place,
       neighbor_id, distance
FROM gaps QUALIFY place <= 3"""


def outlier_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's local outlier score relative to its nearest neighbors."""
    return outlier_scores(load_supplied_matrix(spark, data_dir))


OUTLIER_AIRPORTS_SQL = f"""
WITH {SUPPLIED_MATRIX_SQL}, nearest_five AS ({NEAREST_AIRPORTS_SQL}),
means AS (SELECT airport, avg(distance) AS near_mean FROM nearest_five GROUP BY airport),
crowding AS (
    SELECT airport, count(*) FILTER (distance <= 5000) AS in_radius FROM both_ways GROUP BY airport)
SELECT own.airport, own.near_mean, own.near_mean / nullif(avg(theirs.near_mean), 0) AS outlier_score,
       in_radius
FROM means own JOIN crowding USING (airport) JOIN nearest_five USING (airport)
JOIN means theirs ON theirs.airport = neighbor
GROUP BY own.airport, own.near_mean, in_radius"""


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the supplied distances to help choose a neighbor radius."""
    return distance_quantiles(load_supplied_matrix(spark, data_dir))

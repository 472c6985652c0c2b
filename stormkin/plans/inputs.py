"""Input loaders shared by the queries, with their equivalent SQL common table expressions (CTEs)."""

from pyspark.sql import DataFrame, SparkSession

from stormkin.operators.classification.clusters import deduplicate_clusters
from stormkin.operators.clustering.assignment import collect_ordered_medoids
from stormkin.operators.flights import endpoint_observations
from stormkin.operators.matrix import get_latest_distances
from stormkin.operators.series import hourly_mean, get_latest_series
from stormkin.sources.tables import read_table

HOUR_SQL = "flight_year, flight_month, flight_day, flight_hour"
IS_HEADER_SQL = (
    "(lower(coalesce(origin, '')) = 'origin' OR lower(coalesce(dest, '')) = 'dest')"
)
REAL_DATE_SQL = """CASE WHEN flight_year BETWEEN 1900 AND 2999
    THEN try(make_date(flight_year, flight_month, flight_day)) END"""


def integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS INT) END"


def number_sql(expr: str) -> str:
    pattern = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def term_sql(left: str, right: str) -> str:
    return f"floor(({left} - {right}) * ({left} - {right}) + 1e-9)"


CSV_FIELDS_SQL = """[
    CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
    FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""

RAW_FLIGHTS_SQL = f"""raw_flights AS (
    SELECT line_no, file_name, line_text, len(f) AS fields,
           f[1] AS flight_year, f[3] AS flight_month, f[4] AS flight_day,
           coalesce(f[15], '') AS origin, coalesce(f[24], '') AS dest,
           f[30] AS crs_dep_time, f[41] AS crs_arr_time, f[58] AS weather_delay
    FROM (SELECT *, {CSV_FIELDS_SQL} AS f FROM flight_lines))"""


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``flights`` as departure and arrival observations."""
    return endpoint_observations(read_table(spark, data_dir, "flights"))


def load_flight_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``flights`` and compute the hourly mean delay per airport."""
    return hourly_mean(load_observations(spark, data_dir))


def flight_series_sql(flights_table: str = "flights") -> str:
    """Build the ``typed``, ``usable``, ``observations``, ``series``, ``mentions`` and ``listed`` CTEs."""
    integer_columns = (
        "flight_year",
        "flight_month",
        "flight_day",
        "crs_dep_time",
        "crs_arr_time",
    )
    integer_casts = ", ".join(
        f"{integer_sql(name)} AS {name}" for name in integer_columns
    )
    return f"""typed AS (
    SELECT * REPLACE ({integer_casts}, {number_sql("weather_delay")} AS weather_delay,
                      coalesce(origin, '') AS origin, coalesce(dest, '') AS dest)
    FROM {flights_table}),
usable AS (
    SELECT *, coalesce(weather_delay, 0) AS delay FROM typed
    WHERE flight_year IS NOT NULL AND flight_month IS NOT NULL AND flight_day IS NOT NULL
      AND crs_dep_time IS NOT NULL),
observations AS (
    SELECT *, trunc(hhmm / 100)::INT AS flight_hour FROM (
        SELECT *, 'dep' AS side, origin AS airport, crs_dep_time AS hhmm FROM usable
        UNION ALL
        SELECT *, 'arr', dest, crs_arr_time FROM usable WHERE crs_arr_time IS NOT NULL)),
series AS (
    SELECT {HOUR_SQL}, airport, count(*) AS observations, avg(delay) AS mean_delay
    FROM observations GROUP BY ALL),
mentions AS (
    SELECT *, origin AS airport, true AS is_origin FROM typed WHERE NOT {IS_HEADER_SQL}
    UNION ALL
    SELECT *, dest, false FROM typed WHERE NOT {IS_HEADER_SQL}),
listed AS (SELECT DISTINCT airport FROM mentions)"""


def load_archived_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``hourly_delays``, keeping the latest record per airport and hour."""
    return get_latest_series(read_table(spark, data_dir, "hourly_delays"))


ARCHIVED_SERIES_SQL = f"""series AS (
    SELECT * FROM hourly_delays
    QUALIFY row_number() OVER (PARTITION BY {HOUR_SQL}, airport ORDER BY line_no DESC) = 1),
listed AS (SELECT DISTINCT airport FROM airport_list)"""

# One row per pair of ``listed`` airports and hour of ``series`` where at least one has a non-zero delay.
PAIRED_HOURS_SQL = f"""aligned AS (
    SELECT {HOUR_SQL}, airport, coalesce(mean_delay, 0) AS mean_delay,
           mean_delay IS NOT NULL AS observed
    FROM (SELECT DISTINCT {HOUR_SQL} FROM series) CROSS JOIN listed
    LEFT JOIN series USING ({HOUR_SQL}, airport)),
paired_hours AS (
    SELECT {HOUR_SQL}, a.airport AS airport_a, b.airport AS airport_b,
           a.mean_delay AS x, b.mean_delay AS y
    FROM aligned a JOIN aligned b USING ({HOUR_SQL})
    WHERE a.airport < b.airport AND (a.mean_delay <> 0 OR b.mean_delay <> 0))"""


def load_supplied_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``delay_distances``, keeping the latest distance per unordered airport pair."""
    return get_latest_distances(read_table(spark, data_dir, "delay_distances"))


BOTH_WAYS_SQL = """both_ways AS (
    SELECT airport_a AS airport, airport_b AS neighbor, distance FROM matrix
    UNION ALL
    SELECT airport_b, airport_a, distance FROM matrix)"""

SUPPLIED_MATRIX_SQL = f"""matrix AS (
    SELECT least(airport_a, airport_b) AS airport_a, greatest(airport_a, airport_b) AS airport_b,
           arg_max(distance, line_no) AS distance
    FROM delay_distances WHERE airport_a <> airport_b GROUP BY 1, 2),
{BOTH_WAYS_SQL}"""


def load_reference_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the manually curated reference clusters in ``cluster_lines``."""
    return deduplicate_clusters(read_table(spark, data_dir, "cluster_lines"))


GIVEN_CLUSTERS_SQL = """clusters AS (
    SELECT line_text, min(line_no) AS cluster_no FROM cluster_lines GROUP BY line_text),
members AS (
    SELECT cluster_no, member, count(*) AS times_listed
    FROM (SELECT cluster_no, unnest(string_split(replace(line_text, '"', ''), ',')) AS member
          FROM clusters)
    GROUP BY ALL)"""


def initial_medoids(spark: SparkSession, data_dir: str) -> list[str]:
    """Load the airport codes from ``initial_medoids`` in cluster order."""
    return collect_ordered_medoids(read_table(spark, data_dir, "initial_medoids"))


SEEDS_SQL = """seeds AS (
    SELECT airport AS medoid, row_number() OVER (ORDER BY max(line_no)) AS seat
    FROM initial_medoids GROUP BY airport)"""

"""Data quality queries that validate, clean and merge external data for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stormkin.incremental.supplied import merge_matrix_lines, store_matrix
from stormkin.jobs.loading import load_flights, load_stage_lines
from stormkin.jobs.stages import write_completed_matrix
from stormkin.operators import audits
from stormkin.operators.matrix import (
    get_latest_distances_ignore_case,
    find_missing_pairs,
)
from stormkin.plans.inputs import (
    CSV_FIELDS_SQL,
    IS_HEADER_SQL,
    RAW_FLIGHTS_SQL,
    SUPPLIED_MATRIX_SQL,
    flight_series_sql,
    integer_sql,
    number_sql,
    load_supplied_matrix,
)
from stormkin.scratch import new_scratch_path
from stormkin.sources.tables import read_table


def load_clean_flights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw on-time lines into a typed flights table and quarantine rejected lines."""
    output_dir = output or new_scratch_path(spark, "load")
    return load_flights(read_table(spark, data_dir, "flight_lines"), output_dir)


LOAD_CLEAN_FLIGHTS_SQL = f"""
WITH {RAW_FLIGHTS_SQL}, {flight_series_sql("raw_flights")}
SELECT line_no, flight_year, flight_month, flight_day, origin, dest, crs_dep_time, crs_arr_time,
       delay AS weather_delay
FROM usable"""


def flight_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per raw file that are dropped, departure-only or defaulted to a zero delay."""
    return audits.audit_flight_files(read_table(spark, data_dir, "flight_lines"))


FLIGHT_FILE_AUDIT_SQL = f"""
WITH {RAW_FLIGHTS_SQL}, {flight_series_sql("raw_flights")},
classed AS (
    SELECT *, CASE WHEN {IS_HEADER_SQL} THEN 'header'
                   WHEN line_no NOT IN (SELECT line_no FROM usable) THEN 'dropped'
                   WHEN crs_arr_time IS NULL THEN 'half' ELSE 'whole' END AS class
    FROM typed)
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (class = 'header') AS headers,
       count(*) FILTER (class = 'dropped') AS dropped,
       count(*) FILTER (class = 'half') AS departure_only,
       count(*) FILTER (class = 'whole') AS complete,
       count(*) FILTER (fields < 58) AS short_lines,
       count(*) - count(DISTINCT line_text) AS repeated_lines,
       count(*) FILTER (class IN ('half', 'whole') AND weather_delay IS NULL) AS defaulted_delays
FROM classed GROUP BY file_name"""


def stage_file_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the valid lines of supplied series, terms and matrix files and return the invalid ones."""
    output_dir = output or new_scratch_path(spark, "stages")
    lines = read_table(spark, data_dir, "stage_lines")
    return load_stage_lines(lines, output_dir).drop("line_text")


STAGE_FILE_VALIDATION_SQL = f"""
WITH split AS (
    SELECT *, {CSV_FIELDS_SQL} AS f,
           CASE stage_name WHEN 'series' THEN 6 WHEN 'terms' THEN 7 WHEN 'matrix' THEN 3 END AS width
    FROM stage_lines),
judged AS (
    SELECT line_no, stage_name,
           CASE WHEN width IS NULL THEN 'unknown_stage'
                WHEN len(f) <> width THEN 'field_count'
                WHEN width > 3 AND list_count([{integer_sql("part")} FOR part IN f[1:4]]) < 4
                    THEN 'bad_integer'
                WHEN ({number_sql("f[-1]")}) IS NULL THEN 'bad_number'
                WHEN stage_name <> 'series' AND ({number_sql("f[-1]")}) < 0 THEN 'negative'
           END AS problem
    FROM split)
SELECT * FROM judged WHERE problem IS NOT NULL"""


def merge_matrix_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert user-supplied lines into the stored matrix and return it with each pair's merge outcome."""
    output_dir = output or new_scratch_path(spark, "matrix")
    store_matrix(load_supplied_matrix(spark, data_dir), output_dir)
    lines = read_table(spark, data_dir, "stage_lines")
    return merge_matrix_lines(lines.filter(col("stage_name") == "matrix"), output_dir)


MERGE_MATRIX_FILES_SQL = f"""
WITH {SUPPLIED_MATRIX_SQL},
split AS (SELECT line_no, {CSV_FIELDS_SQL} AS f FROM stage_lines WHERE stage_name = 'matrix'),
updates AS (
    SELECT least(f[1], f[2]) AS airport_a, greatest(f[1], f[2]) AS airport_b,
           arg_max({number_sql("f[3]")}, line_no) AS distance
    FROM split WHERE len(f) = 3 AND f[1] <> f[2] AND ({number_sql("f[3]")}) >= 0 GROUP BY 1, 2)
SELECT airport_a, airport_b, coalesce(updates.distance, matrix.distance) AS distance,
       CASE WHEN matrix.distance IS NULL THEN 'inserted'
            WHEN updates.distance IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM matrix FULL JOIN updates USING (airport_a, airport_b)"""


def matrix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and conflicting pairs per airport in the supplied matrix.

    Clustering treats a missing distance as 0.
    """
    return audits.audit_matrix(read_table(spark, data_dir, "delay_distances"))


MATRIX_AUDIT_SQL = """
WITH views AS (
    SELECT airport_a AS airport, airport_b AS partner, * FROM delay_distances
    UNION
    SELECT airport_b, airport_a, * FROM delay_distances),
partners AS (
    SELECT airport, partner, airport <> partner AS is_other, count(*) AS stated,
           count(*) FILTER (airport_a > airport_b) AS reversed, count(DISTINCT distance) AS readings
    FROM views GROUP BY ALL)
SELECT airport, coalesce(sum(stated) FILTER (NOT is_other), 0)::BIGINT AS self_rows,
       count(*) FILTER (is_other) AS partners,
       count(*) OVER () - 1 - count(*) FILTER (is_other) AS missing_partners,
       sum(reversed)::BIGINT AS reversed_rows,
       count(*) FILTER (is_other AND stated > 1) AS repeated_partners,
       count(*) FILTER (is_other AND readings > 1) AS conflicting_partners
FROM partners GROUP BY airport"""


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes missing from the airport directory and suggest the registered spelling.

    Left uncorrected, misspelled codes are treated as separate airports.
    """
    flights = read_table(spark, data_dir, "flights")
    return audits.find_unknown_codes(
        flights, read_table(spark, data_dir, "airport_directory")
    )


UNKNOWN_AIRPORT_CODES_SQL = f"""
WITH {flight_series_sql()},
strangers AS (
    SELECT airport, count(*) FILTER (is_origin) AS as_origin,
           count(*) FILTER (NOT is_origin) AS as_dest
    FROM mentions WHERE airport NOT IN (SELECT airport FROM airport_directory) GROUP BY airport)
SELECT strangers.*, known.airport AS suggestion
FROM strangers LEFT JOIN airport_directory known ON known.airport = translate(
    trim(strangers.airport, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"""


def canonical_pairs_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the supplied matrix to one row per pair, ordering its two codes case-insensitively."""
    return get_latest_distances_ignore_case(
        read_table(spark, data_dir, "delay_distances")
    )


CANONICAL_PAIRS_IGNORE_CASE_SQL = """
SELECT airport_a, airport_b, arg_max(distance, line_no) AS distance, count(*) AS versions
FROM (SELECT airport_a, airport_b, distance, line_no FROM delay_distances
      UNION ALL
      SELECT airport_b, airport_a, distance, line_no FROM delay_distances)
WHERE lower(airport_a) < lower(airport_b) GROUP BY ALL"""


def missing_distance_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of airports to cluster that have no stored distance and would be treated as identical."""
    airports = read_table(spark, data_dir, "airports_to_cluster")
    return find_missing_pairs(airports, read_table(spark, data_dir, "delay_distances"))


MISSING_DISTANCE_PAIRS_SQL = f"""
WITH {SUPPLIED_MATRIX_SQL}, codes AS (SELECT DISTINCT airport FROM airports_to_cluster)
SELECT a.airport AS airport_a, b.airport AS airport_b
FROM codes a JOIN codes b ON a.airport < b.airport
EXCEPT
SELECT airport_a, airport_b FROM matrix"""


def matrix_completion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute the supplied matrix's missing distances, write the completed matrix and return the estimates."""
    return write_completed_matrix(
        load_supplied_matrix(spark, data_dir),
        output or new_scratch_path(spark, "matrix"),
    )


MATRIX_COMPLETION_SQL = f"""
WITH {SUPPLIED_MATRIX_SQL}, codes AS (SELECT DISTINCT airport FROM both_ways),
absent AS (
    SELECT a.airport AS airport_a, b.airport AS airport_b FROM codes a JOIN codes b ON a.airport < b.airport
    EXCEPT
    SELECT airport_a, airport_b FROM matrix),
paths AS (
    SELECT airport_a, airport_b, a.distance AS x, b.distance AS y
    FROM absent JOIN both_ways a ON a.airport = airport_a
    JOIN both_ways b ON b.airport = airport_b AND b.neighbor = a.neighbor)
SELECT airport_a, airport_b, count(x) AS common_partners,
       CASE WHEN count(x) = 0 THEN 'unknown' WHEN 2 * count_if(x = y) > count(x) THEN 'alike'
            ELSE 'detour' END AS basis,
       if(basis = 'alike', 0, min(x + y)) AS distance
FROM absent LEFT JOIN paths USING (airport_a, airport_b) GROUP BY airport_a, airport_b"""

"""Queries that classify airports into the manually curated reference clusters and profile those clusters."""

from pyspark.sql import DataFrame, SparkSession

from stormkin.operators.classification import checks, clusters, propagation, voting
from stormkin.operators.distances import compute_new_airport_distances
from stormkin.plans.distances import MATRIX_ADD_AIRPORTS_SQL
from stormkin.plans.inputs import (
    BOTH_WAYS_SQL,
    GIVEN_CLUSTERS_SQL,
    SUPPLIED_MATRIX_SQL,
    load_archived_series,
    flight_series_sql,
    load_reference_clusters,
    load_observations,
    load_supplied_matrix,
)
from stormkin.sources.tables import read_table


def _load_vote_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    requested_airports = read_table(spark, data_dir, "airports_to_classify")
    return (
        requested_airports,
        load_reference_clusters(spark, data_dir),
        load_supplied_matrix(spark, data_dir),
    )


def vote_table_sql(
    airports_query: str = "SELECT airport FROM airports_to_classify",
) -> str:
    """Build the ``neighbours`` and ``votes`` CTEs, with a count and rank (``place``) per airport and cluster."""
    return f"""{SUPPLIED_MATRIX_SQL}, {GIVEN_CLUSTERS_SQL},
asked AS (SELECT DISTINCT airport FROM ({airports_query})),
neighbours AS (
    SELECT airport, cluster_no, member, distance, times_listed
    FROM asked JOIN both_ways USING (airport) JOIN members ON member = neighbor
    WHERE distance <= 5000),
counts AS (
    SELECT airport, cluster_no, coalesce(sum(times_listed), 0)::BIGINT AS neighbors
    FROM asked CROSS JOIN clusters LEFT JOIN neighbours USING (airport, cluster_no) GROUP BY ALL),
votes AS (
    SELECT *, row_number() OVER (PARTITION BY airport ORDER BY neighbors DESC, line_text) AS place
    FROM counts JOIN clusters USING (cluster_no))"""


def radius_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cluster members within the radius of each requested airport."""
    return voting.radius_neighbors(*_load_vote_inputs(spark, data_dir))


RADIUS_NEIGHBORS_SQL = f"WITH {vote_table_sql()} SELECT * FROM neighbours"


def neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each requested airport's neighbors per cluster, including zero counts."""
    return voting.neighbor_counts(*_load_vote_inputs(spark, data_dir))


NEIGHBOR_COUNTS_SQL = f"WITH {vote_table_sql()} SELECT * FROM counts"


def classify_with_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each requested airport by neighbor vote, labeling those without neighbors as noise.

    The result includes the winning and runner-up vote counts.
    """
    return voting.classify_with_noise(*_load_vote_inputs(spark, data_dir))


CLASSIFY_WITH_NOISE_SQL = f"""
WITH {vote_table_sql()}
SELECT airport, max(cluster_no) FILTER (place = 1 AND neighbors > 0) AS cluster_no,
       max(neighbors) AS neighbors, coalesce(max(neighbors) FILTER (place > 1), 0) AS runner_up,
       max(neighbors) = 0 AS noise
FROM (SELECT airport, cluster_no, coalesce(neighbors, 0) AS neighbors, place
      FROM asked LEFT JOIN votes USING (airport))
GROUP BY airport"""


def nearest_members_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each requested airport by its five nearest cluster members (k-NN), with no distance limit."""
    return voting.nearest_members_classify(*_load_vote_inputs(spark, data_dir))


_NEAREST_VOTE_SQL = """voters AS (
    SELECT airport, neighbor AS member, distance FROM both_ways
    WHERE neighbor IN (SELECT member FROM members)
    QUALIFY row_number() OVER (PARTITION BY airport ORDER BY distance, neighbor) <= 5),
winners AS (
    SELECT airport, cluster_no, count(*) AS won
    FROM voters JOIN members USING (member) JOIN clusters USING (cluster_no)
    GROUP BY airport, cluster_no, line_text
    QUALIFY row_number() OVER (PARTITION BY airport ORDER BY won DESC, line_text) = 1)
SELECT airport, cluster_no, coalesce(won, 0) AS votes,
       (SELECT max(distance) FROM voters WHERE voters.airport = asked.airport) AS reach
FROM asked LEFT JOIN winners USING (airport)"""
NEAREST_MEMBERS_CLASSIFY_SQL = f"WITH {vote_table_sql()}, {_NEAREST_VOTE_SQL}"


def classify_new_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify airports that have a series but are not yet in the airport list, using k-NN.

    Only distances involving the new airports are computed, so the full matrix is neither read nor rebuilt.
    """
    known_airports = read_table(spark, data_dir, "airport_list")
    new_airports = read_table(spark, data_dir, "hourly_delays").join(
        known_airports, "airport", "left_anti"
    )
    matrix = compute_new_airport_distances(
        load_archived_series(spark, data_dir), known_airports
    ).drop("both_new")
    return voting.nearest_members_classify(
        new_airports, load_reference_clusters(spark, data_dir), matrix
    )


CLASSIFY_NEW_AIRPORTS_SQL = f"""
WITH matrix AS ({MATRIX_ADD_AIRPORTS_SQL}), {BOTH_WAYS_SQL}, {GIVEN_CLUSTERS_SQL},
asked AS (SELECT airport FROM hourly_delays EXCEPT SELECT airport FROM airport_list),
{_NEAREST_VOTE_SQL}"""


def misfiled_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members whose neighbor vote favors a cluster they do not belong to."""
    return checks.find_misclassified_members(
        load_reference_clusters(spark, data_dir), load_supplied_matrix(spark, data_dir)
    )


MISFILED_CLUSTER_MEMBERS_SQL = f"""
WITH {vote_table_sql("SELECT member AS airport FROM members")}
SELECT airport, max(neighbors) FILTER (member IS NOT NULL) AS own_neighbors,
       max(neighbors) FILTER (member IS NULL) AS other_neighbors,
       arg_min(counts.cluster_no, (-neighbors, line_rank)) FILTER (member IS NULL)
           AS better_cluster_no
FROM counts
JOIN (SELECT cluster_no, rank() OVER (ORDER BY line_text) AS line_rank FROM clusters)
    USING (cluster_no)
LEFT JOIN members ON member = airport AND members.cluster_no = counts.cluster_no
GROUP BY airport HAVING other_neighbors > own_neighbors"""


def radius_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four candidate radii by how many known members each classifies correctly."""
    return checks.tune_radius(
        load_reference_clusters(spark, data_dir), load_supplied_matrix(spark, data_dir)
    )


RADIUS_TUNING_SQL = f"""
WITH {SUPPLIED_MATRIX_SQL}, {GIVEN_CLUSTERS_SQL},
radii AS (SELECT unnest([1250, 2500, 5000, 10000]) AS radius),
subjects AS (SELECT airport FROM both_ways INTERSECT SELECT member FROM members),
counts AS (
    SELECT radius, airport, cluster_no, sum(times_listed) AS neighbors
    FROM subjects JOIN both_ways USING (airport) JOIN members ON member = neighbor
    JOIN radii ON distance <= radius GROUP BY ALL),
winners AS (
    SELECT radius, airport AS member, cluster_no FROM counts JOIN clusters USING (cluster_no)
    QUALIFY row_number() OVER (PARTITION BY radius, airport ORDER BY neighbors DESC, line_text) = 1),
scores AS (
    SELECT radius, tested, count(times_listed) AS correct,
           count(cluster_no) - correct AS wrong, tested - count(cluster_no) AS noise
    FROM radii CROSS JOIN (SELECT count(*) AS tested FROM subjects)
    LEFT JOIN winners USING (radius) LEFT JOIN members USING (member, cluster_no)
    GROUP BY radius, tested)
SELECT *, row_number() OVER (ORDER BY correct DESC, radius) = 1 AS best FROM scores"""


def vote_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate cluster labels by iterative voting to reach airports with no member nearby."""
    return propagation.propagate_votes(
        load_reference_clusters(spark, data_dir), load_supplied_matrix(spark, data_dir)
    )


def cluster_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize intra- and inter-cluster distances to identify merge candidates."""
    matrix = load_supplied_matrix(spark, data_dir)
    return clusters.cluster_separation(load_reference_clusters(spark, data_dir), matrix)


CLUSTER_SEPARATION_SQL = f"""
WITH {SUPPLIED_MATRIX_SQL}, {GIVEN_CLUSTERS_SQL},
cells AS (
    SELECT a.cluster_no AS cluster_a, b.cluster_no AS cluster_b
    FROM clusters a JOIN clusters b ON a.cluster_no <= b.cluster_no),
in_both AS (
    SELECT a.cluster_no AS cluster_a, b.cluster_no AS cluster_b, count(*) AS shared
    FROM members a JOIN members b USING (member) GROUP BY ALL),
linked AS (
    SELECT a.cluster_no AS cluster_a, b.cluster_no AS cluster_b, distance
    FROM both_ways JOIN members a ON a.member = airport JOIN members b ON b.member = neighbor)
SELECT cluster_a, cluster_b, coalesce(shared, 0) AS shared_members, count(distance) AS links,
       min(distance) AS min_distance, avg(distance) AS mean_distance, max(distance) AS max_distance
FROM cells LEFT JOIN in_both USING (cluster_a, cluster_b)
LEFT JOIN linked USING (cluster_a, cluster_b) GROUP BY ALL"""


def cluster_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each cluster's weather delays by month and hour of day."""
    return clusters.cluster_delay_profile(
        load_reference_clusters(spark, data_dir), load_observations(spark, data_dir)
    )


CLUSTER_DELAY_PROFILE_SQL = f"""
WITH {flight_series_sql()}, {GIVEN_CLUSTERS_SQL}
SELECT cluster_no, flight_month, flight_hour, count(*) AS observations,
       count(DISTINCT airport) AS airports, avg(delay) AS mean_delay,
       avg((delay > 0)::INT) AS delayed_share
FROM observations JOIN members ON member = airport GROUP BY ALL"""

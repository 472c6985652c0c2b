"""Queries that cluster airports with k-medoids and evaluate the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stormkin.jobs.clustering import (
    RoundLog,
    classify_and_write,
    write_cluster_lines,
    write_medoids,
)
from stormkin.operators.clustering import (
    assignment,
    election,
    kmedoids,
    monthly,
    quality,
    samples,
    starts,
    swaps,
)
from stormkin.operators.matrix import get_latest_distances, filter_pairs_involving
from stormkin.plans.distances import MONTHLY_DISTANCE_MATRIX_SQL
from stormkin.plans.inputs import (
    GIVEN_CLUSTERS_SQL,
    SEEDS_SQL,
    SUPPLIED_MATRIX_SQL,
    load_flight_series,
    flight_series_sql,
    load_reference_clusters,
    initial_medoids,
    load_supplied_matrix,
)
from stormkin.scratch import new_scratch_path
from stormkin.sources.tables import read_table


def _load_clustering_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str], DataFrame]:
    airports = read_table(spark, data_dir, "airports_to_cluster")
    return (
        airports,
        initial_medoids(spark, data_dir),
        load_supplied_matrix(spark, data_dir),
    )


def _compute_final_clustering(
    spark: SparkSession, data_dir: str
) -> kmedoids.Clustering:
    return kmedoids.kmedoids(*_load_clustering_inputs(spark, data_dir))


def runs_sql(
    airports_table: str = "airports_to_cluster",
    starts: str = "SELECT 0 AS run, * FROM seeds",
) -> str:
    """Build the per-run ``starts``, ``population`` and ``gaps`` CTEs. Requires the ``both_ways`` CTE."""
    return f"""{SEEDS_SQL}, starts AS ({starts}), runs AS (SELECT DISTINCT run FROM starts),
population AS (FROM runs, (SELECT airport FROM {airports_table} UNION SELECT medoid FROM seeds)),
gaps AS (FROM runs, both_ways)"""


def _assignment_sql(medoids_table: str) -> str:
    return f"""
    SELECT l.*, p.airport, coalesce(g.distance, 0) AS distance
    FROM population p JOIN {medoids_table} l USING (run)
    LEFT JOIN gaps g ON g.run = p.run AND g.airport = p.airport AND g.neighbor = l.medoid
    QUALIFY row_number() OVER (
        PARTITION BY p.run, p.airport
        ORDER BY l.medoid <> p.airport, coalesce(g.distance, 0), l.seat DESC) = 1"""


_COSTS_SQL = """costs AS (
    SELECT a.*, count(*) AS size, sum(coalesce(g.distance, 0)) AS member_cost,
           sum(round(coalesce(g.distance, 0) * 1e6)::BIGINT) AS cost
    FROM assigned a JOIN assigned b USING (run, medoid)
    LEFT JOIN gaps g ON g.run = a.run AND g.airport = a.airport AND g.neighbor = b.airport
    GROUP BY ALL)"""

# CTEs for each run's iterations (``history``), last iteration (``last_round``) and final assignment (``final``).
ROUNDS_SQL = f"""history AS (
    SELECT run, 0 AS round_no, seat, medoid, 0::BIGINT AS members, true AS moved FROM starts
    UNION ALL (
        WITH live AS (
            FROM history WHERE round_no < 20 QUALIFY bool_or(moved) OVER (PARTITION BY run)),
        assigned AS ({_assignment_sql("live")}), {_COSTS_SQL}
        SELECT run, round_no + 1, seat, airport, size, airport <> medoid FROM costs
        QUALIFY row_number() OVER (
            PARTITION BY run, seat ORDER BY cost, airport <> medoid, airport) = 1)),
last_round AS (
    SELECT run, seat, medoid, round_no AS rounds,
           NOT bool_or(moved) OVER (PARTITION BY run, round_no) AS converged
    FROM history QUALIFY round_no = max(round_no) OVER (PARTITION BY run)),
final AS ({_assignment_sql("last_round")})"""

_FIRST_ROUND_SQL = f"""
WITH {SUPPLIED_MATRIX_SQL}, {runs_sql()}, assigned AS ({_assignment_sql("starts")}), {_COSTS_SQL}"""
ALL_ROUNDS_SQL = f"WITH RECURSIVE {SUPPLIED_MATRIX_SQL}, {runs_sql()}, {ROUNDS_SQL}"


def assign_to_medoids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each airport to its nearest initial medoid, reading only matrix rows that involve a medoid."""
    airports = read_table(spark, data_dir, "airports_to_cluster")
    medoids = initial_medoids(spark, data_dir)
    matrix = get_latest_distances(
        filter_pairs_involving(read_table(spark, data_dir, "delay_distances"), medoids)
    )
    return assignment.assign_medoids(airports, medoids, matrix).select(
        "airport", "medoid", "distance"
    )


ASSIGN_TO_MEDOIDS_SQL = (
    f"{_FIRST_ROUND_SQL} SELECT airport, medoid, distance FROM assigned"
)


def member_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's cost as a medoid: its total distance to the rest of its initial cluster."""
    costs = election.compute_initial_costs(*_load_clustering_inputs(spark, data_dir))
    return costs.select("airport", "medoid", col("cost").alias("member_cost"))


MEMBER_COSTS_SQL = f"{_FIRST_ROUND_SQL} SELECT airport, medoid, member_cost FROM costs"


def kmedoids_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one k-medoids assignment and update step from the initial medoids and count how many changed."""
    updated_medoids = election.kmedoids_step(*_load_clustering_inputs(spark, data_dir))
    return updated_medoids.select(
        "medoid", "members", "new_medoid", "new_cost", "changed"
    )


KMEDOIDS_ROUND_SQL = f"""{_FIRST_ROUND_SQL},
elected AS (
    SELECT medoid, size AS members, airport AS new_medoid, cost / 1e6 AS new_cost FROM costs
    QUALIFY row_number() OVER (PARTITION BY medoid ORDER BY cost, airport <> medoid, airport) = 1)
SELECT *, count(*) FILTER (new_medoid <> medoid) OVER () AS changed FROM elected"""


def kmedoids_round_self_skipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one legacy k-medoids iteration, in which a medoid is assigned to another cluster and loses cost ties."""
    updated_medoids = election.legacy_kmedoids_step(
        *_load_clustering_inputs(spark, data_dir)
    )
    candidates = col("members").alias("candidates")
    return updated_medoids.select(
        "medoid", candidates, "new_medoid", "new_cost", "moved"
    )


KMEDOIDS_ROUND_SELF_SKIPPING_SQL = f"""
WITH {SUPPLIED_MATRIX_SQL}, {SEEDS_SQL}, gaps AS (SELECT 0 AS run, * FROM both_ways),
joined AS (
    SELECT p.airport, coalesce(medoid, '') AS medoid
    FROM (SELECT DISTINCT airport FROM airports_to_cluster) p
    LEFT JOIN seeds ON lower(seeds.medoid) <> lower(p.airport)
    LEFT JOIN gaps g ON g.airport = p.airport AND g.neighbor = seeds.medoid
    QUALIFY row_number() OVER (
        PARTITION BY p.airport ORDER BY coalesce(distance, 0), seat DESC) = 1),
assigned AS (
    SELECT 0 AS run, medoid, airport FROM joined UNION SELECT 0, medoid, medoid FROM joined),
{_COSTS_SQL}
SELECT medoid, size AS candidates, airport AS new_medoid, cost / 1e6 AS new_cost,
       airport <> medoid AS moved
FROM costs
QUALIFY row_number() OVER (PARTITION BY medoid ORDER BY cost, airport = medoid, airport DESC) = 1"""


def kmedoids_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop k-medoids after one iteration, resume from the checkpoint and return the iteration history."""
    output_dir = output or new_scratch_path(spark, "medoids")
    airports, medoids, matrix = _load_clustering_inputs(spark, data_dir)
    space = kmedoids.Space.of(airports, medoids, matrix)
    RoundLog(spark, output_dir, medoids).resume(space, max_rounds=1)
    reopened_log = RoundLog(spark, output_dir, medoids)
    reopened_log.resume(space)
    return reopened_log.history()


KMEDOIDS_RESUME_SQL = f"""{ALL_ROUNDS_SQL}
SELECT round_no, seeds.medoid AS initial_medoid, members, history.medoid, moved
FROM history JOIN seeds USING (seat) WHERE round_no > 0"""


def cluster_member_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the members of each final cluster and write them to a cluster file for classification."""
    output_dir = output or new_scratch_path(spark, "clusters")
    return write_cluster_lines(
        _compute_final_clustering(spark, data_dir).assignment, output_dir
    )


CLUSTER_MEMBER_LISTS_SQL = f"""{ALL_ROUNDS_SQL}
SELECT medoid, list(airport ORDER BY airport) AS members, count(*) AS member_count,
       string_agg(airport, ',' ORDER BY airport) AS cluster_line
FROM final GROUP BY medoid"""


def cluster_then_classify(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the known airports, then classify the requested airports into those clusters by neighbor vote."""
    output_dir = output or new_scratch_path(spark, "classified")
    airports, medoids, matrix = _load_clustering_inputs(spark, data_dir)
    clustering = kmedoids.kmedoids(airports, medoids, matrix)
    requested_airports = read_table(spark, data_dir, "airports_to_classify")
    return classify_and_write(clustering, requested_airports, matrix, output_dir)


CLUSTER_THEN_CLASSIFY_SQL = f"""{ALL_ROUNDS_SQL},
lines AS (SELECT medoid, string_agg(airport, ',' ORDER BY airport) AS line FROM final GROUP BY medoid),
counts AS (
    SELECT w.airport, medoid, count(*) AS found
    FROM both_ways w JOIN final ON final.airport = neighbor WHERE w.distance <= 5000 GROUP BY ALL)
SELECT airport, medoid, coalesce(found, 0) AS neighbors
FROM (SELECT DISTINCT airport FROM airports_to_classify) CROSS JOIN lines
LEFT JOIN counts USING (airport, medoid)
QUALIFY row_number() OVER (PARTITION BY airport ORDER BY neighbors DESC, line) = 1"""


def monthly_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports separately for each month of flights and flag those that switch clusters."""
    return monthly.monthly_clusters(
        load_flight_series(spark, data_dir), initial_medoids(spark, data_dir)
    )


MONTHLY_CLUSTERS_SQL = f"""
WITH RECURSIVE {flight_series_sql()}, {SEEDS_SQL}, matrices AS ({MONTHLY_DISTANCE_MATRIX_SQL}),
months AS (
    SELECT flight_year, flight_month, row_number() OVER (ORDER BY flight_year, flight_month) AS run
    FROM series GROUP BY flight_year, flight_month),
starts AS (SELECT run, seat, medoid FROM months, seeds),
population AS (
    SELECT run, airport FROM series NATURAL JOIN months UNION SELECT run, medoid FROM starts),
gaps AS (
    SELECT run, unnest([airport_a, airport_b]) AS airport,
           unnest([airport_b, airport_a]) AS neighbor, distance
    FROM matrices NATURAL JOIN months),
{ROUNDS_SQL}
SELECT flight_year, flight_month, airport, final.medoid, seeds.medoid AS initial_medoid,
       seat <> lag(seat) OVER (PARTITION BY airport ORDER BY run) AS switched
FROM final JOIN months USING (run) JOIN seeds USING (seat)"""


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each final cluster's size, cost, farthest member and diameter."""
    return quality.summarize_clusters(_compute_final_clustering(spark, data_dir))


CLUSTER_SUMMARY_SQL = f"""{ALL_ROUNDS_SQL},
widths AS (
    SELECT medoid, max(coalesce(g.distance, 0)) AS diameter
    FROM final a JOIN final b USING (medoid)
    LEFT JOIN gaps g ON g.airport = a.airport AND g.neighbor = b.airport GROUP BY medoid)
SELECT medoid, count(*) AS members, sum(distance) AS total_cost, max(distance) AS reach,
       first(airport ORDER BY distance DESC, airport) AS farthest, diameter
FROM final JOIN widths USING (medoid) GROUP BY ALL"""


def airport_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's silhouette score in the final clustering."""
    return quality.compute_silhouette_scores(_compute_final_clustering(spark, data_dir))


AIRPORT_SILHOUETTES_SQL = f"""{ALL_ROUNDS_SQL},
to_clusters AS (
    SELECT a.airport, a.medoid, b.medoid AS target,
           avg(coalesce(g.distance, 0)) FILTER (a.airport <> b.airport) AS mean
    FROM final a CROSS JOIN final b
    LEFT JOIN gaps g ON g.airport = a.airport AND g.neighbor = b.airport GROUP BY ALL),
means AS (
    SELECT airport, medoid, min(mean) FILTER (target = medoid) AS own_mean,
           min(mean) FILTER (target <> medoid) AS other_mean,
           (other_mean - own_mean) / nullif(greatest(own_mean, other_mean), 0) AS ratio
    FROM to_clusters GROUP BY airport, medoid)
SELECT * EXCLUDE (ratio), if(abs(ratio) > 1e-9, ratio, 0) AS silhouette FROM means"""


def cluster_state_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each final cluster by airport state to show whether the clusters are geographic."""
    airport_directory = read_table(spark, data_dir, "airport_directory")
    return quality.compute_state_distribution(
        _compute_final_clustering(spark, data_dir), airport_directory
    )


CLUSTER_STATE_MIX_SQL = f"""{ALL_ROUNDS_SQL},
cells AS (
    SELECT medoid, coalesce(state_code, 'unknown') AS state_code, count(*) AS members
    FROM final LEFT JOIN airport_directory USING (airport) GROUP BY ALL)
SELECT *, members / sum(members) OVER (PARTITION BY medoid) AS cluster_share,
       members / sum(members) OVER (PARTITION BY state_code) AS state_share
FROM cells"""


def cluster_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap and Jaccard similarity between the final and reference clusters."""
    clustering = _compute_final_clustering(spark, data_dir)
    return quality.compute_cluster_agreement(
        clustering, load_reference_clusters(spark, data_dir)
    )


CLUSTER_AGREEMENT_SQL = f"""{ALL_ROUNDS_SQL}, {GIVEN_CLUSTERS_SQL},
computed AS (SELECT medoid, list(airport) AS ours FROM final GROUP BY medoid),
given AS (
    SELECT cluster_no, list(member) AS theirs FROM members JOIN final ON airport = member
    GROUP BY cluster_no)
SELECT medoid, cluster_no, len(list_intersect(ours, theirs)) AS shared,
       shared / len(list_distinct(ours || theirs)) AS jaccard
FROM computed, given WHERE shared > 0"""


def kmedoids_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-medoids for every k up to the number of initial medoids, so k can be chosen by cost."""
    return starts.k_sweep(*_load_clustering_inputs(spark, data_dir))


_FIRST_K_SQL = "SELECT k.seat AS run, s.* FROM seeds k JOIN seeds s ON s.seat <= k.seat"
KMEDOIDS_K_SWEEP_SQL = f"""
WITH RECURSIVE {SUPPLIED_MATRIX_SQL}, {runs_sql(starts=_FIRST_K_SQL)}, {ROUNDS_SQL},
sizes AS (
    SELECT run, seat, medoid, rounds, converged, count(*) AS size, sum(distance) AS cost
    FROM final GROUP BY ALL)
SELECT run::INT AS k, list(medoid ORDER BY seat) AS medoids, sum(cost) AS total_cost,
       max(size) AS largest, rounds, converged
FROM sizes GROUP BY ALL"""


def greedy_initial_medoids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Greedily select eight initial medoids from the distance matrix and write them to a medoid file."""
    output_dir = output or new_scratch_path(spark, "medoids")
    airports = read_table(spark, data_dir, "airports_to_cluster")
    selected_medoids = starts.select_greedy_medoids(
        airports, load_supplied_matrix(spark, data_dir)
    )
    medoid_codes = [row["medoid"] for row in sorted(selected_medoids.collect())]
    write_medoids(spark, medoid_codes, output_dir)
    return selected_medoids


def kmedoids_multi_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-medoids from five random initializations and flag the best run.

    A single run often converges to a poor local optimum.
    """
    airports = read_table(spark, data_dir, "airports_to_cluster")
    return starts.multi_start_kmedoids(airports, load_supplied_matrix(spark, data_dir))


def kmedoids_swap_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the final clustering by swapping medoids until no single swap reduces the cost."""
    return swaps.refine_with_swaps(*_load_clustering_inputs(spark, data_dir))


def sampled_kmedoids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit medoids on samples and assign every airport to them, to scale to very large airport sets."""
    return samples.sampled_kmedoids(
        read_table(spark, data_dir, "airports_to_cluster"),
        initial_medoids(spark, data_dir),
        read_table(spark, data_dir, "delay_distances"),
    )

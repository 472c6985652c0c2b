"""The k-medoids assignment step: assign every airport to its nearest medoid.

A missing pair is treated as distance 0. Each *run* has an ordered medoid list, and a cluster is
identified by its ``position`` in that list. These lists are the model; they are small, so they are
passed as Python lists and embedded in the query plan as literals. Multiple runs, identified by
their index in ``lineups``, share each pass over the matrix. If the airports and pairs have a
``run`` column, each run uses only its own rows.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, get

from stormkin.functions.constants import array_literal
from stormkin.operators.matrix import symmetrize_matrix, filter_pairs_involving
from stormkin.operators.ranking import last_per_key
from stormkin.sources.tables import literal_table

MAX_MEDOIDS = 10_000
CLUSTER_KEYS = ("run", "position")

MedoidLists = Sequence[Sequence[str]]

# One struct per medoid, with fields ordered so that the minimum is the best match: a medoid is
# assigned to itself, and any other airport to its nearest medoid, with ties going to the last one.
_CANDIDATE_MEDOIDS_SQL = """filter(
    map_values(map_zip_with(
        map_from_arrays(medoids, sequence(0, size(medoids) - 1)),
        stored,
        (medoid, position, distance) -> struct(
            medoid != airport AS is_other, coalesce(distance, 0) AS distance,
            -position AS last_first, position AS position, medoid AS medoid))),
    option -> option.position IS NOT NULL) AS options"""


def collect_ordered_medoids(seeds: DataFrame) -> list[str]:
    """Collect the medoid codes in ``line_no`` order, keeping the last occurrence of duplicates."""
    deduplicated = last_per_key(seeds.select("airport", "line_no"), ["airport"])
    rows = deduplicated.orderBy("line_no").limit(MAX_MEDOIDS + 1).collect()
    if len(rows) > MAX_MEDOIDS:
        raise ValueError(
            f"more than {MAX_MEDOIDS} initial medoids; is this the airport list?"
        )
    return [row["airport"] for row in rows]


def sort_for_tie_break(medoids: Iterable[str]) -> list[str]:
    """Sort medoids in descending order so that ties, which go to the last one, pick the smallest code."""
    return sorted(medoids, reverse=True)


def with_medoids(airports: DataFrame, medoids: Sequence[str]) -> DataFrame:
    """Return the distinct union of the given airports and the initial medoids."""
    initial_medoids = literal_table(
        airports.sparkSession, "airport STRING", zip(medoids)
    )
    return airports.select("airport").union(initial_medoids).distinct()


def medoids_for_run(lineups: MedoidLists) -> Column:
    """Return a column holding the medoid list for each row's ``run``."""
    return get(array_literal(lineups, "ARRAY<ARRAY<STRING>>"), "run")


def get_medoid_options(
    airports: DataFrame, matrix: DataFrame, lineups: MedoidLists
) -> DataFrame:
    """Return the candidate medoids as ``options`` for each ``run`` and airport.

    Runs with no medoids produce no rows. The scan is filtered to pairs involving a medoid, so
    each airport collects at most one distance per medoid.
    """
    medoid_codes = sorted({code for medoids in lineups for code in medoids})
    medoid_distances = symmetrize_matrix(
        filter_pairs_involving(matrix, medoid_codes)
    ).filter(col("neighbor").isin(medoid_codes))
    entries_sql = (
        "collect_set(struct(neighbor, distance)) FILTER (WHERE neighbor IS NOT NULL)"
    )
    distance_maps = (
        medoid_distances.unionByName(airports, allowMissingColumns=True)
        .groupBy(*airports.columns)
        .agg(
            expr(f"map_from_entries({entries_sql}) AS stored"),
            expr("any(neighbor IS NULL) AS listed"),
        )
    )
    if "run" not in airports.columns:
        distance_maps = distance_maps.withColumn(
            "run", explode(array_literal(list(range(len(lineups))), "ARRAY<INT>"))
        )
    with_run_medoids = distance_maps.withColumn("medoids", medoids_for_run(lineups))
    return with_run_medoids.filter("listed AND size(medoids) > 0").selectExpr(
        "run", "airport", _CANDIDATE_MEDOIDS_SQL
    )


def select_assignment(options: DataFrame, selection_sql: str) -> DataFrame:
    """Assign each airport to the option selected by the expression ``selection_sql``."""
    return options.selectExpr("run", "airport", f"inline(array({selection_sql}))").drop(
        "is_other", "last_first"
    )


def assign(airports: DataFrame, matrix: DataFrame, lineups: MedoidLists) -> DataFrame:
    """Return the *assignment*: the nearest medoid's distance, position and code per ``run`` and ``airport``."""
    return select_assignment(
        get_medoid_options(airports, matrix, lineups), "array_min(options)"
    )


def assign_medoids(
    airports: DataFrame, medoids: Sequence[str], matrix: DataFrame
) -> DataFrame:
    """Return a single-run assignment covering the airports and the medoids themselves."""
    return assign(with_medoids(airports, medoids), matrix, [medoids])


def summarize_runs(assignment: DataFrame) -> list[Row]:
    """Collect the ``cost`` and ``largest`` cluster size of each ``run``, ordered by run.

    The cost is the sum of all airports' distances to their medoid. It is summed as a decimal so
    that runs ending with the same medoids tie exactly.
    """
    cluster_stats = assignment.groupBy(*CLUSTER_KEYS).agg(
        count("*").alias("size"),
        F.sum(col("distance").cast("decimal(38, 12)")).alias("cost"),
    )
    run_stats = cluster_stats.groupBy("run").agg(
        F.sum("cost").cast("double").alias("cost"), F.max("size").alias("largest")
    )
    return sorted(run_stats.collect())


def get_lowest_cost_run(run_summaries: Sequence[Row]) -> int:
    """Return the first run with the lowest cost, or 0 if there are no runs."""
    return (
        min(run_summaries, key=lambda row: row["cost"])["run"] if run_summaries else 0
    )

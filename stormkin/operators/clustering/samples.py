"""Sampling-based k-medoids for large airport sets: CLARA (Kaufman and Rousseeuw, 1990).

Medoids are fitted on a few fixed-size samples, and the set with the lowest cost over all airports is
kept. The full matrix is only scanned; just the sampled pairs and the candidates' pairs are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stormkin.kernels.medoids import fit_sample_medoids
from stormkin.operators.clustering.assignment import (
    assign,
    get_lowest_cost_run,
    summarize_runs,
    sort_for_tie_break,
    with_medoids,
)
from stormkin.operators.clustering.election import (
    get_lowest_cost_airports,
    add_self_pairs,
)
from stormkin.operators.clustering.starts import sample_airports
from stormkin.operators.matrix import (
    filter_pairs_among,
    canonicalize_pairs,
    get_latest_distances,
    symmetrize_matrix,
)
from stormkin.operators.spread import explode_buckets
from stormkin.scratch import checkpointed
from stormkin.side_tables import SideTable


def _find_central_airports(
    airports: SideTable, matrix_rows: DataFrame, count: int
) -> list[str]:
    """Return the airports with the lowest total distance. Duplicate pairs are all counted, to avoid a shuffle."""
    pairs = filter_pairs_among(
        canonicalize_pairs(matrix_rows), airports.for_join()
    ).drop("line_no")
    symmetric_pairs = symmetrize_matrix(add_self_pairs(pairs, airports.rows))
    return [
        row["airport"]
        for row in get_lowest_cost_airports(symmetric_pairs, col("distance"), count)
    ]


def _fit_sample_medoids(
    samples: SideTable, matrix: DataFrame, num_medoids: int
) -> list[list[str]]:
    """Fit medoids on each sample, one task per sample. ``samples`` has ``run`` and ``airport`` columns."""
    sampled = samples.for_join()
    pairs = (
        filter_pairs_among(matrix, sampled)
        .join(sampled.withColumnRenamed("airport", "airport_a"), "airport_a")
        .join(sampled.withColumnRenamed("airport", "airport_b"), ["run", "airport_b"])
    )
    members = samples.rows.selectExpr("run AS sample", "airport")
    by_sample = members.groupBy("sample").cogroup(pairs.groupBy("run"))
    fitted = by_sample.applyInArrow(
        lambda codes, edges: fit_sample_medoids(codes, edges, num_medoids),
        "medoids ARRAY<STRING>",
    )
    return sorted(sort_for_tie_break(row["medoids"]) for row in fitted.collect())


def sampled_kmedoids(
    airports: DataFrame,
    medoids: Sequence[str],
    matrix_rows: DataFrame,
    samples: int = 5,
    sample_size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Fit ``len(medoids)`` clusters with CLARA and return each airport's ``medoid`` and actual ``distance``.

    ``matrix_rows`` are numbered rows that may contain duplicate pairs. Every sample also includes the
    given ``medoids`` and the most central airports, which are rare enough for random sampling to miss.
    """
    all_airports = SideTable.of(with_medoids(airports, medoids))
    num_medoids = len(medoids)
    matrix = get_latest_distances(matrix_rows)
    medoid_sets = []
    if num_medoids:
        central = _find_central_airports(all_airports, matrix_rows, num_medoids)
        required = all_airports.rows.filter(col("airport").isin([*medoids, *central]))
        sampled = sample_airports(
            all_airports.rows, samples, max(sample_size, 2 * num_medoids), seed
        ).drop("place")
        sample_members = sampled.unionByName(
            required.withColumn("run", explode_buckets(samples))
        ).distinct()
        medoid_sets = _fit_sample_medoids(
            SideTable.of(sample_members), matrix, num_medoids
        )
    assignments = checkpointed(assign(all_airports.rows, matrix, medoid_sets))
    best_run = get_lowest_cost_run(summarize_runs(assignments))
    return assignments.filter(col("run") == best_run).select(
        "airport", "medoid", "distance"
    )

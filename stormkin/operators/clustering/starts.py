"""k-medoids initialization and selection of the number of clusters.

The *cost* of a medoid set is the sum of each airport's distance to its nearest medoid, with missing
pairs counted as 0. Different initializations run in parallel and share each pass over the matrix.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, xxhash64

from stormkin.functions.numbers import MILLION, to_millionths, zero_if_null
from stormkin.operators.clustering.assignment import get_lowest_cost_run, summarize_runs
from stormkin.operators.clustering.election import get_lowest_cost_airports
from stormkin.operators.clustering.kmedoids import Run, Space, run_until_converged
from stormkin.operators.matrix import symmetrize_matrix, filter_pairs_involving
from stormkin.operators.ranking import top_per_group
from stormkin.operators.spread import explode_buckets
from stormkin.scratch import checkpointed
from stormkin.sources.tables import literal_table

log = logging.getLogger(__name__)

_PICKS_SCHEMA = "pick_no INT, medoid STRING, total_cost DOUBLE"
_SWEEP_SCHEMA = "k INT, medoids ARRAY<STRING>, total_cost DOUBLE, largest BIGINT, rounds INT, converged BOOLEAN"
_RUNS_SCHEMA = "run_no INT, starts ARRAY<STRING>, medoids ARRAY<STRING>, rounds INT, total_cost DOUBLE, best BOOLEAN"


def sample_airports(
    airports: DataFrame, num_samples: int, sample_size: int, seed: int
) -> DataFrame:
    """Draw independent, reproducible samples of airports. Returns ``run``, ``place`` and ``airport``."""
    candidates = airports.select(explode_buckets(num_samples).alias("run"), "airport")
    candidates = candidates.withColumn("lot", xxhash64(lit(seed), "run", "airport"))
    return top_per_group(candidates, ["run"], ["lot", "airport"], sample_size).select(
        "run", "place", "airport"
    )


def _select_next_medoid(
    space: Space, nearest_distances: DataFrame, medoids: list[str]
) -> tuple[str, float]:
    """Return the airport that reduces the cost most when added to ``medoids``, and the resulting cost.

    ``nearest_distances`` holds every airport (``neighbor``) and its distance to the nearest medoid (``reach``).
    """
    pairs = symmetrize_matrix(space.pairs).join(
        space.side_table(nearest_distances), "neighbor"
    )
    candidates = get_lowest_cost_airports(
        pairs, to_millionths(least("distance", "reach")), len(medoids) + 1
    )
    best = next(
        candidate for candidate in candidates if candidate["airport"] not in medoids
    )
    return best["airport"], best["cost"] / MILLION


def _update_nearest_distances(
    space: Space, nearest_distances: DataFrame, medoid: str
) -> DataFrame:
    """Update each airport's distance to its nearest medoid after adding ``medoid``."""
    medoid_pairs = symmetrize_matrix(
        filter_pairs_involving(space.pairs, [medoid])
    ).filter(col("airport") == medoid)
    by_neighbor = nearest_distances.unionByName(
        medoid_pairs, allowMissingColumns=True
    ).groupBy("neighbor")
    return checkpointed(
        by_neighbor.agg(
            least(F.min("reach"), zero_if_null(F.min("distance"))).alias("reach")
        )
    )


def select_greedy_medoids(
    airports: DataFrame, matrix: DataFrame, count: int = 8
) -> DataFrame:
    """Select medoids greedily by largest cost reduction, breaking ties by the smallest code.

    Returns ``pick_no``, ``medoid`` and the ``total_cost`` after each step, using distances rounded
    to six decimals. Each step scores every candidate in one pass over the stored pairs.
    """
    space = Space.of(airports, [], matrix)
    nearest_distances = space.airports.rows.selectExpr(
        "airport AS neighbor", "double('inf') AS reach"
    )
    medoids, rows = [], []
    for step in range(1, min(count, space.airports.count) + 1):
        if medoids:
            nearest_distances = _update_nearest_distances(
                space, nearest_distances, medoids[-1]
            )
        medoid, cost = _select_next_medoid(space, nearest_distances, medoids)
        log.info("greedy start: medoid %d is %r, at a cost of %g", step, medoid, cost)
        medoids.append(medoid)
        rows.append((step, medoid, cost))
    return literal_table(airports.sparkSession, _PICKS_SCHEMA, rows)


def k_sweep(
    airports: DataFrame, medoids: Sequence[str], matrix: DataFrame
) -> DataFrame:
    """Compute the cost curve by running k-medoids from the first ``k`` medoids, for every ``k``."""
    space = Space.of(airports, medoids, matrix)
    runs = run_until_converged(
        space, [Run(list(medoids[: k + 1])) for k in range(len(medoids))]
    )
    summaries = summarize_runs(space.assign([run.medoids for run in runs]))
    rows = [
        (
            len(run.medoids),
            run.medoids,
            summary["cost"],
            summary["largest"],
            run.rounds,
            run.converged,
        )
        for run, summary in zip(runs, summaries)
    ]
    return literal_table(airports.sparkSession, _SWEEP_SCHEMA, rows)


def multi_start_kmedoids(
    airports: DataFrame,
    matrix: DataFrame,
    count: int = 8,
    starts: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Run k-medoids from several random sets of ``count`` medoids and flag the lowest-cost run as ``best``."""
    space = Space.of(airports, [], matrix)
    sampled = sorted(
        sample_airports(space.airports.rows, starts, count, seed).collect()
    )
    medoid_sets = [
        [row["airport"] for row in sampled if row["run"] == run_id]
        for run_id in range(starts)
    ]
    runs = run_until_converged(
        space, [Run(initial_medoids) for initial_medoids in medoid_sets]
    )
    summaries = summarize_runs(space.assign([run.medoids for run in runs]))
    best_run = get_lowest_cost_run(summaries)
    rows = [
        (
            summary["run"] + 1,
            initial_medoids,
            run.medoids,
            run.rounds,
            summary["cost"],
            summary["run"] == best_run,
        )
        for initial_medoids, run, summary in zip(medoid_sets, runs, summaries)
    ]
    return literal_table(airports.sparkSession, _RUNS_SCHEMA, rows)

"""Cluster refinement by swapping medoids with non-medoid airports.

The k-medoids update step only moves a medoid within its cluster; a swap can move it anywhere. One pass
over the matrix evaluates every possible swap (Schubert and Rousseeuw, 2019). The search stops only when
the best swap overall gains too little, so the limits below affect speed but not that guarantee.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from stormkin.functions.numbers import zero_if_null
from stormkin.operators.clustering.assignment import (
    MedoidLists,
    get_medoid_options,
    sort_for_tie_break,
)
from stormkin.operators.clustering.kmedoids import Run, Space, run_until_converged
from stormkin.operators.matrix import symmetrize_matrix
from stormkin.operators.spread import explode_buckets
from stormkin.scratch import checkpointed, materialize_with_metrics

log = logging.getLogger(__name__)

_CANDIDATES_PER_PASS = 64
_SWAPS_PER_PASS = 8


@dataclass(frozen=True)
class _MedoidSolution:
    """A medoid set with its cost and assignments.

    ``airports`` holds each airport's ``medoid``, that medoid's position (``home``), the ``distance``
    to it, and the distance to the second-nearest medoid (``second``).
    """

    medoids: list[str]
    cost: float
    airports: DataFrame


def _select_best_solution(space: Space, medoid_sets: MedoidLists) -> _MedoidSolution:
    """Evaluate ``medoid_sets`` and return the solution with the lowest cost."""
    options = get_medoid_options(space.airports.rows, space.pairs, medoid_sets)
    two_nearest = options.withColumn("options", sort_array("options")).selectExpr(
        "run",
        "airport",
        "options[0].medoid AS medoid",
        "options[0].position AS home",
        "options[0].distance AS distance",
        "get(options, 1).distance AS second",
    )
    cost_exprs = [
        zero_if_null(F.sum(when(col("run") == run, col("distance"))))
        for run in range(len(medoid_sets))
    ]
    two_nearest, metrics = materialize_with_metrics(
        two_nearest, checkpointed, costs=array(*cost_exprs)
    )
    cost = min(metrics["costs"])
    best_run = metrics["costs"].index(cost)
    return _MedoidSolution(
        list(medoid_sets[best_run]),
        cost,
        two_nearest.filter(col("run") == best_run).drop("run"),
    )


def _find_swap_candidates(space: Space, solution: _MedoidSolution) -> list[Row]:
    """Return the lowest-cost swaps, where ``airport`` from cluster ``home`` replaces the medoid of ``leaver``.

    After a swap, each airport's cost is the minimum of its distances to the new and current medoids.
    Members of cluster ``leaver`` incur an ``extra`` cost, as they fall back to their second-nearest
    medoid. To diversify the candidates, at most one is returned per ``home`` and ``leaver``.
    """
    neighbor_costs = solution.airports.selectExpr(
        "airport AS neighbor", "home AS leaver", "distance AS own", "second"
    )
    pairs = symmetrize_matrix(space.pairs).join(
        space.side_table(neighbor_costs), "neighbor"
    )
    non_medoids = solution.airports.filter("airport != medoid").select(
        "airport", "home"
    )
    all_swaps = non_medoids.select(
        "airport", explode_buckets(len(solution.medoids)).alias("leaver")
    )
    base_cost = least("distance", "own")
    fallback_cost = least("distance", "second")
    candidates = (
        all_swaps.unionByName(pairs, allowMissingColumns=True)
        .groupBy("airport", "leaver")
        .agg(
            zero_if_null(F.sum(base_cost)).alias("kept"),
            zero_if_null(F.sum(fallback_cost - base_cost)).alias("extra"),
        )
        .groupBy("airport")
        .agg(
            (F.sum("kept") + F.min("extra")).alias("cost"),
            min_by("leaver", struct("extra", "leaver")).alias("leaver"),
        )
        .join(non_medoids, "airport")
        .groupBy("leaver", "home")
        .agg(
            F.min("cost").alias("cost"),
            min_by("airport", struct("cost", "airport")).alias("airport"),
        )
    )
    return candidates.orderBy("cost", "airport").limit(_CANDIDATES_PER_PASS).collect()


def _build_trial_medoid_sets(
    medoids: list[str], candidates: list[Row]
) -> list[list[str]]:
    """Build trial medoid sets by applying swaps cumulatively, best first, skipping those with overlapping clusters."""
    trial_medoids = set(medoids)
    affected_clusters = set()
    trials = []
    for swap in candidates:
        clusters = {swap["leaver"], swap["home"]}
        if affected_clusters.isdisjoint(clusters):
            affected_clusters |= clusters
            trial_medoids.remove(medoids[swap["leaver"]])
            trial_medoids.add(swap["airport"])
            trials.append(sort_for_tie_break(trial_medoids))
    return trials[:_SWAPS_PER_PASS]


def refine_with_swaps(
    airports: DataFrame,
    medoids: Sequence[str],
    matrix: DataFrame,
    min_gain: float = 0.001,
) -> DataFrame:
    """Run k-medoids, then swap medoids until no swap's relative cost reduction exceeds ``min_gain``.

    Returns each airport's ``medoid`` (ties broken by the smallest code), its ``distance`` and the
    ``total_cost``.
    """
    space = Space.of(airports, medoids, matrix)
    (run,) = run_until_converged(space, [Run(list(medoids))])
    solution = _select_best_solution(space, [sort_for_tie_break(run.medoids)])
    while solution.cost:
        target_cost = solution.cost * (1 - min_gain)
        candidates = [
            swap
            for swap in _find_swap_candidates(space, solution)
            if swap["cost"] < target_cost
        ]
        if not candidates:
            break
        solution = _select_best_solution(
            space, _build_trial_medoid_sets(solution.medoids, candidates)
        )
        log.info("swaps lowered the cost to %g", solution.cost)
    return solution.airports.select(
        "airport", "medoid", "distance", lit(solution.cost).alias("total_cost")
    )

"""The k-medoids update step: select each cluster's lowest-cost member as its new medoid.

A member's cost is summed over the stored pairs with both endpoints in its cluster. No step
self-joins a cluster's members or groups the matrix by cluster, so one very large cluster costs
no more to process than many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, expr, get, lit

from stormkin.functions.numbers import MILLION, to_millionths
from stormkin.operators.clustering.assignment import (
    CLUSTER_KEYS,
    MedoidLists,
    assign_medoids,
    select_assignment,
    get_medoid_options,
    medoids_for_run,
)
from stormkin.operators.matrix import filter_pairs_among, explode_pair_airports
from stormkin.scratch import checkpointed, materialize_with_metrics
from stormkin.side_tables import SideTable


def add_self_pairs(matrix: DataFrame, airports: DataFrame) -> DataFrame:
    """Add a zero-distance self-pair to the matrix for each of the distinct ``airports``.

    The diagonal ensures that every airport gets a cost, even if it has no stored distances.
    """
    diagonal = airports.selectExpr("*", "airport AS airport_b", "0D AS distance")
    return matrix.unionByName(diagonal.withColumnRenamed("airport", "airport_a"))


def pairs_within_clusters(assignment: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the intra-cluster pairs, with their cluster's ``run`` and ``position``."""
    members = assignment.select(*CLUSTER_KEYS, "airport")
    join_keys = ["run", "airport_a"] if "run" in pairs.columns else ["airport_a"]
    pairs_with_cluster = pairs.join(
        members.withColumnRenamed("airport", "airport_a"), join_keys
    )
    return pairs_with_cluster.join(
        members.withColumnRenamed("airport", "airport_b"), [*CLUSTER_KEYS, "airport_b"]
    )


def compute_member_costs(
    assignment: DataFrame,
    pairs: DataFrame,
    medoid_lists: MedoidLists,
    rounded: bool = False,
) -> DataFrame:
    """Sum each member's intra-cluster distances as ``cost``, in millionths if ``rounded``."""
    distance = to_millionths(col("distance")) if rounded else col("distance")
    endpoints = pairs_within_clusters(assignment, pairs).select(
        "*", explode_pair_airports()
    )
    costs = endpoints.groupBy(*CLUSTER_KEYS, "airport").agg(
        F.sum(distance).alias("cost")
    )
    return costs.withColumn("medoid", get(medoids_for_run(medoid_lists), "position"))


def get_lowest_cost_airports(
    directed_pairs: DataFrame, cost: Column, limit: int
) -> list[Row]:
    """Sum ``cost`` per airport over a symmetrised matrix and collect the ``limit`` lowest-cost rows."""
    costs = directed_pairs.groupBy("airport").agg(F.sum(cost).alias("cost"))
    return costs.orderBy("cost", "airport").limit(limit).collect()


def elect_medoids(
    assignment: DataFrame,
    pairs: DataFrame,
    medoid_lists: MedoidLists,
    medoid_wins: bool = True,
) -> DataFrame:
    """Select each cluster's lowest-cost member as ``new_medoid``.

    Each row also has the ``members`` count, ``new_cost`` and a ``moved`` flag. Distances are
    rounded to six decimals before summing, so ties are exact. If ``medoid_wins``, ties prefer the
    current medoid, then the smallest code; otherwise they prefer a non-medoid, then the largest code.
    """
    if medoid_wins:
        new_medoid_sql = "min_by(airport, struct(cost, airport != medoid, airport))"
    else:
        new_medoid_sql = "max_by(airport, struct(-cost, airport != medoid, airport))"
    agg_exprs = (
        "count(*) AS members",
        f"{new_medoid_sql} AS new_medoid",
        f"min(cost) / {MILLION} AS new_cost",
        f"{new_medoid_sql} != medoid AS moved",
    )
    costs = compute_member_costs(assignment, pairs, medoid_lists, rounded=True)
    return costs.groupBy(*CLUSTER_KEYS, "medoid").agg(*map(expr, agg_exprs))


def _build_member_pairs(matrix: DataFrame, members: SideTable) -> DataFrame:
    """Build the pairs among ``members``, left unmaterialised because only one round uses them."""
    return add_self_pairs(
        filter_pairs_among(matrix, members.for_join()), members.rows.select("airport")
    )


def compute_initial_costs(
    airports: DataFrame, medoids: Sequence[str], matrix: DataFrame
) -> DataFrame:
    """Compute each airport's unrounded ``cost`` in the cluster of its nearest initial medoid."""
    members = SideTable.of(assign_medoids(airports, medoids, matrix))
    return compute_member_costs(
        members.for_join(), _build_member_pairs(matrix, members), [medoids]
    )


def kmedoids_step(
    airports: DataFrame, medoids: Sequence[str], matrix: DataFrame
) -> DataFrame:
    """Run one round and return the medoid updates, with the number of changed medoids as ``changed``."""
    members = SideTable.of(assign_medoids(airports, medoids, matrix))
    medoid_updates = elect_medoids(
        members.for_join(), _build_member_pairs(matrix, members), [medoids]
    )
    medoid_updates, metrics = materialize_with_metrics(
        medoid_updates, checkpointed, changed=count_if("moved")
    )
    return medoid_updates.withColumn("changed", lit(metrics["changed"]).cast("bigint"))


def get_medoid_candidates(assignment: DataFrame) -> DataFrame:
    """Return the members and medoid of every non-empty cluster, deduplicated per cluster."""
    candidate = explode(array("airport", "medoid")).alias("airport")
    return assignment.select(*CLUSTER_KEYS, candidate).distinct()


def legacy_kmedoids_step(
    airports: DataFrame, medoids: Sequence[str], matrix: DataFrame
) -> DataFrame:
    """Run one round under the legacy rules, to reproduce results generated with them.

    An airport cannot be assigned to a medoid with the same code (case-insensitive), so a medoid
    is assigned to another cluster. If no medoid is eligible, the airport falls back to a
    placeholder medoid with an empty code. Each non-empty cluster selects its new medoid from its
    members and its current medoid, which loses ties. Convergence is not guaranteed.
    """
    medoids_with_fallback = list(medoids) if "" in medoids else [*medoids, ""]
    options = get_medoid_options(
        airports.select("airport").distinct(), matrix, [medoids_with_fallback]
    )
    eligible_sql = f"filter(options, o -> o.position < {len(medoids)} AND lower(o.medoid) != lower(airport))"
    fallback_sql = "filter(options, o -> o.medoid = '')"
    assignment = select_assignment(
        options, f"coalesce(array_min({eligible_sql}), array_min({fallback_sql}))"
    )
    members = SideTable.of(get_medoid_candidates(assignment))
    return elect_medoids(
        members.for_join(),
        _build_member_pairs(matrix, members),
        [medoids_with_fallback],
        medoid_wins=False,
    )

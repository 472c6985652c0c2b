"""k-means on L2-normalized series, without a distance matrix.

A series has one dimension per hour, too many for MLlib's dense centroids, which are collected to
the driver. Here both series and centroids stay in DataFrames keyed by hour, and an iteration is
two joins and two aggregations, linear in the number of non-zero values.
"""

import itertools
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count_if,
    expr,
    get,
    lit,
    shiftrightunsigned,
    sqrt,
    transform,
    when,
    xxhash64,
)

from stormkin.functions.numbers import zero_if_null
from stormkin.operators.series import (
    to_points,
    drop_zeros,
    filter_by_airports,
    l2_normalize,
)
from stormkin.scratch import checkpointed, materialize, materialize_with_metrics
from stormkin.side_tables import SideTable, airport_set, side_table
from stormkin.sources.tables import literal_table

log = logging.getLogger(__name__)

# Squared distances within this tolerance are treated as equal, so rounding error cannot break ties.
_DISTANCE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class _ClusterAssignment:
    """``members`` holds each entity's ``cluster`` and its squared distance to the centroid (``gap``)."""

    members: DataFrame
    sizes: list[int]


def _select_kmeans_pp_seeds(features: DataFrame, num_seeds: int) -> list[str]:
    """Select up to ``num_seeds`` entities with distinct features by k-means++ (Arthur and Vassilvitskii, 2007).

    Each is sampled from all entities, with probability proportional to its squared distance from the
    nearest existing seed. Hashes replace random numbers, so the sampling is deterministic.
    """
    seeds: list[str] = []
    sq_distances = features.select("entity").distinct().withColumn("gap", lit(4.0))
    while True:
        uniform = (
            shiftrightunsigned(xxhash64(lit(len(seeds)), "entity"), 11) + 1
        ) / 2.0**53
        sampled = (
            sq_distances.filter(col("gap") > _DISTANCE_TOLERANCE)
            .orderBy(-F.log(uniform) / col("gap"), "entity")
            .first()
        )
        if sampled:
            seeds.append(sampled["entity"])
        if not sampled or len(seeds) == num_seeds:
            return seeds
        seed_vector = side_table(
            features.filter(col("entity") == seeds[-1]).selectExpr(
                "hour", "value AS seeded"
            )
        )
        by_entity = features.join(seed_vector, "hour", "left").groupBy("entity")
        seed_sq_distances = by_entity.agg(
            2 - 2 * zero_if_null(F.sum(col("value") * col("seeded")))
        )
        sq_distances = checkpointed(
            sq_distances.union(seed_sq_distances)
            .groupBy("entity")
            .agg(F.min("gap").alias("gap"))
        )


def _compute_squared_distances(
    assigned_features: DataFrame, sizes: list[int]
) -> DataFrame:
    """Return each entity's ``cluster`` and its squared distances to all centroids (``gaps``).

    A feature vector x has unit norm, so its squared distance to a centroid c is
    ``1 + ||c||^2 - 2 * dot(x, c)``. The dot product needs only the hours in which x has a value.
    """
    cluster_ids = range(len(sizes))
    sum_exprs = [
        expr(f"sum(if(cluster = {c}, value, 0)) AS sum_{c}") for c in cluster_ids
    ]
    cluster_sums, sq_norms = materialize_with_metrics(
        assigned_features.groupBy("hour").agg(*sum_exprs),
        **{f"sum_{c}": expr(f"sum(sum_{c} * sum_{c})") for c in cluster_ids},
    )
    sq_distances = [
        1 + sq_norms[f"sum_{c}"] / size**2 - expr(f"sum(value * sum_{c})") * (2 / size)
        for c, size in enumerate(sizes)
    ]
    by_entity = assigned_features.join(cluster_sums, "hour").groupBy("entity")
    return by_entity.agg(
        F.max("cluster").alias("cluster"), array(*sq_distances).alias("gaps")
    )


def _nearest_cluster() -> Column:
    """Return the nearest cluster, breaking ties by the current cluster and then the lowest index."""
    threshold = array_min("gaps") + _DISTANCE_TOLERANCE
    first_nearest = (
        array_position(
            transform("gaps", lambda sq_distance: sq_distance <= threshold), True
        )
        - 1
    )
    return when(get("gaps", "cluster") <= threshold, col("cluster")).otherwise(
        first_nearest.cast("int")
    )


def _reassign_clusters(
    sq_distances: DataFrame, target: Column, num_clusters: int
) -> tuple[_ClusterAssignment, int]:
    """Assign every entity to its ``target`` cluster and count how many changed cluster."""
    members, counts = materialize_with_metrics(
        sq_distances.withColumn("target", target).selectExpr(
            "entity",
            "target AS cluster",
            "get(gaps, target) AS gap",
            "NOT target <=> cluster AS moved",
        ),
        checkpointed,
        moved=count_if("moved"),
        sizes=array(
            *[count_if(col("cluster") == cluster) for cluster in range(num_clusters)]
        ),
    )
    return _ClusterAssignment(members, list(counts["sizes"])), counts["moved"]


def _fill_empty_clusters(assignment: _ClusterAssignment) -> _ClusterAssignment:
    """Fill each empty cluster with the entity farthest from its centroid, excluding singleton clusters."""
    members = assignment.members
    sizes = list(assignment.sizes)
    for empty_cluster in [cluster for cluster, size in enumerate(sizes) if not size]:
        donor_clusters = [cluster for cluster, size in enumerate(sizes) if size > 1]
        candidates = members.filter(col("cluster").isin(donor_clusters))
        farthest = candidates.orderBy(F.round("gap", 9).desc(), "entity").first()
        is_farthest = col("entity") == farthest["entity"]
        members = members.withColumn(
            "cluster", when(is_farthest, empty_cluster).otherwise(col("cluster"))
        )
        sizes[farthest["cluster"]] -= 1
        sizes[empty_cluster] = 1
    return _ClusterAssignment(members, sizes)


def _run_until_converged(
    features: DataFrame, airports: SideTable, assignment: _ClusterAssignment
) -> _ClusterAssignment:
    """Reassign entities to their nearest centroid until none moves; every move lowers the inertia."""
    for iteration in itertools.count(1):
        entity_clusters = airports.bounding(
            assignment.members.select("entity", "cluster"), numbers=1
        )
        sq_distances = _compute_squared_distances(
            features.join(entity_clusters, "entity", "left"), assignment.sizes
        )
        assignment, num_moved = _reassign_clusters(
            sq_distances, _nearest_cluster(), len(assignment.sizes)
        )
        log.info("k-means: %d airports moved in iteration %d", num_moved, iteration)
        if not num_moved:
            break
        assignment = _fill_empty_clusters(assignment)
    return assignment


def series_kmeans(
    series: DataFrame, airports: DataFrame, num_clusters: int = 8
) -> DataFrame:
    """Cluster the given airports that have delays by their L2-normalized series (Lloyd's algorithm).

    Returns each airport's ``cluster_label``, the smallest airport code in its cluster, and its
    ``distance`` to the centroid. No cluster is empty, and the result is deterministic.
    """
    selected_airports = airport_set(airports)
    features = materialize(
        l2_normalize(
            materialize(
                drop_zeros(to_points(filter_by_airports(series, selected_airports)))
            )
        )
    )
    seeds = [
        (entity, cluster, 0.0)
        for cluster, entity in enumerate(
            _select_kmeans_pp_seeds(features, num_clusters)
        )
    ]
    members = literal_table(
        series.sparkSession, "entity STRING, cluster INT, gap DOUBLE", seeds
    )
    if seeds:
        members = _run_until_converged(
            features, selected_airports, _ClusterAssignment(members, [1] * len(seeds))
        ).members

    labels = members.groupBy("cluster").agg(F.min("entity").alias("cluster_label"))
    distance = when(col("gap") < 1e-12, 0.0).otherwise(sqrt("gap"))
    return members.join(side_table(labels), "cluster").select(
        col("entity").alias("airport"), "cluster_label", distance.alias("distance")
    )

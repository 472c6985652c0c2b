"""Multilevel spectral clustering of the nearest-neighbour graph (Dhillon, Guan and Kulis, 2007).

Elongated or curved clusters have eigenvalues so close together that an iterative solver would need
thousands of passes over the graph. Instead, each pass coarsens the graph by merging high-affinity nodes,
roughly halving its size while preserving its low-weight cuts. The eigenvectors of the coarsest graph are
exact, and its clusters are projected back to the finer graphs and refined at every level.

Each level is an edge list of ``airport``, ``neighbor`` and ``affinity`` with both directions of each edge.
The edges within a merged node become a self-loop, which preserves degrees and cut weights.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from stormkin.kernels.spectral import compute_spectral_clusters
from stormkin.operators.clustering.graphs import connected_components
from stormkin.operators.matrix import (
    join_airport_attributes,
    normalize_pair_order,
    matrix_airports,
    symmetrize_matrix,
)
from stormkin.operators.neighbors import nearest_neighbors
from stormkin.operators.ranking import top_overall
from stormkin.operators.spread import hash_bucket
from stormkin.schemas import PAIR_COLUMNS
from stormkin.scratch import materialize
from stormkin.side_tables import SideTable, side_table

log = logging.getLogger(__name__)

COARSE_NODES = 512

_NODES_PER_CLUSTER = 16
_MIN_AFFINITY = 1e-6
# About one node in this many is selected as a centre that others may merge into.
_CENTRE_ODDS = 3


def _build_affinity_graph(matrix: DataFrame, num_neighbors: int) -> DataFrame:
    """Build the nearest-neighbour graph, weighting each edge using the local scales of its endpoints."""
    nearest = materialize(nearest_neighbors(matrix, num_neighbors))
    scales = nearest.groupBy("airport").agg(avg("distance").alias("scale"))
    edges = normalize_pair_order(
        nearest.selectExpr("airport AS airport_a", "neighbor AS airport_b", "distance")
    )
    scale_product = col("scale_a") * col("scale_b")
    similarity = exp(-try_divide(F.pow("distance", 2), scale_product))
    affinity = when(col("distance") == 0, 1.0).otherwise(
        greatest(similarity, lit(_MIN_AFFINITY))
    )
    return materialize(
        join_airport_attributes(edges.distinct(), scales).select(
            *PAIR_COLUMNS, affinity.alias("affinity")
        )
    )


def _assign_parents(graph: DataFrame, seed: int) -> SideTable:
    """Assign each node a ``parent`` for coarsening.

    The parent is the adjacent centre with the highest edge weight, provided that weight is at least
    half the node's maximum. Otherwise the node is its own parent, as is every centre.
    """
    degrees = graph.groupBy(col("airport").alias("neighbor")).agg(
        F.sum("affinity").alias("degree")
    )
    # Favour edges to low-degree nodes to keep the merged nodes balanced in size.
    weight = when(col("airport") != col("neighbor"), col("affinity") / sqrt("degree"))
    is_centre, neighbor_is_centre = (
        hash_bucket(_CENTRE_ODDS, lit(seed), endpoint) == 0
        for endpoint in ("airport", "neighbor")
    )
    heaviest_edges = (
        graph.join(degrees, "neighbor")
        .groupBy("airport")
        .agg(
            F.max(weight).alias("strongest"),
            F.max(
                when(neighbor_is_centre, struct(weight.alias("tie"), "neighbor"))
            ).alias("centre"),
        )
    )
    should_merge = ~is_centre & (2 * col("centre.tie") >= col("strongest"))
    parent = when(should_merge, col("centre.neighbor")).otherwise(col("airport"))
    return SideTable.of(heaviest_edges.select("airport", parent.alias("parent")))


def _coarsen_graph(graph: DataFrame, parents: SideTable) -> DataFrame:
    pairs = graph.selectExpr(
        "airport AS airport_a", "neighbor AS airport_b", "affinity"
    )
    with_parents = join_airport_attributes(pairs, parents.for_join())
    by_parent_pair = with_parents.groupBy(
        col("parent_a").alias("airport"), col("parent_b").alias("neighbor")
    )
    return materialize(by_parent_pair.agg(F.sum("affinity").alias("affinity")))


def _refine_groups(graph: DataFrame, groups: DataFrame) -> DataFrame:
    """Reassign each node to the group with which it has the highest total affinity."""
    group_affinities = (
        graph.join(groups.toDF("neighbor", "group"), "neighbor")
        .groupBy("airport", "group")
        .agg(F.sum("affinity").alias("pull"))
    )
    return group_affinities.groupBy("airport").agg(
        F.max(struct("pull", "group"))["group"].alias("group")
    )


def _partition_multilevel(
    graph: DataFrame, num_nodes: int, clusters: int, seed: int
) -> DataFrame:
    finer_levels = []
    while num_nodes > max(COARSE_NODES, _NODES_PER_CLUSTER * clusters):
        parents = _assign_parents(graph, seed + len(finer_levels))
        finer_levels.append((graph, parents))
        graph = _coarsen_graph(graph, parents)
        num_nodes = parents.rows.select("parent").distinct().count()
        log.info("spectral clustering: %d nodes are left", num_nodes)
    groups = side_table(
        graph.groupBy().applyInArrow(
            lambda edges: compute_spectral_clusters(edges, clusters),
            "airport STRING, group BIGINT",
        )
    )
    for graph, parents in reversed(finer_levels):
        inherited_groups = parents.rows.join(
            groups.toDF("parent", "group"), "parent"
        ).select("airport", "group")
        groups = side_table(
            _refine_groups(graph, parents.bounding(inherited_groups, numbers=1))
        )
    return groups


def _partition_graph(edges: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Partition by connected component if there are at least ``clusters``, else use multilevel clustering.

    Keeping components whole cuts no edges. The smallest components share the last group.
    """
    labels = connected_components(edges.select(*PAIR_COLUMNS)).toDF("label", "airport")
    labelled = matrix_airports(edges).join(labels, "airport", "left")
    components = SideTable.of(
        labelled.withColumn("label", coalesce("label", "airport"))
    )
    sizes = components.rows.groupBy("label").count()
    largest = SideTable.of(top_overall(sizes, [desc("count"), "label"], clusters))
    if largest.count < clusters:
        return _partition_multilevel(
            symmetrize_matrix(edges), components.count, clusters, seed
        )
    ranked = components.rows.join(largest.for_join(), "label", "left")
    return side_table(
        ranked.select("airport", coalesce("place", lit(clusters)).alias("group"))
    )


def spectral_clusters(
    matrix: DataFrame, clusters: int = 8, num_neighbors: int = 10, seed: int = 0
) -> DataFrame:
    """Partition the nearest-neighbour graph into at most ``clusters`` groups with few edges between them.

    Edges are weighted using local scaling (Zelnik-Manor and Perona, 2004). Returns each airport's
    ``cluster_label`` (the smallest airport code in its group), ``members`` (the group's size) and
    ``cut_share`` (the fraction of the group's total affinity on edges to other groups).
    """
    edges = _build_affinity_graph(matrix, num_neighbors)
    groups = _partition_graph(edges, clusters, seed)
    is_cut = col("group_a") != col("group_b")
    cut_shares = (
        join_airport_attributes(edges, groups)
        .select(
            explode(array("group_a", "group_b")).alias("group"),
            "affinity",
            is_cut.alias("cut"),
        )
        .groupBy("group")
        .agg(
            (F.sum(col("affinity") * col("cut").cast("int")) / F.sum("affinity")).alias(
                "cut_share"
            )
        )
    )
    labels = groups.groupBy("group").agg(
        F.min("airport").alias("cluster_label"), count("*").alias("members")
    )
    result = groups.join(side_table(labels.join(cut_shares, "group")), "group", "left")
    return result.select("airport", "cluster_label", "members", "cut_share")

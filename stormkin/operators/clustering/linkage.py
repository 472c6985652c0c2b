"""Single- and average-linkage hierarchical clustering. Missing pairs are treated as unconnected."""

import itertools
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    min_by,
    struct,
    when,
)

from stormkin.functions.numbers import MILLION, to_millionths
from stormkin.kernels.linkage import merge_partition_clusters
from stormkin.operators.clustering.graphs import EDGE_ORDER, minimum_spanning_forest
from stormkin.operators.matrix import (
    canonicalize_pairs,
    join_airport_attributes,
    matrix_airports,
    symmetrize_matrix,
)
from stormkin.operators.ranking import number_rows
from stormkin.operators.spread import hash_bucket
from stormkin.schemas import DEFAULT_RADIUS, PAIR_COLUMNS
from stormkin.scratch import checkpointed, materialize, materialize_with_metrics
from stormkin.side_tables import SideTable, side_table

log = logging.getLogger(__name__)

GROUPS_PER_PARTITION = 1024


def single_linkage_tree(matrix: DataFrame) -> DataFrame:
    """Return the single-linkage merges in order. Cutting them at a radius gives the clusters for that radius."""
    merges = number_rows(
        materialize(minimum_spanning_forest(matrix)), EDGE_ORDER, "merge_no"
    )
    return merges.select("merge_no", *PAIR_COLUMNS, "distance")


def average_linkage(
    matrix: DataFrame,
    radius: float = DEFAULT_RADIUS,
    part_size: int = GROUPS_PER_PARTITION,
) -> DataFrame:
    """Repeatedly merge the two groups with the lowest mean stored distance, up to ``radius``.

    Returns each airport's ``cluster_label`` (the smallest code in its group) and the group size as
    ``members``. Distances are rounded to six decimals, and ties are broken by the smallest labels.

    The result is identical to merging one pair at a time, but each iteration splits the groups
    into partitions of at most ``part_size`` nearby groups. One task per partition then performs
    every merge that other partitions cannot affect (based on Dhulipala et al., 2023).
    """
    threshold = radius * MILLION
    total = to_millionths(col("distance")).cast("double")
    edges = materialize(
        matrix.select(*PAIR_COLUMNS, total.alias("total"), lit(1.0).alias("pairs"))
    )
    membership = matrix_airports(edges).withColumn("cluster_label", col("airport"))
    for iteration in itertools.count():
        edges = edges.withColumn("gap", col("total") / col("pairs"))
        candidate_edges = edges.filter(col("gap") <= threshold)
        mergeable, metrics = materialize_with_metrics(
            _find_nearest_groups(candidate_edges),
            checkpointed,
            groups=count("*"),
            lead=F.min(struct("rival_gap", "airport")),
        )
        log.info("average linkage: %d groups can still merge", metrics["groups"])
        if not metrics["groups"]:
            break
        best_merge = tuple(metrics["lead"])
        fits_one_partition = metrics["groups"] <= part_size
        if fits_one_partition:
            partitions = mergeable.select("airport", lit(0).alias("part"))
        else:
            partitions = _partition_groups(
                mergeable, edges, best_merge, part_size, iteration
            )
        merges = _merge_within_partitions(
            SideTable.of(partitions), edges, threshold, best_merge
        )
        membership = _relabel_members(membership, merges)
        if fits_one_partition:
            break
        edges = _merge_links(edges, merges)
    sizes = side_table(
        membership.groupBy("cluster_label").agg(count("*").alias("members"))
    )
    return membership.join(sizes, "cluster_label").select(
        "airport", "cluster_label", "members"
    )


def _relabel_members(membership: DataFrame, merges: DataFrame) -> DataFrame:
    """Return each airport's ``cluster_label`` after applying the merges."""
    joined = membership.join(
        merges.withColumnRenamed("airport", "cluster_label"), "cluster_label", "left"
    )
    return checkpointed(
        joined.select(
            "airport", coalesce("label", "cluster_label").alias("cluster_label")
        )
    )


def _find_nearest_groups(edges: DataFrame) -> DataFrame:
    """Return each group's label (``airport``), nearest group (``rival``) and distance to it (``rival_gap``)."""
    return (
        symmetrize_matrix(edges)
        .groupBy("airport")
        .agg(
            F.min("gap").alias("rival_gap"),
            min_by("neighbor", struct("gap", "neighbor")).alias("rival"),
        )
    )


def _assign_anchors(groups: DataFrame) -> DataFrame:
    """Set each group's ``anchor`` to the smaller label for mutual nearest neighbors, otherwise to its own."""
    reversed_pairs = groups.selectExpr(
        "rival AS airport", "airport AS rival", "least(airport, rival) AS anchor"
    )
    paired = groups.join(reversed_pairs, ["airport", "rival"], "left")
    return paired.select("airport", coalesce("anchor", "airport").alias("anchor"))


def _partition_groups(
    groups: DataFrame,
    edges: DataFrame,
    best_merge: tuple[float, str],
    max_size: int,
    iteration: int,
) -> DataFrame:
    """Assign each group to its nearest pivot's partition (``part``), splitting any larger than ``max_size``.

    Pivots are resampled in each iteration. The group with the smaller label in the globally best
    merge is always a pivot and wins every tie, so that merge always happens, guaranteeing progress.
    Mutual nearest neighbors are assigned to the same pivot so that they can also merge immediately.
    """
    min_distance, best_label = best_merge
    is_best = col("airport") == best_label
    is_pivot = is_best | (
        hash_bucket(max(2, max_size // 2), lit(iteration), "airport") == 0
    )
    pivots = side_table(
        groups.filter(is_pivot).select(col("airport").alias("neighbor"))
    )
    pivot_edges = (
        symmetrize_matrix(edges)
        .join(pivots, "neighbor", "left_semi")
        .join(groups, "airport", "left_semi")
    )
    # Each pivot is its own candidate. A group with no edge to a pivot falls back to its nearest neighbor.
    fallbacks = groups.select(
        "airport",
        when(is_pivot, col("airport"))
        .otherwise(least("airport", "rival"))
        .alias("neighbor"),
        when(is_best, -1.0)
        .when(is_pivot, min_distance)
        .otherwise(float("inf"))
        .alias("gap"),
    )
    sort_key = struct("gap", col("neighbor") != best_label, "neighbor")
    nearest_pivots = (
        fallbacks.unionByName(pivot_edges.select(*fallbacks.columns))
        .groupBy("airport")
        .agg(min_by("neighbor", sort_key).alias("pivot"), F.min("gap").alias("gap"))
    )
    assigned = _assign_anchors(groups).join(
        nearest_pivots.withColumnRenamed("airport", "anchor"), "anchor"
    )
    ranked = number_rows(assigned, ["pivot", "gap", "anchor", "airport"], "place")
    offsets = ranked.groupBy("pivot").agg(F.min("place").alias("start"))
    partition_id = col("start") + floor((col("place") - col("start")) / max_size)
    return ranked.join(offsets, "pivot").select("airport", partition_id.alias("part"))


def _merge_within_partitions(
    partitions: SideTable,
    edges: DataFrame,
    threshold: float,
    best_merge: tuple[float, str],
) -> DataFrame:
    """Run the merges that are safe within each partition, one task each, and return each group's ``label``."""
    partitioned_edges = join_airport_attributes(edges, partitions.for_join())
    is_internal = col("part_a") == col("part_b")
    nearest_external = _find_nearest_groups(
        partitioned_edges.filter(~is_internal & (col("gap") <= threshold))
    )
    internal_edges = partitioned_edges.filter(is_internal).select(
        "part_a", *PAIR_COLUMNS, "total", "pairs"
    )
    by_partition = (
        partitions.rows.join(nearest_external, "airport", "left")
        .groupBy("part")
        .cogroup(internal_edges.groupBy("part_a"))
    )
    return side_table(
        by_partition.applyInArrow(
            lambda groups, pairs: merge_partition_clusters(
                groups, pairs, threshold, best_merge
            ),
            "airport STRING, label STRING",
        )
    )


def _merge_links(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Aggregate the edges of merged groups, dropping those of groups that can never merge again."""
    relabelled = join_airport_attributes(edges, merges).selectExpr(
        "label_a AS airport_a", "label_b AS airport_b", "total", "pairs"
    )
    by_pair = canonicalize_pairs(relabelled).groupBy(*PAIR_COLUMNS)
    return materialize(
        by_pair.agg(F.sum("total").alias("total"), F.sum("pairs").alias("pairs"))
    )

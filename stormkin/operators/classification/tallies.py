"""Vote-counting helpers shared by all classifiers.

Votes are counted from the stored pairs, so cost scales with the number of neighbours rather than
requests times members. Clusters are keyed by ``line_rank``, which is also the tie-breaker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from stormkin.operators.classification.clusters import cluster_members, rank_clusters
from stormkin.operators.matrix import symmetrize_matrix, prefilter_pairs
from stormkin.side_tables import SideTable, side_table


def to_directed_pairs(matrix: DataFrame) -> DataFrame:
    """Return each pair in both directions, as an ``airport`` and a candidate voting ``member``."""
    return symmetrize_matrix(matrix).withColumnRenamed("neighbor", "member")


def get_directed_pairs_for(airports: SideTable, matrix: DataFrame) -> DataFrame:
    """Return the rows of :func:`to_directed_pairs` for the given airports only."""
    directed_pairs = to_directed_pairs(prefilter_pairs(matrix, airports))
    return directed_pairs.join(airports.for_join(), "airport", "left_semi")


def rank_clusters_and_members(clusters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the clusters and their members, both keyed by ``line_rank`` and prepared for joining."""
    ranked_clusters = rank_clusters(clusters)
    return ranked_clusters, side_table(cluster_members(ranked_clusters, "line_rank"))


def get_membership_flags(members: DataFrame) -> DataFrame:
    """Return a ``listed`` flag for each ``airport`` and each cluster it belongs to."""
    return members.select(
        col("member").alias("airport"), "line_rank", lit(True).alias("listed")
    )


def count_votes(neighbor_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Count ``neighbors`` per airport and cluster, omitting clusters with no votes."""
    votes = neighbor_pairs.join(members, "member")
    return votes.groupBy("airport", "line_rank").agg(
        F.sum("times_listed").alias("neighbors")
    )


def vote_sort_key() -> Column:
    """Return a sort key that is greatest for the most votes, then the lowest ``line_rank``."""
    return struct("neighbors", -col("line_rank"))


def select_top_votes(vote_counts: DataFrame) -> DataFrame:
    """Return the winning cluster and its vote count for each airport."""
    return vote_counts.groupBy("airport").agg(
        max_by("line_rank", vote_sort_key()).alias("line_rank"),
        F.max("neighbors").alias("neighbors"),
    )


def with_cluster_no(df: DataFrame, ranked_clusters: DataFrame) -> DataFrame:
    """Add ``cluster_no`` by joining on ``line_rank``; unmatched rows get null."""
    return df.join(
        ranked_clusters.select("line_rank", "cluster_no"), "line_rank", "left"
    )

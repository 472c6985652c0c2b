"""Classify requested airports by neighbour voting.

A member is an airport's *neighbour* if their distance is stored and at most the radius, so an
airport is never its own neighbour. The cluster with the most neighbours wins regardless of its
size, and ties go to the cluster line that sorts first.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, min_by, when

from stormkin.functions.numbers import zero_if_null
from stormkin.operators.classification.clusters import cluster_members
from stormkin.operators.classification.tallies import (
    select_top_votes,
    get_directed_pairs_for,
    rank_clusters_and_members,
    vote_sort_key,
    count_votes,
    to_directed_pairs,
    with_cluster_no,
)
from stormkin.operators.grids import fill_grid
from stormkin.operators.matrix import filter_within_radius
from stormkin.operators.ranking import top_per_group
from stormkin.schemas import DEFAULT_RADIUS
from stormkin.side_tables import SideTable, airport_set, side_table


@dataclass(frozen=True)
class RadiusVote:
    """Batch and streaming classifier holding the ranked ``clusters`` and each airport's winning cluster."""

    clusters: DataFrame
    winners: DataFrame

    @classmethod
    def count(
        cls, clusters: DataFrame, matrix: DataFrame, radius: float = DEFAULT_RADIUS
    ) -> "RadiusVote":
        """Precompute the winning cluster of every airport with a neighbour, for reuse across requests."""
        ranked_clusters, members = rank_clusters_and_members(clusters)
        return cls(
            ranked_clusters,
            side_table(
                select_top_votes(
                    count_votes(
                        filter_within_radius(to_directed_pairs(matrix), radius), members
                    )
                )
            ),
        )

    def classify(self, requests: DataFrame) -> DataFrame:
        """Add ``neighbors`` and the winning cluster's columns to every request.

        If an airport has no neighbours, all clusters tie at 0 and the line that sorts first wins.
        The result is empty if there are no clusters.
        """
        predictions = requests.join(self.winners, "airport", "left")
        predictions = predictions.fillna({"line_rank": 1, "neighbors": 0})
        return predictions.join(self.clusters, "line_rank").drop("line_rank")


def radius_classify(
    requests: DataFrame,
    clusters: DataFrame,
    matrix: DataFrame,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Return one row per requested airport, with ``neighbors`` and its predicted cluster's columns."""
    ranked_clusters, members = rank_clusters_and_members(clusters)
    requested = airport_set(requests)
    top_votes = select_top_votes(
        count_votes(
            filter_within_radius(get_directed_pairs_for(requested, matrix), radius),
            members,
        )
    )
    return RadiusVote(ranked_clusters, side_table(top_votes)).classify(requested.rows)


def _find_members_in_radius(
    airports: SideTable, clusters: DataFrame, matrix: DataFrame, radius: float
) -> DataFrame:
    neighbor_pairs = filter_within_radius(
        get_directed_pairs_for(airports, matrix), radius
    )
    votes = neighbor_pairs.join(side_table(cluster_members(clusters)), "member")
    return votes.select("airport", "cluster_no", "member", "distance", "times_listed")


def radius_neighbors(
    requests: DataFrame,
    clusters: DataFrame,
    matrix: DataFrame,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Return the unaggregated votes: one row per requested airport, cluster and neighbour."""
    return _find_members_in_radius(airport_set(requests), clusters, matrix, radius)


def neighbor_counts(
    requests: DataFrame,
    clusters: DataFrame,
    matrix: DataFrame,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Count ``neighbors`` for every requested airport and cluster, including zero counts."""
    requested = airport_set(requests)
    grouped_votes = _find_members_in_radius(
        requested, clusters, matrix, radius
    ).groupBy("airport", "cluster_no")
    vote_counts = grouped_votes.agg(F.sum("times_listed").alias("neighbors"))
    dense_counts = fill_grid(
        vote_counts,
        requested.rows,
        SideTable.of(clusters.select("cluster_no")),
        "neighbors",
    )
    return dense_counts.fillna(0, ["neighbors"])


def classify_with_noise(
    requests: DataFrame,
    clusters: DataFrame,
    matrix: DataFrame,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Classify airports, adding the ``runner_up`` count and flagging those without neighbours as ``noise``."""
    ranked_clusters, members = rank_clusters_and_members(clusters)
    requested = airport_set(requests)
    vote_counts = count_votes(
        filter_within_radius(get_directed_pairs_for(requested, matrix), radius), members
    )
    top_two = top_per_group(
        vote_counts, ["airport"], [desc("neighbors"), "line_rank"], 2
    )
    vote_results = top_two.groupBy("airport").agg(
        min_by("line_rank", "place").alias("line_rank"),
        F.max("neighbors").alias("neighbors"),
        F.max(when(col("place") == 2, col("neighbors"))).alias("runner_up"),
    )
    predictions = with_cluster_no(
        requested.rows.join(vote_results, "airport", "left"), ranked_clusters
    )
    return predictions.fillna(0, ["neighbors", "runner_up"]).select(
        "airport",
        "cluster_no",
        "neighbors",
        "runner_up",
        (col("neighbors") == 0).alias("noise"),
    )


def nearest_members_classify(
    requests: DataFrame, clusters: DataFrame, matrix: DataFrame, k: int = 5
) -> DataFrame:
    """Classify each airport by its ``k`` nearest members (k-NN), with no distance limit.

    Each of these members casts one vote for every cluster it belongs to, and ``reach`` is the
    distance to the farthest of them. An airport with no stored distance to any member gets a
    null cluster and 0 votes.
    """
    ranked_clusters, members = rank_clusters_and_members(clusters)
    requested = airport_set(requests)
    candidates = get_directed_pairs_for(requested, matrix).join(
        members, "member", "left_semi"
    )
    vote_results = (
        top_per_group(candidates, ["airport"], ["distance", "member"], k)
        .join(members, "member")
        .groupBy("airport", "line_rank")
        .agg(F.count("*").alias("neighbors"), F.max("distance").alias("reach"))
        .groupBy("airport")
        .agg(
            max_by("line_rank", vote_sort_key()).alias("line_rank"),
            F.max("neighbors").alias("votes"),
            F.max("reach").alias("reach"),
        )
    )
    predictions = with_cluster_no(
        requested.rows.join(vote_results, "airport", "left"), ranked_clusters
    )
    return predictions.select(
        "airport", "cluster_no", zero_if_null("votes").alias("votes"), "reach"
    )

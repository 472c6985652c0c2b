"""Validate existing clusters and tune the radius using leave-one-out voting among members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from stormkin.functions.numbers import zero_if_null
from stormkin.operators.classification.tallies import (
    get_membership_flags,
    rank_clusters_and_members,
    vote_sort_key,
    count_votes,
    to_directed_pairs,
    with_cluster_no,
)
from stormkin.operators.matrix import filter_pairs_among, filter_within_radius
from stormkin.schemas import DEFAULT_RADIUS
from stormkin.sources.tables import literal_table


def find_misclassified_members(
    clusters: DataFrame, matrix: DataFrame, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Return members that have more neighbours in another cluster than in any of their own."""
    ranked_clusters, members = rank_clusters_and_members(clusters)
    memberships = get_membership_flags(members)
    is_other_cluster = col("listed").isNull()
    misclassified = (
        count_votes(
            to_directed_pairs(
                filter_within_radius(filter_pairs_among(matrix, memberships), radius)
            ),
            members,
        )
        .join(memberships, ["airport", "line_rank"], "left")
        .groupBy("airport")
        .agg(
            zero_if_null(F.max(when(~is_other_cluster, col("neighbors")))).alias(
                "own_neighbors"
            ),
            F.max(when(is_other_cluster, col("neighbors"))).alias("other_neighbors"),
            max_by("line_rank", when(is_other_cluster, vote_sort_key())).alias(
                "line_rank"
            ),
        )
        .filter(col("other_neighbors") > col("own_neighbors"))
    )
    return with_cluster_no(misclassified, ranked_clusters).select(
        "airport",
        "own_neighbors",
        "other_neighbors",
        col("cluster_no").alias("better_cluster_no"),
    )


def tune_radius(
    clusters: DataFrame,
    matrix: DataFrame,
    radii: Sequence[int] = (1250, 2500, 5000, 10000),
) -> DataFrame:
    """Score each radius by leave-one-out validation, in a single pass over the matrix.

    Only members with stored distances are tested. A member is ``correct`` if the other members'
    votes assign it to one of its own clusters, and ``noise`` if it receives no votes. ``best``
    flags the smallest radius with the most correct members.
    """
    _, members = rank_clusters_and_members(clusters)
    memberships = get_membership_flags(members)
    radius_count_exprs = [
        struct(
            lit(radius).alias("radius"),
            zero_if_null(
                F.sum(when(col("distance") <= radius, col("times_listed")))
            ).alias("neighbors"),
        )
        for radius in radii
    ]
    validation_results = (
        to_directed_pairs(matrix)
        .join(memberships, "airport", "left_semi")
        .join(members, "member", "left")
        .groupBy("airport", "line_rank")
        .agg(array(*radius_count_exprs).alias("counts"))
        .join(memberships, ["airport", "line_rank"], "left")
        .select("airport", "line_rank", "listed", inline("counts"))
        .groupBy("radius", "airport")
        .agg(
            max_by("listed", vote_sort_key()).isNotNull().alias("is_home"),
            (F.max("neighbors") > 0).alias("has_votes"),
        )
    )
    has_votes = col("has_votes")
    is_own_cluster = col("is_home")
    scores = (
        literal_table(matrix.sparkSession, "radius INT", zip(radii))
        .unionByName(validation_results, allowMissingColumns=True)
        .groupBy("radius")
        .agg(
            count("airport").alias("tested"),
            count_if(has_votes & is_own_cluster).alias("correct"),
            count_if(has_votes & ~is_own_cluster).alias("wrong"),
            count_if(~has_votes).alias("noise"),
        )
    )
    radius_rank = row_number().over(Window.orderBy(desc("correct"), "radius"))
    return scores.withColumn("best", radius_rank == 1)

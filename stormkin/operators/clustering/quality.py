"""Quality metrics for a single completed k-medoids run. Missing pairs count as distance 0."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from stormkin.functions.numbers import zero_if_null, zero_if_within
from stormkin.operators.classification.clusters import cluster_members
from stormkin.operators.clustering.election import pairs_within_clusters
from stormkin.operators.clustering.kmedoids import Clustering
from stormkin.operators.matrix import symmetrize_matrix


def summarize_clusters(clustering: Clustering) -> DataFrame:
    """Return each cluster's size, cost, diameter, ``farthest`` member and that member's distance (``reach``)."""
    stats = clustering.assignment.groupBy("position", "medoid").agg(
        count("*").alias("members"),
        F.sum("distance").alias("total_cost"),
        F.max("distance").alias("reach"),
        min_by("airport", struct(-col("distance"), "airport")).alias("farthest"),
    )
    pairs = pairs_within_clusters(clustering.homes(), clustering.space.pairs)
    diameters = pairs.groupBy("position").agg(F.max("distance").alias("diameter"))
    return stats.join(diameters, "position").drop("position")


def compute_silhouette_scores(clustering: Clustering) -> DataFrame:
    """Compute each airport's silhouette score, from -1 to 1 (Rousseeuw, 1987).

    ``own_mean`` is its mean distance to the rest of its cluster, and ``other_mean`` is its mean
    distance to the nearest other cluster. The score is 0 if either is undefined.
    """
    assignment = clustering.assignment
    sizes = clustering.space.side_table(
        assignment.groupBy("position").agg(count("*").alias("size"))
    )
    distance_sums = (
        symmetrize_matrix(clustering.space.pairs)
        .join(clustering.homes().withColumnRenamed("airport", "neighbor"), "neighbor")
        .groupBy("airport", "position")
        .agg(
            F.sum("distance").alias("total"), expr("any(neighbor = airport) AS is_own")
        )
        .join(sizes, "position")
    )
    is_own_cluster = col("is_own")
    total = col("total")
    size = col("size")
    # A cluster with no stored distance to the airport has no row here, so its mean distance is 0.
    has_missing_cluster = count("*") < len(clustering.run.medoids)
    nearest_other = F.min(when(~is_own_cluster, total / size))
    means = distance_sums.groupBy("airport").agg(
        F.max(when(is_own_cluster, try_divide(total, size - 1))).alias("own_mean"),
        when(has_missing_cluster, 0.0).otherwise(nearest_other).alias("other_mean"),
    )
    own_mean = col("own_mean")
    other_mean = col("other_mean")
    score = zero_if_within(
        zero_if_null(try_divide(other_mean - own_mean, greatest(own_mean, other_mean))),
        1e-9,
    )
    return means.join(assignment, "airport").select(
        "airport", "medoid", "own_mean", "other_mean", score.alias("silhouette")
    )


def compute_state_distribution(
    clustering: Clustering, directory: DataFrame
) -> DataFrame:
    """Count airports per cluster and state, with each count's share of the cluster and of the state."""
    state = coalesce("state_code", lit("unknown")).alias("state_code")
    with_state = clustering.assignment.join(directory, "airport", "left")
    counts = with_state.groupBy("medoid", state).agg(count("*").alias("members"))
    shares = {
        name: col("members") / F.sum("members").over(Window.partitionBy(partition_key))
        for name, partition_key in (
            ("cluster_share", "medoid"),
            ("state_share", "state_code"),
        )
    }
    return counts.withColumns(shares)


def compute_cluster_agreement(clustering: Clustering, clusters: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of each computed cluster with each reference cluster it overlaps.

    ``shared`` counts the airports in both. ``jaccard`` divides that by the number of clustered
    airports in either, so it is 1 for an exact match.
    """
    assignment = clustering.assignment.select("airport", "medoid")
    sizes = assignment.groupBy("medoid").agg(count("*").alias("size"))
    matched = assignment.join(
        cluster_members(clusters).withColumnRenamed("member", "airport"), "airport"
    )
    overlaps = matched.groupBy("medoid", "cluster_no").agg(count("*").alias("shared"))
    reference_size = F.sum("shared").over(Window.partitionBy("cluster_no"))
    jaccard = col("shared") / (col("size") + reference_size - col("shared"))
    return overlaps.join(sizes, "medoid").select(
        *overlaps.columns, jaccard.alias("jaccard")
    )

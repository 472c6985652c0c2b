"""Nearest-neighbour lookup and outlier scoring over a distance matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, try_divide

from stormkin.operators.matrix import symmetrize_matrix
from stormkin.operators.ranking import top_per_group
from stormkin.schemas import DEFAULT_RADIUS
from stormkin.scratch import checkpointed


def nearest_neighbors(matrix: DataFrame, count: int = 5) -> DataFrame:
    """Return each airport's ``count`` nearest neighbours by stored distance, breaking ties by smaller code."""
    nearest = top_per_group(
        symmetrize_matrix(matrix), ["airport"], ["distance", "neighbor"], count
    )
    return nearest.select("airport", "place", "neighbor", "distance")


def outlier_scores(
    matrix: DataFrame, count: int = 5, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Score each airport by its mean nearest-neighbour distance relative to that of its neighbours.

    ``near_mean`` is the mean distance to the ``count`` nearest neighbours. An ``outlier_score`` well
    above 1 indicates a local outlier. ``in_radius`` is the number of neighbours within ``radius``.
    """
    radius_counts = (
        symmetrize_matrix(matrix)
        .groupBy("airport")
        .agg(count_if(col("distance") <= radius).alias("in_radius"))
    )
    # A single query lets both reads of the matrix reuse the shuffle that deduplicates pairs.
    nearest = checkpointed(
        nearest_neighbors(matrix, count).join(radius_counts, "airport")
    )
    neighbor_means = nearest.groupBy(col("airport").alias("neighbor")).agg(
        avg("distance").alias("their_mean")
    )
    return (
        nearest.join(neighbor_means, "neighbor")
        .groupBy("airport")
        .agg(
            avg("distance").alias("near_mean"),
            try_divide(avg("distance"), avg("their_mean")).alias("outlier_score"),
            F.max("in_radius").alias("in_radius"),
        )
    )

"""Parse, build and report on clusters stored as comma-separated lines of member codes.

A *clusters* table has one row per cluster, with its ``cluster_line`` and any identifying columns.
Clusters may overlap, and a line may contain duplicate members.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    replace,
    row_number,
    size,
    sort_array,
    split,
    when,
)

from stormkin.functions.numbers import zero_if_null
from stormkin.operators.grids import fill_grid
from stormkin.operators.matrix import filter_pairs_among, join_airport_attributes
from stormkin.operators.ranking import number_rows
from stormkin.side_tables import SideTable


def deduplicate_clusters(lines: DataFrame) -> DataFrame:
    """Return one cluster per distinct ``line_text``, using its first ``line_no`` as ``cluster_no``."""
    by_line = lines.groupBy(col("line_text").alias("cluster_line"))
    return by_line.agg(F.min("line_no").alias("cluster_no"))


def rank_clusters(clusters: DataFrame) -> DataFrame:
    """Add ``line_rank``, the line's 1-based rank in byte order, and broadcast the result if small.

    Tied votes go to the line that sorts first. Breaking ties by rank avoids carrying lines with
    thousands of codes through the vote aggregation.
    """
    cluster_table = SideTable.of(clusters)
    if not cluster_table.is_broadcast:
        return number_rows(cluster_table.rows, ["cluster_line"], "line_rank")
    line_rank = row_number().over(Window.orderBy("cluster_line")).cast("bigint")
    return broadcast(cluster_table.rows.coalesce(1).withColumn("line_rank", line_rank))


def cluster_members(clusters: DataFrame, key_col: str = "cluster_no") -> DataFrame:
    """Return one row per ``key_col`` and ``member``, with its occurrence count as ``times_listed``."""
    codes = split(replace("cluster_line", lit('"')), ",")
    exploded = clusters.select(key_col, explode(codes).alias("member"))
    return exploded.groupBy(key_col, "member").agg(count("*").alias("times_listed"))


def clusters_from_assignment(assignment: DataFrame) -> DataFrame:
    """Return one cluster per ``medoid``, with its sorted ``members`` and ``member_count``.

    The cluster file format stores a whole cluster on one line, so row size grows with the number
    of airports (the square root of the matrix size). All other operators use assignment rows.
    """
    member_lists = assignment.groupBy("medoid").agg(
        sort_array(collect_list("airport")).alias("members")
    )
    return member_lists.withColumns(
        {
            "member_count": size("members").cast("bigint"),
            "cluster_line": concat_ws(",", "members"),
        }
    )


def cluster_separation(clusters: DataFrame, matrix: DataFrame) -> DataFrame:
    """Compute overlap and distance statistics for every pair of clusters, including self-pairs.

    A *link* is a stored distance from a member of ``cluster_a`` to a different member of
    ``cluster_b``, so each pair within a single cluster counts as two links.
    """
    pair_keys = ["cluster_a", "cluster_b"]
    members = SideTable.of(
        cluster_members(clusters).selectExpr(
            "cluster_no AS cluster", "member AS airport"
        )
    )
    distance_stats = (
        join_airport_attributes(
            filter_pairs_among(matrix, members.for_join()), members.for_join()
        )
        .groupBy(
            least(*pair_keys).alias("cluster_a"),
            greatest(*pair_keys).alias("cluster_b"),
        )
        .agg(
            count("*").alias("pairs"),
            F.min("distance").alias("min_distance"),
            avg("distance").alias("mean_distance"),
            F.max("distance").alias("max_distance"),
        )
    )
    overlaps = (
        members.rows.withColumnRenamed("cluster", "cluster_a")
        .join(members.for_join().withColumnRenamed("cluster", "cluster_b"), "airport")
        .groupBy(*pair_keys)
        .agg(count("*").alias("shared_members"))
    )
    cluster_ids = SideTable.of(clusters.selectExpr("cluster_no AS cluster_b"))
    cluster_pairs = fill_grid(
        overlaps, cluster_ids.rows.toDF("cluster_a"), cluster_ids, "shared_members"
    )
    links_per_pair = when(col("cluster_a") == col("cluster_b"), 2).otherwise(1)
    return (
        cluster_pairs.filter(col("cluster_a") <= col("cluster_b"))
        .join(distance_stats, pair_keys, "left")
        .select(
            *pair_keys,
            zero_if_null("shared_members").alias("shared_members"),
            (zero_if_null("pairs") * links_per_pair).alias("links"),
            "min_distance",
            "mean_distance",
            "max_distance",
        )
    )


def cluster_delay_profile(clusters: DataFrame, observations: DataFrame) -> DataFrame:
    """Aggregate each cluster's delays by month and hour of day, across years, days and members."""
    time_keys = ["flight_month", "flight_hour"]
    airport_stats = observations.groupBy(
        col("airport").alias("member"), *time_keys
    ).agg(
        count("*").alias("seen"),
        F.sum("delay").alias("total"),
        count_if(col("delay") > 0).alias("delayed"),
    )
    return (
        airport_stats.join(cluster_members(clusters), "member")
        .groupBy("cluster_no", *time_keys)
        .agg(
            F.sum("seen").alias("observations"),
            count("*").alias("airports"),
            (F.sum("total") / F.sum("seen")).alias("mean_delay"),
            (F.sum("delayed") / F.sum("seen")).alias("delayed_share"),
        )
    )

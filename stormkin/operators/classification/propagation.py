"""Propagate cluster labels to airports that have no cluster member within the radius."""

import itertools
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from stormkin.operators.classification.tallies import (
    select_top_votes,
    get_membership_flags,
    rank_clusters_and_members,
    count_votes,
    with_cluster_no,
)
from stormkin.operators.matrix import get_radius_links
from stormkin.schemas import DEFAULT_RADIUS
from stormkin.scratch import checkpointed, materialize, materialize_with_metrics
from stormkin.side_tables import airport_set

log = logging.getLogger(__name__)


def propagate_votes(
    clusters: DataFrame, matrix: DataFrame, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Propagate cluster labels by iterative voting until no more airports can be assigned.

    Returns each airport that has a stored distance but no initial cluster, with its assigned
    cluster, round number and count of distinct supporting neighbours. All three are null if it
    was never reached. Only the most recently added members vote in each round, because
    unassigned airports have no neighbours among earlier members.
    """
    ranked_clusters, members = rank_clusters_and_members(clusters)
    links = materialize(
        get_radius_links(matrix, radius).join(
            get_membership_flags(members), "airport", "left_anti"
        )
    )
    links = links.withColumnRenamed("neighbor", "member")
    non_members = airport_set(links)
    status = non_members.rows.selectExpr(
        "airport",
        "bigint(NULL) AS line_rank",
        "int(NULL) AS round_no",
        "bigint(NULL) AS neighbors",
    )
    is_unassigned = col("round_no").isNull()
    frontier = members
    for round_no in itertools.count(1):
        vote_counts = count_votes(links, frontier.withColumn("times_listed", lit(1)))
        top_votes = select_top_votes(vote_counts).withColumn("round_no", lit(round_no))
        updates = (
            status.filter(is_unassigned)
            .select("airport")
            .join(top_votes, "airport", "left")
        )
        status, metrics = materialize_with_metrics(
            status.filter(~is_unassigned).unionByName(updates).hint("rebalance"),
            checkpointed,
            placed=count_if(col("round_no") == round_no),
            waiting=count_if(is_unassigned),
        )
        log.info(
            "vote %d placed %d airports; %d still wait",
            round_no,
            metrics["placed"],
            metrics["waiting"],
        )
        if not (metrics["placed"] and metrics["waiting"]):
            break
        newly_assigned = status.filter(col("round_no") == round_no).selectExpr(
            "airport AS member", "line_rank"
        )
        frontier = non_members.bounding(newly_assigned, numbers=1)
    return with_cluster_no(status, ranked_clusters).select(
        "airport", "cluster_no", "round_no", "neighbors"
    )
